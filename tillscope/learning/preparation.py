"""Feature preprocessing: impute nulls, one-hot encode the store type, assemble a vector and optionally scale it.

The pipeline uses only built-in Spark stages, so a saved model is portable. Imputation and indexing run in a SQL stage
with the fitted values inlined. Imputer uses an approximate median, which makes fitting non-deterministic, and Imputer
or StringIndexer would fail on an all-null column, a table with no store types or an empty type name.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, lit, transform

from tillscope.operators.ranking import lower_medians
from tillscope.plans.execution import cached

FEATURES = "features"
FEATURE_VECTOR = "feature_vector"
_TYPE_INDEX = "_type_index"
_TYPE_SLOTS = "_type_slots"
_UNSCALED = "_unscaled"


def fit_preprocessor(
    df: DataFrame,
    input_cols: Sequence[str],
    median_inputs: Sequence[str],
    weight: str | None = None,
) -> PipelineModel:
    """Fit a pipeline that adds ``feature_vector``: ``input_cols`` followed by the one-hot encoded store type.

    Null and unseen store types are encoded as all zeros. Nulls in ``median_inputs`` are imputed with the exact lower
    median, and other nulls with 0. ``weight`` names an optional frequency weight column.
    """
    with cached(df):
        store_types = get_types_by_frequency(df, weight)
        medians = lower_medians(df, median_inputs, weight)
    impute_exprs = {
        f"_filled_{name}": f"coalesce(CAST({name} AS DOUBLE), {medians.get(name, 0.0)!r}D)"
        for name in input_cols
    }
    projection = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {
            **impute_exprs,
            _TYPE_INDEX: _type_index_sql(store_types),
        }.items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
    feature_cols = list(impute_exprs)
    if store_types:
        # Supplying the category count as metadata lets the encoder fit without scanning the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(store_types) + 1}}
        index_df = df.select(lit(0).alias(_TYPE_INDEX, metadata=metadata))
        stages.append(
            OneHotEncoder(inputCol=_TYPE_INDEX, outputCol=_TYPE_SLOTS).fit(index_df)
        )
        feature_cols.append(_TYPE_SLOTS)
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=feature_cols, outputCol=FEATURE_VECTOR)]
    )


def fit_scaling(preprocessor: PipelineModel, df: DataFrame) -> PipelineModel:
    """Add a fitted scaler that gives each feature mean 0 and sample standard deviation 1. Constants become 0."""
    if df.isEmpty():
        return preprocessor
    *upstream_stages, assembler = preprocessor.stages
    unscaled_stages = [*upstream_stages, assembler.copy().setOutputCol(_UNSCALED)]
    scaler = StandardScaler(inputCol=_UNSCALED, outputCol=FEATURE_VECTOR, withMean=True)
    return PipelineModel(
        [*unscaled_stages, scaler.fit(PipelineModel(unscaled_stages).transform(df))]
    )


def preprocess(preprocessor: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``features`` (an array) and ``feature_vector`` (its MLlib equivalent), dropping intermediate columns."""
    feature_array = vector_to_array(col(FEATURE_VECTOR)).alias(FEATURES)
    return preprocessor.transform(df).select(*df.columns, feature_array, FEATURE_VECTOR)


def supports_feature_columns(preprocessor: PipelineModel) -> bool:
    """Check for an unscaled pipeline from :func:`fit_preprocessor`. A loaded model may have arbitrary stages."""
    stage_types = [type(stage) for stage in preprocessor.stages]
    if stage_types not in (
        [SQLTransformer, VectorAssembler],
        [SQLTransformer, OneHotEncoderModel, VectorAssembler],
    ):
        return False
    return all(
        name == _TYPE_SLOTS or name.startswith("_filled_")
        for name in preprocessor.stages[-1].getInputCols()
    )


def with_feature_columns(
    preprocessor: PipelineModel, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add one column per feature of an unscaled preprocessor. Return the DataFrame and the feature column names."""
    sql_stage, *encoders, assembler = preprocessor.stages
    imputed_cols = [name for name in assembler.getInputCols() if name != _TYPE_SLOTS]
    indexes = (
        index for encoder in encoders for index in range(encoder.categorySizes[0] - 1)
    )
    one_hot_cols = {
        f"{_TYPE_SLOTS}_{index}": (col(_TYPE_INDEX) == index).cast("double")
        for index in indexes
    }
    return sql_stage.transform(df).withColumns(one_hot_cols), [
        *imputed_cols,
        *one_hot_cols,
    ]


def with_feature_array(preprocessor: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``features`` for an unscaled preprocessor using column expressions, which are much cheaper than vectors."""
    features_df, feature_cols = with_feature_columns(preprocessor, df)
    return features_df.select(*df.columns, array(*feature_cols).alias(FEATURES))


def get_types_by_frequency(df: DataFrame, weight: str | None = None) -> list[str]:
    """Return the non-null store types by descending frequency, then code point. This list is part of the model."""
    counts = (
        df.dropna(subset="store_type")
        .groupBy("store_type")
        .agg(F.sum(weight or lit(1)).alias("frequency"))
    )
    return [
        name
        for _, name in sorted(
            (-frequency, name) for name, frequency in counts.collect()
        )
    ]


def encode_store_types(stores: DataFrame) -> DataFrame:
    """Add type_index (the store type's frequency rank, nulls last) and type_slots (its one-hot encoding)."""
    store_types = get_types_by_frequency(stores)
    zeros = array_repeat(lit(0.0), len(store_types))
    one_hot = transform(
        zeros, lambda _, index: (index == col("type_index")).cast("double")
    )
    return stores.withColumn(
        "type_index", F.expr(_type_index_sql(store_types))
    ).withColumn("type_slots", one_hot)


def _type_index_sql(store_types: Sequence[str]) -> str:
    """Build SQL for the index of store_type in ``store_types``, or ``len(store_types)`` if it is not found.

    Names are hex-encoded so they need no escaping.
    """
    if not store_types:
        return "0"
    hex_names = ",".join(name.encode().hex().upper() for name in store_types)
    position = (
        f"coalesce(array_position(split('{hex_names}', ','), hex(store_type)), 0)"
    )
    return f"CAST(pmod({position} - 1, {len(store_types) + 1}) AS INT)"

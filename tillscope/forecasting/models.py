"""Sales models. Each is a PipelineModel of built-in Spark preprocessing and tree stages that scores enriched rows."""

import logging
from collections.abc import Mapping, Sequence
from itertools import chain, repeat

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tillscope.enrichment.enrich import enrich, enriched_by_store
from tillscope.enrichment.late_joins import store_group_columns, with_store_details
from tillscope.learning.binned_trees import can_fit_binned, fit_binned, places_edges
from tillscope.learning.layout import repartition_deterministically
from tillscope.learning.preparation import (
    FEATURE_VECTOR,
    FEATURES,
    fit_preprocessor,
    supports_feature_columns,
    with_feature_array,
    with_feature_columns,
)
from tillscope.learning.tree_columns import fits_an_expression, forest_prediction
from tillscope.operators.copies import COPY_INDEX, number_duplicates
from tillscope.plans.execution import cached, map_concurrently, run_concurrently
from tillscope.plans.sizing import is_small
from tillscope.sources.schemas import (
    CALENDAR_COLUMNS,
    MEASURES,
    SALES_FACT_COLUMNS,
    quoted,
)
from tillscope.sources.scratch import store_step
from tillscope.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_INPUTS = (
    "store",
    "dept",
    "store_size",
    "is_holiday",
    *CALENDAR_COLUMNS,
    *MEASURES,
)

# Default random forest hyperparameters.
FOREST_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 6,
    "maxBins": 32,
    "subsamplingRate": 0.7,
    "seed": 42,
}
# Boosting scans all rows once per level of every tree, so use few trees and a high learning rate.
BOOSTING_SETTINGS = {
    "maxIter": 8,
    "maxDepth": 6,
    "maxBins": 96,
    "stepSize": 0.5,
    "seed": 42,
}
# MLlib holds a few hundred bytes of objects per row for each fit. Above this row count, train on compact binned data.
MAX_UNBINNED_ROWS = 2_000_000
# Compiling a forest takes seconds, which isn't worth it for inputs up to this multiple of the small-table threshold.
_UNCOMPILED_PARTITIONS = 4
_TRAINING_COLUMNS = (
    *MODEL_INPUTS,
    "store_type",
    "week_date",
    "weekly_sales",
    COPY_INDEX,
)
_EMPTY_PREDICTIONS_SQL = (
    "SELECT *, CAST(NULL AS DOUBLE) AS prediction FROM __THIS__ WHERE false"
)


def build_random_forest(**params) -> RandomForestRegressor:
    """Build the random forest regressor, with MLlib ``params`` overriding the defaults."""
    return RandomForestRegressor(
        featuresCol=FEATURE_VECTOR, labelCol="weekly_sales", **FOREST_SETTINGS | params
    )


def build_boosted_trees(**params) -> GBTRegressor:
    """Build the gradient-boosted trees regressor, with MLlib ``params`` overriding the defaults."""
    return GBTRegressor(
        featuresCol=FEATURE_VECTOR,
        labelCol="weekly_sales",
        **BOOSTING_SETTINGS | params,
    )


def count_rows_per_store(
    sales: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Return each store's attributes and sales_rows count, from enriched rows or from raw sales plus ``stores``."""
    return with_store_details(
        sales.groupBy(*store_group_columns(sales)).agg(count("*").alias("sales_rows")),
        stores,
    )


def fit_input_preprocessor(store_counts: DataFrame) -> PipelineModel:
    """Fit the preprocessor. Only store_size needs imputing after enrichment, so :func:`count_rows_per_store` suffices."""
    return fit_preprocessor(
        store_counts, MODEL_INPUTS, median_inputs=["store_size"], weight="sales_rows"
    )


def train_models(
    train_df: DataFrame, regressors: Sequence[Estimator], tables: Tables | None = None
) -> list[PipelineModel]:
    """Fit several regressors on the same full set of enriched rows, sharing one preprocessor.

    Empty input produces untrained models that return no rows. On large inputs, forests and boosted trees are
    trained by :func:`fit_binned`, which uses the same hyperparameters but its own random sampling.

    If ``tables`` is given, ``train_df`` holds raw rows from its sales. These are indexed, counted and sampled while
    still narrow, then enriched on the fly, which produces the same models without materializing the enriched table.
    """
    spark = train_df.sparkSession
    indexed = number_duplicates(train_df, SALES_FACT_COLUMNS)
    stores = tables.stores.dropDuplicates(["store"]) if tables else None
    with cached(count_rows_per_store(indexed, stores)) as store_counts:
        if not (row_count := store_counts.agg(F.sum("sales_rows")).first()[0]):
            log.warning(
                "There are no valid sales to train on, so nothing will be predicted"
            )
            return [
                PipelineModel([SQLTransformer(statement=_EMPTY_PREDICTIONS_SQL)])
                for _ in regressors
            ]
        if row_count > MAX_UNBINNED_ROWS and all(map(can_fit_binned, regressors)):
            preprocessor = fit_input_preprocessor(store_counts)
            tree_models = _fit_from_bins(
                indexed, row_count, preprocessor, regressors, tables
            )
        else:
            enriched = (
                enrich(indexed, tables.features, tables.stores, keys_from=tables.sales)
                if tables
                else indexed
            )
            projected = enriched.select(*_TRAINING_COLUMNS)
            # MLlib scans the input three times before caching it, so cache here to avoid repeating the sort.
            with cached(
                repartition_deterministically(
                    projected, [*SALES_FACT_COLUMNS, COPY_INDEX], row_count
                ).drop("week_date", COPY_INDEX)
            ) as repartitioned:
                preprocessor, _ = run_concurrently(
                    spark,
                    lambda: fit_input_preprocessor(store_counts),
                    repartitioned.count,
                )
                vectors = preprocessor.transform(repartitioned).select(
                    FEATURE_VECTOR, "weekly_sales"
                )
                tree_models = map_concurrently(
                    spark,
                    lambda regressor: regressor.fit(vectors),
                    regressors,
                    at_once=2,
                )
    return [
        PipelineModel([*preprocessor.stages, tree_model]) for tree_model in tree_models
    ]


def _fit_from_bins(
    indexed: DataFrame,
    row_count: int,
    preprocessor: PipelineModel,
    regressors: Sequence[Estimator],
    tables: Tables | None,
) -> list[Model]:
    row_hash = xxhash64(*SALES_FACT_COLUMNS, COPY_INDEX)

    def to_training_points(enriched: DataFrame) -> DataFrame:
        preprocessed = with_feature_array(
            preprocessor, enriched.select(*_TRAINING_COLUMNS)
        )
        return preprocessed.select(FEATURES, "weekly_sales", row_hash)

    if tables is None:
        return fit_binned(to_training_points(indexed), row_count, regressors)
    bin_edge_sample = enrich(
        store_step(indexed.filter(places_edges(row_hash, row_count))),
        tables.features,
        tables.stores,
    )
    with enriched_by_store(tables, indexed) as enriched:
        return fit_binned(
            to_training_points(enriched),
            row_count,
            regressors,
            to_training_points(bin_edge_sample),
        )


def train_model(
    train_df: DataFrame,
    regressor: Estimator | None = None,
    tables: Tables | None = None,
) -> PipelineModel:
    """Fit the preprocessor and a single regressor, which defaults to the random forest."""
    return train_models(train_df, [regressor or build_random_forest()], tables)[0]


def is_trained(model: PipelineModel) -> bool:
    """Return whether the model was fitted on a non-empty training set."""
    return not isinstance(model.stages[-1], SQLTransformer)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a prediction column to the enriched ``df``, matching the result of ``transform``.

    On large inputs, a forest from :func:`train_models` runs as a single column expression to avoid building vectors.
    """
    preprocessor = PipelineModel(model.stages[:-1])
    tree_model = model.stages[-1]
    if is_small(df, parts=_UNCOMPILED_PARTITIONS) or not (
        fits_an_expression(tree_model) and supports_feature_columns(preprocessor)
    ):
        return model.transform(df).select(*map(quoted, df.columns), "prediction")
    preprocessed, feature_names = with_feature_columns(preprocessor, df)
    return preprocessed.select(
        *map(quoted, df.columns),
        forest_prediction(tree_model, feature_names).alias("prediction"),
    )


def predict_all(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add one prediction column per model name. All ``models`` must come from the same :func:`train_models` call.

    Predictions match those of ``transform``, but each feature vector is built only once, using column expressions.
    """
    first_model = next(iter(models.values()))
    if not is_trained(first_model):
        return first_model.transform(df).select(
            *df.columns, *(col("prediction").alias(name) for name in models)
        )
    scored = with_feature_array(PipelineModel(first_model.stages[:-1]), df)
    scored = scored.withColumn(FEATURE_VECTOR, array_to_vector(col(FEATURES)))
    for name, model in models.items():
        scored = (
            model.stages[-1].transform(scored).withColumnRenamed("prediction", name)
        )
    return scored.drop(FEATURES, FEATURE_VECTOR)


def get_feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return each feature's share of the squared error reduction, descending. Encoded store_type features are summed."""
    importances = dict.fromkeys([*MODEL_INPUTS, "store_type"], 0.0)
    if is_trained(model):
        feature_names = chain(MODEL_INPUTS, repeat("store_type"))
        for name, importance in zip(
            feature_names, model.stages[-1].featureImportances.toArray(), strict=False
        ):
            importances[name] += float(importance)
    return sorted(importances.items(), key=lambda item: (-item[1], item[0]))

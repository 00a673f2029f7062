"""Load raw CSV files into the four input tables and enforce their key constraints.

Downstream jobs assume that keys are non-null, and unique in the stores, features and scoring tables.
Rows that violate these constraints are quarantined so that joins don't duplicate sales rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull, when

from tillscope.ingest.jobs import write_dataset
from tillscope.ingest.raw_folder import validate_raw_files
from tillscope.operators.skew import join_lookup
from tillscope.plans.execution import map_concurrently
from tillscope.plans.sizing import materialize_if_large
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import (
    RAW_DATASETS,
    SALES,
    Dataset,
    Tables,
    create_local_dataframe,
)


def load_input_tables(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> DataFrame:
    """Write each dataset's valid rows to its input table, and rejected rows with a reason to ``set_aside``.

    Exact duplicates are kept in sales and removed from the other tables. Returns row counts per table.
    """
    tables = Tables(spark, output_folder)
    reason = col("reason")

    def load_dataset(dataset: Dataset) -> tuple[str, int, int, int]:
        typed_df = write_dataset(
            validate_raw_files(spark, raw_folder, dataset),
            dataset,
            new_scratch_path(spark, dataset.name),
        )
        validated_df = _with_rejection_reason(typed_df, dataset)
        valid_df = store_table(
            validated_df.filter(reason.isNull()).select(*typed_df.columns),
            tables.path(dataset),
        )
        rejected_df = store_table(
            validated_df.filter(reason.isNotNull()),
            f"{output_folder}/set_aside/{dataset.name}",
        )
        rejection_counts = dict(rejected_df.groupBy(reason).count().collect())
        return (
            dataset.name,
            valid_df.count(),
            rejection_counts.get("null_key", 0),
            rejection_counts.get("conflict", 0),
        )

    schema = "table_name string, stored_rows bigint, null_key_rows bigint, conflicting_rows bigint"
    return create_local_dataframe(
        spark, map_concurrently(spark, load_dataset, RAW_DATASETS), schema
    )


def _with_rejection_reason(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``reason`` column: 'null_key', 'conflict', or null if valid. Deduplicate all datasets except sales."""
    null_key_reason = when(
        array_contains(array(*map(isnull, dataset.key)), True), "null_key"
    )
    if dataset == SALES:
        return df.withColumn("reason", null_key_reason)
    deduplicated_df = materialize_if_large(df.distinct())
    conflicting_keys = materialize_if_large(
        deduplicated_df.groupBy(*dataset.key).count().filter(col("count") > 1)
    )
    reason = null_key_reason.when(col("count").isNotNull(), "conflict")
    return join_lookup(deduplicated_df, conflicting_keys, dataset.key).select(
        *df.columns, reason.alias("reason")
    )

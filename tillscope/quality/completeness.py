"""Completeness checks on row, column and null counts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.profile import Profile, profile, log_preview
from tillscope.plans.execution import map_concurrently
from tillscope.sources.tables import RAW_DATASETS, Tables, create_local_dataframe
from tillscope.sources.versioned import read_stored_table

log = logging.getLogger(__name__)

# The enriched table must exceed both thresholds to be suitable for analysis.
MIN_ROWS = 100_000
MIN_COLUMNS = 10


def count_nulls(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and percentage for every column of the given tables."""
    profiles = map_concurrently(spark, profile, tables.values())
    records = [
        (
            name,
            column,
            stats.rows,
            null_count,
            100 * null_count / stats.rows if stats.rows else None,
        )
        for name, stats in zip(tables, profiles, strict=True)
        for column, null_count in stats.nulls.items()
    ]
    schema = "table_name string, column_name string, row_count bigint, null_count bigint, null_percent double"
    return create_local_dataframe(spark, records, schema)


def verify_stored_table(
    spark: SparkSession,
    table_folder: str,
    *,
    min_rows: int = MIN_ROWS,
    min_columns: int = MIN_COLUMNS,
) -> DataFrame:
    """Check a stored table's size against the thresholds and count its nulls, returning one row per check."""
    stored_df = read_stored_table(spark, table_folder)
    log_preview(table_folder, stored_df, 10)
    stats = profile(stored_df)
    size_checks = [
        ("row_count", stats.rows, min_rows),
        ("column_count", stats.columns, min_columns),
    ]
    checks = []
    for name, observed, threshold in size_checks:
        checks.append((name, observed, threshold, observed > threshold))
        if observed <= threshold:
            log.warning(
                "%s: %s is %d, not above %d", table_folder, name, observed, threshold
            )
    checks += [
        (f"nulls_{column}", null_count, None, None)
        for column, null_count in stats.nulls.items()
    ]
    return create_local_dataframe(
        spark,
        checks,
        "check_name string, observed bigint, threshold bigint, passed boolean",
    )


def summarize_datasets(
    tables: Tables,
    enriched_folder: str,
    *,
    min_rows: int = MIN_ROWS,
    min_columns: int = MIN_COLUMNS,
) -> DataFrame:
    """Summarize each raw table and the stored enriched table in one row. Thresholds apply only to the latter."""
    spark = tables.spark
    dataframes = {dataset.name: tables.read(dataset) for dataset in RAW_DATASETS}
    dataframes["enriched"] = read_stored_table(spark, enriched_folder)
    roles = {dataset.name: dataset.role for dataset in RAW_DATASETS}
    roles["enriched"] = (
        "Sales joined with features and stores, read by all reports and models"
    )

    def profile_table(name: str) -> Profile:
        log_preview(name, dataframes[name])
        stats = profile(dataframes[name])
        stats.report(name)
        return stats

    records = []
    for name, stats in zip(
        dataframes, map_concurrently(spark, profile_table, dataframes), strict=True
    ):
        null_counts = [count for count in stats.nulls.values() if count]
        large_enough = (
            stats.rows > min_rows and stats.columns > min_columns
            if name == "enriched"
            else None
        )
        records.append(
            (
                name,
                stats.rows,
                stats.columns,
                sum(null_counts),
                len(null_counts),
                large_enough,
                roles[name],
            )
        )
    schema = (
        "table_name string, row_count bigint, column_count int, null_cells bigint, columns_with_nulls int, "
        "meets_requirement boolean, table_role string"
    )
    return create_local_dataframe(spark, records, schema)

"""Named queries that run the benchmarks on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.enrichment.enrich import write_scratch_enriched_table
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import Tables
from tillscope.tuning.comparisons import (
    compare_caching,
    compare_evaluation_caching,
    compare_layouts,
    compare_settings,
)
from tillscope.tuning.recorded_plans import record_plans


def cached_report_comparison(spark: SparkSession, data_folder: str) -> DataFrame:
    """Benchmark three reports with and without caching the stored enriched table."""
    return compare_caching(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "cache-times"),
    )


def store_layout_comparison(spark: SparkSession, data_folder: str) -> DataFrame:
    """Benchmark three reports with and without repartitioning the enriched table by store."""
    return compare_layouts(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "layout-times"),
    )


def adaptive_execution_comparison(spark: SparkSession, data_folder: str) -> DataFrame:
    """Benchmark three reports with adaptive query execution disabled and enabled."""
    return compare_settings(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "setting-times"),
    )


def report_run_plans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the logical and executed physical plans for three reports and the cached test predictions."""
    return record_plans(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "plans"),
    )

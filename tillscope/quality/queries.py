"""Data quality checks exposed as named queries over a folder of input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.enrichment.enrich import write_scratch_enriched_table
from tillscope.operators.frequent import find_heavy_hitters
from tillscope.quality.completeness import (
    count_nulls,
    summarize_datasets,
    verify_stored_table,
)
from tillscope.quality.keys import (
    compute_join_coverage,
    find_missing_weeks,
    find_duplicate_keys,
)
from tillscope.quality.revisions import summarize_revisions
from tillscope.sources.schemas import SERIES_KEY
from tillscope.sources.tables import FEATURES, RAW_DATASETS, SALES, SCORING, Tables


def null_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the nulls in every column of the four raw tables."""
    tables = Tables(spark, data_folder)
    return count_nulls(
        spark, {dataset.name: tables.read(dataset) for dataset in RAW_DATASETS}
    )


def verify_enriched_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table, then check the size and null counts of the output."""
    return verify_stored_table(spark, write_scratch_enriched_table(spark, data_folder))


def dataset_requirement_check(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize the raw and stored enriched tables, and report whether the latter is large enough for analysis."""
    return summarize_datasets(
        Tables(spark, data_folder), write_scratch_enriched_table(spark, data_folder)
    )


def key_uniqueness_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find duplicate keys in the raw tables, which would double-count sales or cause join fan-out."""
    tables = Tables(spark, data_folder)
    audits = [
        find_duplicate_keys(tables.read(dataset), dataset.key).select(
            lit(dataset.name).alias("table_name"), "*"
        )
        for dataset in (SALES, FEATURES, SCORING)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), audits)


def join_coverage_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the sales rows that would get nulls or zeros during enrichment, by store and cause."""
    tables = Tables(spark, data_folder)
    return compute_join_coverage(tables.sales, tables.features, tables.stores)


def missing_week_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the ranges of weeks in which a store department reported no sales amount."""
    return find_missing_weeks(Tables(spark, data_folder).sales)


def heavy_sales_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the stores and departments that account for at least 1% of all sales rows."""
    return find_heavy_hitters(Tables(spark, data_folder).sales, SERIES_KEY)


def feed_revision_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize the feed's additions and revisions to the sales history by month."""
    tables = Tables(spark, data_folder)
    return summarize_revisions(tables.sales, tables.feed)

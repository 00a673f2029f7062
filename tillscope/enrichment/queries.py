"""Named queries that build and maintain the enriched table from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillscope.enrichment.enrich import build_enriched_table, control_totals
from tillscope.enrichment.feed import update_enriched_table, update_history
from tillscope.enrichment.gaps import forward_fill_indicators, impute_medians
from tillscope.enrichment.versions import update_versions
from tillscope.sources.schemas import INDICATORS
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import Tables


def enrich_weekly_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table, one row per sales row, and return the written table."""
    return build_enriched_table(spark, data_folder, new_scratch_path(spark, "enriched"))


def enriched_partitioned_by_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table partitioned by year and return a summary of each partition."""
    enriched = build_enriched_table(
        spark, data_folder, new_scratch_path(spark, "enriched-by-year"), ["sales_year"]
    )
    return enriched.groupBy("sales_year").agg(
        count("*").alias("row_count"),
        count_distinct("store").alias("total_stores"),
        F.min("week_date").alias("first_week"),
        F.max("week_date").alias("last_week"),
        *control_totals(),
    )


def median_imputed_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the weekly features with null measures imputed by the column median."""
    return impute_medians(Tables(spark, data_folder).features)


def carried_forward_indicators(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return weather and economic indicators with nulls forward-filled within each store."""
    return forward_fill_indicators(
        Tables(spark, data_folder).features.select("store", "week_date", *INDICATORS)
    )


def sales_feed_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the sales history, upsert the feed into it and return the full merged table."""
    return update_history(spark, data_folder, new_scratch_path(spark, "history"))


def incremental_enriched_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table by month, apply the feed and return monthly totals, flagging rewritten partitions."""
    return update_enriched_table(
        spark, data_folder, new_scratch_path(spark, "enriched-by-month")
    )


def sales_version_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply the feed in batches and return every version of each weekly amount with its validity interval."""
    return update_versions(spark, data_folder, new_scratch_path(spark, "versions"))

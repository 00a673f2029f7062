"""Daily data quality metrics for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillscope.functions.dates import utc_date
from tillscope.operators.skew import join_lookup
from tillscope.sources.versioned import VersionedTable
from tillscope.streaming.batches import for_each_batch
from tillscope.streaming.reports import deduplicate_reports

_COUNT_COLUMNS = (
    "deliveries",
    "reports",
    "null_amounts",
    "negative_amounts",
    "null_flags",
    "unlisted_store_reports",
    "late_reports",
)


def monitor_feed_quality(
    feed: DataFrame, stores: DataFrame, output_folder: str, *, late_after_days: int = 7
) -> DataStreamWriter:
    """Maintain the ``days`` table: counts of deliveries and of distinct reports failing each check, per UTC report date."""
    # Every row is emitted once as a delivery; each report's first delivery is emitted again to count distinct reports.
    deliveries = feed.withColumn("is_report", lit(False))
    reports = deduplicate_reports(feed).withColumn("is_report", lit(True))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, f"{output_folder}/days")
        counts = _counts_per_store(batch_df, stores, late_after_days)
        if table.exists():
            counts = counts.unionByName(table.read())
        table.replace(
            counts.groupBy("report_day").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            ),
            batch=batch_id,
        )

    return for_each_batch(deliveries.union(reports), process_batch, output_folder)


def _counts_per_store(
    flagged_df: DataFrame, stores: DataFrame, late_after_days: int
) -> DataFrame:
    day = utc_date(col("reported_at"))
    is_report = col("is_report")
    amount = col("weekly_sales")
    counts = flagged_df.groupBy(day.alias("report_day"), "store").agg(
        count_if(~is_report).alias("deliveries"),
        count_if(is_report).alias("reports"),
        count_if(is_report & amount.isNull()).alias("null_amounts"),
        count_if(is_report & (amount < 0)).alias("negative_amounts"),
        count_if(is_report & col("is_holiday").isNull()).alias("null_flags"),
        count_if(is_report & (datediff(day, "week_date") > late_after_days)).alias(
            "late_reports"
        ),
    )
    joined_df = join_lookup(
        counts, stores.select("store", lit(True).alias("is_listed")), ["store"]
    )
    unmatched_count = when(col("is_listed"), 0).otherwise(col("reports"))
    return joined_df.withColumn("unlisted_store_reports", unmatched_count).select(
        "report_day", *_COUNT_COLUMNS
    )

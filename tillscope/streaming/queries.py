"""Named queries for the streaming jobs. Each replays a stored table in micro-batches and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.sinks import save_model
from tillscope.sources.tables import FEED, UPLOADS, Tables
from tillscope.sources.versioned import read_stored_table
from tillscope.streaming.batches import (
    run_available_now,
    read_batch_table,
    replay_table,
)
from tillscope.streaming.monitoring import monitor_feed_quality
from tillscope.streaming.reports import enrich_feed, raise_alerts, score_feed
from tillscope.streaming.totals import track_store_weeks, track_top_departments
from tillscope.streaming.uploads import ingest_uploads


def stream_csv_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest uploads into typed tables in micro-batches and return the audit table of valid and rejected line counts."""
    work_dir = new_scratch_path(spark, "upload-stream")
    run_available_now(
        ingest_uploads(
            replay_table(Tables(spark, data_folder), UPLOADS, f"{work_dir}/inbox"),
            work_dir,
        )
    )
    return read_batch_table(spark, f"{work_dir}/ledger")


def stream_enrich_feed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the deduplicated feed reports, enriched on arrival."""
    tables = Tables(spark, data_folder)
    work_dir = new_scratch_path(spark, "enriched-feed")
    run_available_now(
        enrich_feed(
            replay_table(tables, FEED, f"{work_dir}/inbox"),
            tables.features,
            tables.stores,
            work_dir,
        )
    )
    return read_batch_table(spark, f"{work_dir}/reports")


def stream_store_week_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each store's weekly totals after processing all reports and corrections."""
    work_dir = new_scratch_path(spark, "store-weeks")
    run_available_now(
        track_store_weeks(
            replay_table(Tables(spark, data_folder), FEED, f"{work_dir}/inbox"),
            work_dir,
        )
    )
    totals = read_stored_table(spark, f"{work_dir}/totals")
    return totals.select(
        "store",
        "week_date",
        "total_departments",
        "store_week_sales",
        "last_reported_at",
    )


def stream_top_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top three departments by sales per week and store type after processing all reports."""
    tables = Tables(spark, data_folder)
    work_dir = new_scratch_path(spark, "top-departments")
    run_available_now(
        track_top_departments(
            replay_table(tables, FEED, f"{work_dir}/inbox"), tables.stores, work_dir
        )
    )
    return read_stored_table(spark, f"{work_dir}/leaders")


def stream_feed_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return daily feed quality metrics covering duplicate deliveries, missing values, unknown stores and late reports."""
    tables = Tables(spark, data_folder)
    work_dir = new_scratch_path(spark, "feed-quality")
    run_available_now(
        monitor_feed_quality(
            replay_table(tables, FEED, f"{work_dir}/inbox"), tables.stores, work_dir
        )
    )
    return read_stored_table(spark, f"{work_dir}/days")


def stream_sales_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return reports whose sales are outliers relative to the history of their store and department."""
    tables = Tables(spark, data_folder)
    work_dir = new_scratch_path(spark, "alerts")
    run_available_now(
        raise_alerts(
            replay_table(tables, FEED, f"{work_dir}/inbox"), tables.sales, work_dir
        )
    )
    return read_batch_table(spark, f"{work_dir}/alerts")

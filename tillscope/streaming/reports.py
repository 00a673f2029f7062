"""Streaming jobs that process each report once: enrichment, anomaly detection and model scoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tillscope.enrichment.feed import enrich_reports
from tillscope.forecasting.evaluation import residual
from tillscope.forecasting.promotion import load_model
from tillscope.functions.statistics import sample_stddev
from tillscope.operators.skew import join_lookup
from tillscope.sources.schemas import SALES_KEY, SERIES_KEY
from tillscope.sources.sinks import store_table
from tillscope.streaming.batches import append_batch, for_each_batch

_REPORT_COLUMNS = ("report_id", *SALES_KEY, "weekly_sales")


def deduplicate_reports(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries from the feed. Requires update output mode.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a report to one task; an aggregation combines
    them map-side. ``current_timestamp`` is fixed per micro-batch, even on retry, so a report is new
    if and only if its first and latest deliveries have the same timestamp.
    """
    deliveries = feed.withColumn("batch_time", current_timestamp()).groupBy(
        *feed.columns
    )
    reports = deliveries.agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    return reports.filter(col("first_seen") == col("last_seen")).select(*feed.columns)


def enrich_feed(
    feed: DataFrame, features: DataFrame, stores: DataFrame, output_folder: str
) -> DataStreamWriter:
    """Apply the sales enrichment to each report and append it to ``reports``. Corrections become separate rows."""
    return _append_derived_reports(
        feed,
        lambda batch_df: enrich_reports(batch_df, features, stores),
        output_folder,
        "reports",
    )


def raise_alerts(
    feed: DataFrame,
    history: DataFrame,
    output_folder: str,
    *,
    min_history: int = 30,
    z_limit: float = 3.0,
) -> DataStreamWriter:
    """Append reports to ``alerts`` if their absolute z-score against store-department history exceeds ``z_limit``.

    Baselines are computed once, at job setup. Corrections don't retract earlier alerts.
    """
    amount = col("weekly_sales")
    history_stats = history.groupBy(*SERIES_KEY).agg(
        count(amount).alias("amounts"),
        avg(amount).alias("history_mean"),
        sample_stddev(amount).alias("history_stddev"),
    )
    valid_stats = history_stats.filter(
        (col("amounts") >= min_history) & (col("history_stddev") > 0)
    )
    baselines = store_table(valid_stats, f"{output_folder}/baselines")

    def detect_outliers(batch_df: DataFrame) -> DataFrame:
        z_score = (amount - col("history_mean")) / col("history_stddev")
        outliers = join_lookup(batch_df, baselines, SERIES_KEY, "inner").filter(
            F.abs(z_score) > z_limit
        )
        return outliers.select(
            *_REPORT_COLUMNS, "history_mean", "history_stddev", z_score.alias("z_score")
        )

    return _append_derived_reports(feed, detect_outliers, output_folder, "alerts")


def score_feed(
    feed: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    model_folder: str,
    output_folder: str,
) -> DataStreamWriter:
    """Score each report with a saved model and append it to ``scores`` with its prediction and residual."""
    model = load_model(feed.sparkSession, model_folder)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.transform(enrich_reports(batch_df, features, stores)).select(
            *_REPORT_COLUMNS, "prediction", residual()
        )

    return _append_derived_reports(feed, score_batch, output_folder, "scores")


def _append_derived_reports(
    feed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_folder: str,
    table_name: str,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch_df), f"{output_folder}/{table_name}", batch_id)

    return for_each_batch(deduplicate_reports(feed), process_batch, output_folder)

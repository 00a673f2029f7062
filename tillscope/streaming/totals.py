"""Aggregates maintained incrementally as reports and corrections arrive.

Spark can't chain streaming aggregations without a watermark, so "latest report per key, then a sum" is maintained
with deltas. The ``current`` table holds the latest report per key, partitioned by week and hash bucket, and a batch
reads only the partitions it affects, however many batches came before. When a newer report arrives, the previous one is
subtracted from the stored totals and the new one is added. The sums are exact, so no rounding error accumulates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillscope.enrichment.feed import to_report_struct, get_latest_reports
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.operators.totals import (
    amount_count,
    record_count,
    rollup_sums,
    sales_sum,
    weight_rollup,
)
from tillscope.sources.schemas import SALES_KEY, SERIES_KEY
from tillscope.sources.scratch import workspace
from tillscope.sources.versioned import VersionedTable
from tillscope.streaming.batches import for_each_batch

KEY_BUCKETS = 4


def track_store_weeks(feed: DataFrame, output_folder: str) -> DataStreamWriter:
    """Maintain the ``totals`` table: the number of reporting departments and their current sales per store and week."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        measures = [
            record_count().alias("total_departments"),
            when(amount_count() > 0, sales_sum()).alias("store_week_sales"),
            F.max("last_reported_at").alias("last_reported_at"),
        ]
        reports = batch_df.withColumn("last_reported_at", col("reported_at"))
        _update_totals(
            reports, batch_id, output_folder, ["store", "week_date"], measures
        )

    return for_each_batch(feed, process_batch, output_folder)


def track_top_departments(
    feed: DataFrame, stores: DataFrame, output_folder: str, *, top: int = 3
) -> DataStreamWriter:
    """Maintain the ``leaders`` table: the ``top`` departments by sales per week and store type, including ties."""
    key = ["week_date", "store_type", "dept"]
    ranking = Ranking(
        "dept_sales", within=["week_date", "store_type"], tie_break=["dept"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        measures = [
            F.round(sales_sum(), 2).alias("dept_sales"),
            amount_count().alias("total_stores"),
        ]
        # Persist the store type with the report, so a correction retracts it from the total it was originally added to.
        reports = join_lookup(
            get_latest_reports(batch_df),
            stores.select("store", "store_type"),
            ["store"],
            keys_from=batch_df,
        )
        totals, weeks = _update_totals(reports, batch_id, output_folder, key, measures)
        dept_sales = (
            totals.read(weeks)
            .filter(col("total_stores") > 0)
            .select(*key, "dept_sales", "total_stores")
        )
        leaders = VersionedTable(
            batch_df.sparkSession, f"{output_folder}/leaders", ["week_date"]
        )
        with workspace(batch_df.sparkSession):
            leaders.replace(
                ranking.top_values(dept_sales, "dept_rank", top), weeks, batch=batch_id
            )

    return for_each_batch(feed, process_batch, output_folder)


def _update_totals(
    reports: DataFrame,
    batch_id: int,
    output_folder: str,
    key: Sequence[str],
    measures: Sequence[Column],
) -> tuple[VersionedTable, list[str]]:
    """Merge one batch of reports into ``totals``. Return that table and the affected week partitions."""
    spark = reports.sparkSession
    totals = VersionedTable(spark, f"{output_folder}/totals", ["week_date"])
    current = VersionedTable(spark, f"{output_folder}/current", ["week_date", "bucket"])
    bucket = pmod(xxhash64(*SERIES_KEY), lit(KEY_BUCKETS)).alias("bucket")
    incoming_df = reports.select(
        *SALES_KEY, bucket, to_report_struct(reports.columns).alias("report")
    )
    partitions = current.partitions_of(incoming_df)
    weeks = sorted({name.partition("/")[0] for name in partitions})
    existing_df = current.read(partitions) if current.exists() else incoming_df.limit(0)
    candidates_df = existing_df.withColumn("before", col("report")).unionByName(
        incoming_df, allowMissingColumns=True
    )
    with workspace(spark) as materialize:
        latest_exprs = (F.max(name).alias(name) for name in ("report", "before"))
        merged_df = materialize(
            candidates_df.groupBy(*SALES_KEY, "bucket").agg(*latest_exprs)
        )
        partial_sums = _compute_deltas(merged_df)
        if totals.exists():
            partial_sums = partial_sums.unionByName(
                totals.read(weeks), allowMissingColumns=True
            )
        # Commit the totals first: a retried batch needs the previous reports to compute its deltas.
        totals.replace(
            partial_sums.groupBy(*key).agg(*measures, *rollup_sums()),
            weeks,
            batch=batch_id,
        )
        current.replace(merged_df.drop("before"), partitions, batch=batch_id)
    return totals, weeks


def _compute_deltas(merged_df: DataFrame) -> DataFrame:
    """Return signed rollup rows for each changed key, weighting the current report +1 and the previous report -1."""
    current = col("report")
    previous = col("before")
    signed = (
        struct(lit(sign).alias("sign"), report.alias("report"))
        for sign, report in [(1, current), (-1, previous)]
    )
    changes = merged_df.filter(~current.eqNullSafe(previous)).select(
        *SALES_KEY, inline(array(*signed))
    )
    return weight_rollup(
        changes.filter(current.isNotNull()).select(*SALES_KEY, "sign", "report.*"),
        col("sign"),
    )

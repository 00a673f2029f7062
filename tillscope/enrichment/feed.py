"""Upsert the stores' feed of new weeks and corrections into persisted tables.

Each report contains the full amount for a store, department and week, not a delta. The tables are
versioned and partitioned by month: a merge is atomic and rewrites only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from tillscope.enrichment.enrich import control_totals, enrich
from tillscope.functions.dates import with_calendar
from tillscope.operators.skew import join_lookup
from tillscope.plans.execution import cached
from tillscope.sources.schemas import (
    ENRICHED_COLUMNS,
    FEED,
    MONTH_KEY,
    SALES,
    SALES_KEY,
)
from tillscope.sources.scratch import workspace
from tillscope.sources.tables import Tables
from tillscope.sources.versioned import VersionedTable

# Sort order that determines the latest report when a key has several.
_REPORT_ORDER = ("reported_at", "report_id")
_HISTORY_COLUMNS = (*SALES.names, *_REPORT_ORDER, "change_kind", *MONTH_KEY)


def to_report_struct(columns: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct, ordered so that ``max`` selects the latest report."""
    return struct(
        *_REPORT_ORDER,
        *(name for name in columns if name not in (*SALES_KEY, *_REPORT_ORDER))
    )


def get_latest_reports(feed: DataFrame) -> DataFrame:
    """Return the latest report for each store, department and week, even if its amount is null."""
    return (
        feed.groupBy(*SALES_KEY)
        .agg(F.max(to_report_struct(feed.columns)).alias("report"))
        .select(*SALES_KEY, "report.*")
    )


def upsert_feed(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``sales`` upserted with the latest report for each key in ``feed``."""
    reports = get_latest_reports(feed).select(*SALES.names)
    return join_lookup(
        sales, reports.select(*SALES_KEY), SALES_KEY, "left_anti"
    ).unionByName(reports)


def build_report_date_filter(reports: DataFrame) -> Column:
    """Build a predicate on the dates in ``reports`` that can be pushed down to a Parquet scan to skip files."""
    return col("week_date").isin(
        [row.week_date for row in reports.select("week_date").distinct().collect()]
    )


def enrich_reports(
    reports: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich reports like sales rows, reading features only for the reported weeks."""
    return enrich(reports, features.filter(build_report_date_filter(reports)), stores)


def open_monthly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table at ``path``, partitioned by year and month."""
    return VersionedTable(spark, path, MONTH_KEY)


def write_sales_history(table: VersionedTable, sales: DataFrame) -> None:
    """Overwrite ``table`` with the baseline sales history, in the schema that :func:`merge_feed` expects."""
    metadata_defaults = {
        "reported_at": lit(None).cast("timestamp"),
        "report_id": lit(None).cast("long"),
        "change_kind": lit("kept"),
    }
    table.replace(
        with_calendar(sales).withColumns(metadata_defaults).select(*_HISTORY_COLUMNS)
    )


def merge_feed(table: VersionedTable, feed: DataFrame) -> None:
    """Upsert the feed into ``table``, replacing all rows for each reported key with its latest report.

    change_kind is 'updated' if the key was in the original history, otherwise 'inserted'. Existing and incoming
    reports are deduplicated together, so the merge is idempotent and batches can arrive in any order.
    """
    with workspace(feed.sparkSession) as checkpoint:
        reports = checkpoint(with_calendar(get_latest_reports(feed)))
        months = table.partitions_of(reports)
        reported_keys = reports.select(*SALES_KEY, lit(True).alias("reported"))
        with cached(
            join_lookup(table.read(months), reported_keys, SALES_KEY)
        ) as existing:
            candidates = existing.filter("reported").unionByName(
                reports, allowMissingColumns=True
            )
            was_in_history = bool_or(col("change_kind") != "inserted")
            latest_reports = candidates.groupBy(*SALES_KEY, *MONTH_KEY).agg(
                F.max(to_report_struct(SALES.names)).alias("report"),
                when(was_in_history, "updated")
                .otherwise("inserted")
                .alias("change_kind"),
            )
            upserts = latest_reports.select(
                *SALES_KEY, *MONTH_KEY, "change_kind", "report.*"
            )
            table.replace(
                existing.filter(col("reported").isNull())
                .drop("reported")
                .unionByName(upserts),
                months,
            )


def refresh_enriched(
    table: VersionedTable, feed: DataFrame, features: DataFrame, stores: DataFrame
) -> list[str]:
    """Enrich the latest report for each key, upsert it into ``table`` and return the rewritten month partitions.

    Applied reports are tracked in a sidecar table and deduplicated with incoming ones, so the refresh is idempotent
    and batches can arrive in any order. The sidecar is written first, so an interrupted refresh is safe to retry.
    """
    applied_table = table.beside("applied_reports")
    incoming = with_calendar(feed).select(*FEED.names, *MONTH_KEY)
    months = table.partitions_of(incoming)
    applied_table.replace(
        get_latest_reports(
            incoming.unionByName(applied_table.read(months))
            if applied_table.exists()
            else incoming
        ),
        months,
    )
    reports = applied_table.read(months)
    upserts = enrich_reports(reports, features, stores).select(*ENRICHED_COLUMNS)
    unchanged = join_lookup(
        table.read(months), reports.select(*SALES_KEY), SALES_KEY, "left_anti"
    )
    table.replace(upserts.unionByName(unchanged), months)
    return months


def update_history(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Merge the feed into the sales history table, creating it if needed, and return the merged table."""
    tables = Tables(spark, input_folder)
    history = open_monthly_table(spark, table_folder)
    if not history.exists():
        write_sales_history(history, tables.sales)
    merge_feed(history, tables.feed)
    return history.read().select(*SALES.names, "report_id", "change_kind")


def update_enriched_table(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Apply the feed to the month-partitioned enriched table, creating it if needed, and return monthly totals."""
    tables = Tables(spark, input_folder)
    enriched = open_monthly_table(spark, table_folder)
    if not enriched.exists():
        enriched.replace(enrich(tables.sales, tables.features, tables.stores))
    rewritten_months = refresh_enriched(
        enriched, tables.feed, tables.features, tables.stores
    )
    monthly_totals = (
        enriched.read()
        .groupBy(*MONTH_KEY)
        .agg(count("*").alias("row_count"), *control_totals())
    )
    return monthly_totals.withColumn(
        "rewritten", enriched.partition_name().isin(rewritten_months)
    )

"""SCD Type 2 history of weekly sales amounts, with validity intervals for point-in-time queries.

Rows from the baseline history are version 0. Each report adds a version that is valid from its report time
(inclusive) until the next report's time (exclusive).
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lead, lit, row_number

from tillscope.enrichment.feed import open_monthly_table
from tillscope.functions.dates import with_calendar
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import HotKeys, join_lookup
from tillscope.plans.sizing import is_small
from tillscope.sources.schemas import MONTH_KEY, SALES, SALES_KEY
from tillscope.sources.scratch import Store, new_scratch_path, workspace
from tillscope.sources.tables import FEED, Tables
from tillscope.sources.versioned import VersionedTable
from tillscope.streaming.batches import run_available_now, for_each_batch, replay_table

_COLUMNS = (
    *SALES.names,
    "report_id",
    "version_number",
    "valid_from",
    "valid_to",
    "is_current",
)
_VERSION_RANKING = Ranking(
    "valid_from", within=SALES_KEY, tie_break=["report_id"], descending=False
)


def init_version_history(table: VersionedTable, sales: DataFrame) -> None:
    """Overwrite ``table`` with the baseline sales history as version 0."""
    null_id = lit(None).cast("bigint")
    null_timestamp = lit(None).cast("timestamp")
    baseline = sales.select(
        *SALES.names, null_id, lit(0), null_timestamp, null_timestamp, lit(True)
    ).toDF(*_COLUMNS)
    table.replace(with_calendar(baseline).select(*_COLUMNS, *MONTH_KEY))


def merge_versions(table: VersionedTable, feed: DataFrame) -> None:
    """Merge each report into the version history of its key. Batches may overlap and arrive in any order.

    Versions are renumbered in every month partition the batch affects. A key may have any number of versions.
    """
    incoming = with_calendar(feed.withColumnRenamed("reported_at", "valid_from"))
    incoming = incoming.select(*SALES.names, "report_id", "valid_from", *MONTH_KEY)
    months = table.partitions_of(incoming)
    existing = table.read(months).drop("valid_to", "is_current")
    version = col("version_number")
    with workspace(feed.sparkSession) as checkpoint:
        reports = checkpoint(
            _assign_versions(
                existing.filter(version > 0).select(*incoming.columns).union(incoming),
                checkpoint,
            )
        )
        first_reports = reports.filter(version == 1).select(
            *SALES_KEY, col("valid_from").alias("valid_to")
        )
        history = join_lookup(
            existing.filter(version == 0), first_reports, SALES_KEY
        ).unionByName(reports)
        history = history.withColumn("is_current", col("valid_to").isNull())
        table.replace(history.select(*_COLUMNS, *MONTH_KEY), months)


def _assign_versions(reports: DataFrame, checkpoint: Store) -> DataFrame:
    """Deduplicate reports and add version_number and valid_to.

    This normally takes a single shuffle. Only hot keys, with too many reports for one task, are ranked across tasks.
    """

    def assign_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*SALES_KEY).orderBy(
            asc_nulls_last("valid_from"), "report_id"
        )
        version_columns = {
            "version_number": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
        return df.repartition(*SALES_KEY).distinct().withColumns(version_columns)

    if is_small(reports) or not (hot_keys := HotKeys(reports, SALES_KEY)):
        return assign_with_window(reports)
    version = col("version_number")
    ranked = _VERSION_RANKING.positions(reports.filter(hot_keys.is_hot()).distinct())
    hot_versions = checkpoint(
        ranked.select(
            *reports.columns, col("position").cast("int").alias("version_number")
        )
    )
    end_times = hot_versions.select(
        *SALES_KEY,
        (version - 1).alias("version_number"),
        col("valid_from").alias("valid_to"),
    )
    return assign_with_window(reports.filter(~hot_keys.is_hot())).unionByName(
        join_lookup(hot_versions, end_times, [*SALES_KEY, "version_number"])
    )


def update_versions(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Apply the feed in micro-batches to the version table, creating it if needed, and return the table."""
    tables = Tables(spark, input_folder)
    table = open_monthly_table(spark, table_folder)
    if not table.exists():
        init_version_history(table, tables.sales)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_versions(
            open_monthly_table(batch_df.sparkSession, table_folder), batch_df
        )

    scratch_folder = new_scratch_path(spark, "loads")
    run_available_now(
        for_each_batch(
            replay_table(tables, FEED, f"{scratch_folder}/inbox"),
            process_batch,
            scratch_folder,
        )
    )
    return table.read().select(*_COLUMNS)


def sales_as_of(
    spark: SparkSession, table_folder: str, moment: datetime.datetime | str
) -> DataFrame:
    """Return the sales rows as of ``moment``. Strings are parsed in the session time zone."""
    moment = lit(moment).cast("timestamp")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_effective = (valid_from.isNull() | (valid_from <= moment)) & (
        valid_to.isNull() | (moment < valid_to)
    )
    return (
        open_monthly_table(spark, table_folder)
        .read()
        .filter(is_effective)
        .select(*SALES.names, "report_id")
    )

"""Helpers to read the enriched table and register it as a temporary SQL view."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.schemas import ENRICHED_COLUMNS, require_columns
from tillscope.sources.versioned import read_stored_table

# Maps canonical column names to CSV header names. Unlisted columns differ at most in case.
HEADER_NAMES = {
    "week_date": "Date",
    "is_holiday": "IsHoliday",
    "store_type": "Type",
    "store_size": "Size",
    "sales_year": "Year",
    "sales_month": "Month",
    "week_of_year": "WeekOfYear",
}


def read_enriched(
    spark: SparkSession, folder: str, required: Iterable[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Read an enriched table, normalize any CSV-style column names and validate that required columns exist."""
    df = read_stored_table(spark, folder)
    canonical_names = {header.lower(): name for name, header in HEADER_NAMES.items()}
    enriched = df.toDF(
        *(canonical_names.get(name.lower(), name.lower()) for name in df.columns)
    )
    require_columns(enriched, required)
    return enriched


def register_enriched(
    spark: SparkSession,
    folder: str,
    view: str = "enriched",
    *,
    header_names: bool = False
) -> None:
    """Register an enriched table as a temporary view, optionally using the CSV header names for its columns."""
    read_enriched(spark, folder).withColumnsRenamed(
        HEADER_NAMES if header_names else {}
    ).createOrReplaceTempView(view)

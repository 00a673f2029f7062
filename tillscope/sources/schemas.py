"""Input table schemas and column groups shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
INDICATORS = ("temperature", "fuel_price", "cpi", "unemployment")
MEASURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")
STORE_ATTRIBUTES = ("store_type", "store_size")
MONTH_KEY = ("sales_year", "sales_month")
CALENDAR_COLUMNS = (*MONTH_KEY, "week_of_year")

SERIES_KEY = ("store", "dept")
SALES_KEY = (*SERIES_KEY, "week_date")
SALES_FACT_COLUMNS = (*SALES_KEY, "weekly_sales")
FEATURES_KEY = ("store", "week_date")
FEATURES_JOIN_KEY = (*FEATURES_KEY, "is_holiday")

ENRICHED_COLUMNS = (
    *FEATURES_JOIN_KEY,
    "dept",
    "weekly_sales",
    *MEASURES,
    *STORE_ATTRIBUTES,
    *CALENDAR_COLUMNS,
    "markdown_total",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = _schema(
    store=LongType(),
    dept=LongType(),
    week_date=DateType(),
    weekly_sales=DoubleType(),
    is_holiday=BooleanType(),
)
FEATURES = _schema(
    store=LongType(),
    week_date=DateType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    is_holiday=BooleanType(),
)
STORES = _schema(store=LongType(), store_type=StringType(), store_size=IntegerType())
SCORING = _schema(
    store=LongType(), dept=LongType(), week_date=DateType(), is_holiday=BooleanType()
)
FEED = StructType(
    [
        StructField("report_id", LongType()),
        *SALES,
        StructField("reported_at", TimestampType()),
    ]
)
UPLOADS = _schema(
    upload_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    file_text=StringType(),
)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"

"""The retail chain's input tables, stored as Parquet in one folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources import schemas
from tillscope.sources.schemas import FEATURES_KEY, SALES_KEY


@dataclass(frozen=True)
class Table:
    """An input table's name and declared schema."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class Dataset(Table):
    """One of the four raw tables also available as CSV, with its file name, key columns and description."""

    file_name: str
    key: tuple[str, ...]
    role: str


SALES = Dataset(
    "dept_week_sales",
    schemas.SALES,
    "train.csv",
    SALES_KEY,
    "Weekly sales per store and department",
)
FEATURES = Dataset(
    "store_week_features",
    schemas.FEATURES,
    "features.csv",
    FEATURES_KEY,
    "Weather, prices, promotions",
)
STORES = Dataset(
    "stores",
    schemas.STORES,
    "stores.csv",
    ("store",),
    "Type and floor area of each store",
)
SCORING = Dataset(
    "scoring_weeks", schemas.SCORING, "test.csv", SALES_KEY, "Future weeks to forecast"
)
RAW_DATASETS = (SALES, FEATURES, STORES, SCORING)
FEED = Table("sales_feed", schemas.FEED)
UPLOADS = Table("csv_uploads", schemas.UPLOADS)


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in one folder."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's path, which may be a single Parquet file or a folder of Parquet files."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    @property
    def sales(self) -> DataFrame:
        """Historical weekly sales up to the cutoff. May contain duplicate keys, with equal or different amounts."""
        return self.read(SALES)

    @property
    def features(self) -> DataFrame:
        """Weekly features for each store. Rows with the same store and week are exact duplicates."""
        return self.read(FEATURES)

    @property
    def stores(self) -> DataFrame:
        """The store dimension, with one row per listed store."""
        return self.read(STORES)

    @property
    def scoring(self) -> DataFrame:
        """The weeks to forecast. Rows with the same key are exact duplicates."""
        return self.read(SCORING)

    @property
    def feed(self) -> DataFrame:
        """New weeks and corrections sent after the history cutoff. Rows sharing a report_id are exact duplicates."""
        return self.read(FEED)

    @property
    def uploads(self) -> DataFrame:
        """One row per uploaded file, with its full text."""
        return self.read(UPLOADS)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

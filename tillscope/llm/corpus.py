"""Corpus tables and helpers shared by all document operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tillscope.operators.ranking import Ranking

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Corpus:
    """Reads the Parquet tables in a corpus folder."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """One row per document."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """One row per crawled web page."""
        return self._read("pages", PAGES_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self._read("benchmark", BENCHMARK_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self._read("labels", LABELS_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def word_count(column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def pack_rows(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``cols`` to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *cols)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per doc_id, plus all rows with a null doc_id.

    The initial check for duplicates reads only the doc_id column.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    hashed_df = pack_rows(docs_with_id, "doc_id").withColumn(
        "content", xxhash64(to_json("row"))
    )
    deduplicated_df = Ranking("content", within=["doc_id"]).top_rows(
        hashed_df, "number", 1
    )
    return deduplicated_df.select("row.*").union(docs.filter(col("doc_id").isNull()))

"""Read and write web archives, and archive a crawl with payload deduplication.

Paths are resolved as in Spark's built-in sources, so one without a scheme refers to the cluster's default file system.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract,
    sha1,
    spark_partition_id,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillscope.llm.warc.source import FULL_SCHEMA, SCHEMA, WarcSource
from tillscope.operators.skew import join_lookup
from tillscope.sources.files import to_qualified_uri
from tillscope.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``, selecting ``columns`` of the source schema (default: all).

    Predicates on header columns are pushed down and evaluated before a block is read. ``payload`` holds the raw bytes
    as sent. ``columns`` may also include ``body``, the payload without transfer and content encodings, and ``text``,
    the body as a string; both are null if an encoding can't be decoded. A corrupt archive raises an error that names
    the file.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    schema = StructType([FULL_SCHEMA[name] for name in columns or SCHEMA.names])
    records = spark.read.load(
        to_qualified_uri(spark, path),
        WarcSource.name(),
        schema,
        partitionBytes=partition_bytes,
    )
    # Spark keeps one set of pushed filters per load, so filters would leak between two uses of this DataFrame.
    # An always-true filter that Spark can't reorder acts as a barrier, so only ``where`` is pushed down.
    return records.filter(lit(True) if where is None else where).filter(
        spark_partition_id() >= 0
    )


def write_warc(records: DataFrame, path: str, **options: str | int) -> None:
    """Append ``records``, which have a subset of the source's columns, to the archives under ``path``."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.save(
        to_qualified_uri(records.sparkSession, path),
        WarcSource.name(),
        "append",
        **options,
    )


def build_page_records(
    pages: DataFrame, crawl: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (page_id, url, html), with an ID derived from ``crawl`` and page_id.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest page_id becomes a
    response and the others become revisits that refer to it. Revisits would save no space on smaller payloads. Null
    html becomes an empty payload, a null URL omits its header, and line breaks in a URL are percent-encoded. Payloads
    are never truncated. Duplicate rows produce duplicate records, a row with a null page_id becomes a response, and
    other columns are ignored.
    """
    payload = col("payload")
    page_id = col("page_id")
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", sha1(payload))
    digest_groups = pages.filter(length(payload) >= min_revisit_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.max(page_id).alias("original"), F.min(page_id).alias("least")
    )
    duplicate_digests = materialize(
        digest_groups.filter(col("least") < col("original")).drop("least")
    )
    is_revisit = page_id < col("original")
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length(payload),
    }
    return join_lookup(pages, duplicate_digests, ["digest"]).select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _format_record_id(crawl, page_id).alias("record_id"),
        make_valid_utf8("url").alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _format_record_id(crawl, col("original"))).alias("refers_to"),
        when(
            is_revisit,
            _create_string_map({"WARC-Profile": lit(_IDENTICAL_PAYLOAD_PROFILE)}),
        ).alias("headers"),
        lit(200).alias("http_status"),
        _create_string_map(http_headers).alias("http_headers"),
        when(is_revisit, None).otherwise(payload).alias("payload"),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from archives of records created by :func:`build_page_records`.

    Returns page_id, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex), ``record_type``, the page_id that a revisit
    ``refers_to``, url and html. A response's size and digest are computed from its payload; a revisit has null html
    and takes them from its headers.
    """
    columns = [
        "record_type",
        "record_id",
        "target_uri",
        "payload_digest",
        "refers_to",
        "http_headers",
        "payload",
    ]
    records = read_warc(
        spark, path, columns, col("record_type").isin(RESPONSE, REVISIT)
    )
    response_payload = when(col("record_type") == RESPONSE, col("payload"))
    content_length = col("http_headers")["content-length"].try_cast("bigint")
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        coalesce(length(response_payload), content_length).alias("payload_bytes"),
        coalesce(
            sha1(response_payload), substring_index("payload_digest", ":", -1)
        ).alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        col("target_uri").alias("url"),
        response_payload.cast("string").alias("html"),
    )


def _create_string_map(entries: dict[str, Column]) -> Column:
    return map_from_arrays(
        lit(list(entries)), array(*(value.cast("string") for value in entries.values()))
    )


def _format_record_id(crawl: str, page_id: Column) -> Column:
    return concat(lit(f"<urn:crawl:{crawl}:page:"), page_id.cast("string"), lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r":page:(-?\d+)>$", 1).try_cast("bigint")

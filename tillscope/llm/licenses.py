"""Licence detection by normalized text digest, using only built-in DataFrame functions.

Normalization lower-cases the text, strips copyright lines, list markers, punctuation and whitespace, and standardizes
spelling variants. Matching is exact on the digest of the normalized text, so a single changed word prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillscope.llm.corpus import text_or_empty
from tillscope.llm.license_texts import iter_builtin_licenses
from tillscope.sources.tables import create_local_dataframe

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")
# Maps variant word stems to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
_LINE_START = r"(?m)^[^\p{L}\p{N}\r\n©(]*+"
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|[©<\[{]|\d{4})|©|\(c\)\h*+\d{4}).*+(?:\R\W*+all rights reserved)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_MAX_BROADCAST_DIGESTS = 500_000


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licences as a (license, terms, text) DataFrame that callers can extend."""
    return create_local_dataframe(
        spark, iter_builtin_licenses(), "license string, terms string, text string"
    )


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each full text and full line of ``docs`` (doc_id, text) against ``known_licenses`` (license, terms, text).

    Returns one row per document: doc_id, ``digest``, the ``license`` matching the full text, the sorted ``licenses``
    matching the text or any line, and their most restrictive ``terms``. Null and empty texts get the digest of the
    empty string and no licence. Texts are never truncated. If several licences normalize to the same text, the name
    that sorts first is used. Rows are deduplicated by doc_id and normalized text, and other columns are ignored.
    """
    normalized = docs.select("doc_id", _normalize_lines(text_or_empty()).alias("bare"))
    hashed = normalized.withColumn("digest", _digest(col("bare")))
    lines = split(_normalize_spelling(col("bare")), "\n")
    lookup_keys = concat(
        array("digest"), transform(lines, lambda line: sha2(line, 256))
    )
    probes = hashed.select(
        "doc_id", "digest", posexplode(lookup_keys).alias("part", "key")
    )
    is_full_text = col("part") == 0
    matches = probes.join(_build_digest_lookup(known_licenses), "key", "left").filter(
        is_full_text | col("license").isNotNull()
    )
    return matches.groupBy("doc_id", "digest").agg(
        F.min(when(is_full_text, col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
        F.max(
            struct(array_position(lit(list(LICENSE_CATEGORIES)), col("terms")), "terms")
        ).terms.alias("terms"),
    )


def _normalize_lines(text: Column) -> Column:
    """Lower-case the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    text = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    return regexp_replace(replace(text, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", "")


def _normalize_spelling(text: Column) -> Column:
    for variant, canonical in SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _digest(normalized_text: Column) -> Column:
    return sha2(_normalize_spelling(replace(normalized_text, lit("\n"))), 256)


def _build_digest_lookup(known_licenses: DataFrame) -> DataFrame:
    hashed = known_licenses.withColumn(
        "key", _digest(_normalize_lines(text_or_empty()))
    )
    valid_licenses = hashed.filter(
        col("license").isNotNull() & (col("key") != sha2(lit(""), 256))
    )
    digests = (
        valid_licenses.groupBy("key")
        .agg(F.min(struct("license", "terms")).alias("first"))
        .select("key", "first.*")
    )
    return (
        broadcast(digests)
        if known_licenses.count() <= _MAX_BROADCAST_DIGESTS
        else digests
    )

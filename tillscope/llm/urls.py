"""URL parsing, tokenization and allow/block list matching by host and path, using only DataFrame functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from tillscope.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the sorted, distinct alphabetic tokens of the host, path and query, e.g. ``host:casino``, ``path:en``."""

    def tokenize_part(part_name: str, group_index: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part_name}:"), token))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def match_url_rules(parsed_urls: DataFrame, explicit_rules: DataFrame) -> DataFrame:
    """Return the longest match in ``explicit_rules`` (rule, verdict), if any, for each distinct (host, path).

    A rule such as ``example.com/en/`` matches its host and all subdomains by path prefix. Ties on rule length go to the
    longer host, and block takes precedence if a rule is listed with both verdicts.
    """
    rule, labels = col("rule"), col("labels")
    host = substring_index(rule, "/", 1)
    rules = explicit_rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        "verdict",
        _ascii_lower(host).alias("domain"),
        substr(rule, length(host) + 1).alias("prefix"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(labels), lit(max_depth)))
    domains = transform(
        depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
    )
    host_suffixes = parsed_urls.withColumn("labels", split("host", r"\.")).withColumn(
        "domain", explode(domains)
    )
    candidates = join_lookup(
        host_suffixes.select("host", "path", "domain"), rules, ["domain"], "inner"
    )
    precedence = struct(length(rule), length("domain"), "verdict", "rule")
    best_matches = (
        candidates.filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

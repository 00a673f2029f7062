"""A URL filter based on association rules, using only DataFrame functions and MLlib's FP-growth.

Each labelled URL is a basket of tokens, plus a label if it is unwanted. Token itemsets that predict the label become
block rules, which classify the URLs that the explicit allow/block list doesn't cover.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from tillscope.llm.association_rules import RuleMiner, match_rules
from tillscope.llm.urls import (
    ALLOW,
    BLOCK,
    match_url_rules,
    url_host,
    url_path,
    url_tokens,
)
from tillscope.operators.skew import join_lookup
from tillscope.sources.scratch import materialize, workspace

# Words that mark a page as gambling, adult or pharmacy spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def label_by_content(pages: DataFrame, words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Return weak labels (url, unwanted) for an unlabelled crawl, flagging pages that contain any of ``words``."""
    pattern = "|".join(rf"\Q{word}\E" for word in words)
    return pages.select(
        "url", col("html").rlike(rf"(?i)\b(?:{pattern})\b").alias("unwanted")
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.9,
    basket_size: int = 12,
) -> DataFrame:
    """Mine (url, unwanted) rows for the minimal sets of ``tokens`` that predict an unwanted URL, with their metrics.

    ``support`` is the fraction of all labelled URLs that contain the tokens and are unwanted; at least ``min_urls``
    such URLs are required. ``confidence`` is the fraction of URLs containing the tokens that are unwanted. ``key`` is
    a rule's rarest token. Null labels are ignored, duplicate rows are each counted, and unlabelled input gives no rules.

    URLs are never truncated. ``basket_size`` bounds the cost of FP-growth and doesn't affect the results.
    """
    with workspace(labelled_urls.sparkSession) as store:
        tokenized = labelled_urls.select(
            url_tokens(col("url")).alias("tokens"), col("unwanted").cast("boolean")
        )
        urls = store(tokenized).filter(col("unwanted").isNotNull())
        count_aggs = count("*").alias("urls"), count_if("unwanted").alias("bad")
        baskets = store(urls.groupBy("tokens").agg(*count_aggs))
        total = max(urls.count(), 1)
        rules = RuleMiner(
            baskets, max(min_support * total, min_urls), min_confidence, store
        ).smallest_rules(basket_size)
        confidence = (col("bad") / col("urls")).alias("confidence")
        support = (col("bad") / total).alias("support")
        return materialize(
            rules.select(col("wanted").alias("tokens"), "key", support, confidence)
        )


def classify_urls(
    pages: DataFrame, explicit_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return page_id, host, path, the matching explicit ``rule`` and the verdict per row of ``pages`` (page_id, url).

    If none of ``explicit_rules`` matches, a URL is blocked if any of ``mined_rules`` does, and allowed otherwise.
    ``mined_rule`` and ``confidence`` always report the highest-confidence mined match. A null or empty URL, or one
    without ``://``, has an empty host and path and is allowed. URLs are never truncated, duplicate rows get identical
    results, and other columns are ignored.
    """
    url = col("url")
    url_parts = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_tokens(url).alias("tokens"),
    )
    parsed_urls = materialize(pages.select("page_id", *url_parts))
    matches = match_rules(
        parsed_urls.select("tokens").distinct(),
        mined_rules.withColumnRenamed("tokens", "wanted"),
    )
    best_matches = matches.groupBy("tokens").agg(
        F.max(struct("confidence", "support", "wanted")).alias("surest")
    )
    joined = join_lookup(parsed_urls, best_matches, ["tokens"])
    joined = join_lookup(
        joined,
        match_url_rules(parsed_urls, explicit_rules),
        ["host", "path"],
        keys_from=parsed_urls,
    )
    verdict = coalesce(
        "verdict", when(col("surest").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    mined_rule = col("surest.wanted").alias("mined_rule")
    return joined.select(
        "page_id", "host", "path", "rule", verdict, mined_rule, "surest.confidence"
    )

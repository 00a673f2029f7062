"""Benchmark decontamination: find documents containing exact or near matches of passages from evaluation items.

The benchmark is sent to tasks in blocks of bounded size, and each block is matched against all documents in one scan.
The search never shuffles document text, so passages shared by many documents do not cause skew.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillscope.llm.bloom import anti_join_subset
from tillscope.llm.corpus import text_or_empty
from tillscope.llm.qgram_search import MatchRule, PassageIndex
from tillscope.llm.texts import TextMetricsFn, compute_text_metrics
from tillscope.sources.scratch import materialize

BLOCK_CHARS = 500_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` (doc_id, text) and an item of ``benchmark`` (item_id, text).

    ``coverage`` is the fraction of the item's windows that matched, ``edits`` is the minimum edit distance among them,
    and ``end`` is the exclusive end offset of that best match in the document. Null or empty documents and items never
    match, and neither is truncated. Duplicate items count once, and other columns are ignored.

    ``block_chars`` is the approximate size of a block of items. It bounds task memory and does not affect results.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    n_blocks = max(
        math.ceil((items.agg(F.sum(length("text"))).first()[0] or 0) / block_chars), 1
    )
    item_block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_leaks = (
        _find_leaks_in_block(items.filter(item_block_id == block_id), docs, rule)
        for block_id in range(n_blocks)
    )
    return reduce(DataFrame.union, map(materialize, block_leaks))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Summarise :func:`find_leaks` for each row of ``docs`` as doc_id, ``contaminated``, ``n_items`` and ``leaks``.

    Rows with the same doc_id, including null, report the same leaks.
    """
    leaks = sort_array(
        collect_set(struct("item_id", "coverage", "edits", "end"))
    ).alias("leaks")
    leaks_by_doc = (
        find_leaks(docs, benchmark, rule)
        .groupBy(col("doc_id").alias("leaking"))
        .agg(leaks)
    )
    report = docs.select("doc_id").join(
        leaks_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    leaks = coalesce("leaks", array())
    n_items = size(array_distinct(leaks.item_id))
    return report.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated, preserving all columns."""
    return anti_join_subset(docs, find_leaks(docs, benchmark, rule))


def _find_leaks_in_block(
    block: DataFrame, docs: DataFrame, rule: MatchRule
) -> DataFrame:
    items = block.toArrow()
    item_ids = items["item_id"].combine_chunks()
    passages = items["text"].combine_chunks()

    def build_search_fn() -> TextMetricsFn:
        index = PassageIndex(passages, rule)

        def search(texts: pa.Array) -> tuple:
            matches = index.search(texts)
            passage_idx = matches.passage.to_numpy()
            columns = (
                item_ids.take(passage_idx),
                matches.windows / index.n_windows[passage_idx],
                matches.edits,
                matches.end,
            )
            leaks = pa.StructArray.from_arrays(
                list(map(pa.array, columns)), ["item_id", "coverage", "edits", "end"]
            )
            return (
                pa.ListArray.from_arrays(
                    np.searchsorted(matches.text, np.arange(len(texts) + 1)), leaks
                ),
            )

        return search

    leak_schema = f"{block.schema['item_id'].simpleString()}, coverage:double, edits:bigint, end:bigint"
    results = docs.select(
        "doc_id",
        compute_text_metrics(
            build_search_fn, f"leaks array<struct<{leak_schema}>>"
        ).alias("found"),
    )
    return results.select("doc_id", inline("found.leaks"))

"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

A document's expected copy count is target / source size. Within a source, documents are assigned consecutive
intervals of that length, starting at a random offset, and each is sampled once per integer in its interval.
Documents are ordered by size, so the sampled word count differs from the target by less than the size of the
largest document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillscope.llm.corpus import pack_rows, word_count
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.plans.sizing import get_shuffle_partitions
from tillscope.sources.scratch import materialize

# Fractional bits in the fixed-point copy counts. Fixed point keeps prefix sums exact in any summation order.
_PART_BITS = 24
_CELL_SCHEMA = "struct<origin: struct<source: string>, size: bigint, slice: bigint>"


class SourceMix:
    """Computes word counts per source of ``docs`` (doc_id, text, source) and samples weighted mixes.

    A null source is treated as a separate source. Documents without words, including null texts, are never sampled.
    Every row counts as a document, including duplicates and rows with a null doc_id. Sampling is deterministic for a
    given ``seed`` on any cluster.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs = docs
        self._seed = seed
        self._slice_bits = get_shuffle_partitions(docs.sparkSession).bit_length()
        self._sized = materialize(docs.select("doc_id", *self._placement()))

    def sources(self) -> DataFrame:
        """Return one row per source, with its total word count as ``source_size``."""
        by_source = self._sized.groupBy(col("cell.origin.source").alias("source"))
        return by_source.agg(F.sum("cell.size").alias("source_size"))

    def plan(self, targets: DataFrame) -> DataFrame:
        """Return the per-document plan: doc_id, size, source_size, target, ``taken`` words, ``copies`` and source.

        ``targets`` comes from :func:`compute_source_targets`. Sources missing from it are not sampled.
        """
        sampled_words = (col("copies") * col("cell.size")).alias("taken")
        copy_counts = self._with_copies(self._sized, targets)
        return copy_counts.select(
            "doc_id",
            "cell.size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "cell.origin.source",
        )

    def sample(self, targets: DataFrame) -> DataFrame:
        """Replicate full document rows according to :meth:`plan`, adding or replacing a 1-based ``copy`` column."""
        sampled = self._with_copies(
            pack_rows(self._docs, *self._placement()), targets
        ).filter(col("copies") > 0)
        replicated = sampled.select(
            "row", explode(sequence(lit(1), col("copies").cast("int"))).alias("copy")
        )
        return replicated.select(
            col("row").withField("copy", col("copy")).alias("row")
        ).select("row.*")

    def _placement(self) -> list[Column]:
        """Build the sort keys: size, then a seeded hash whose leading bits bucket equal-sized documents into cells."""
        doc_hash = xxhash64(lit(self._seed), "doc_id", "text")
        # Null struct fields compare as equal, so wrapping the source makes the join key null-safe.
        source_key = struct("source").alias("origin")
        cell = struct(
            source_key,
            word_count().alias("size"),
            shiftright(doc_hash, 64 - self._slice_bits).alias("slice"),
        )
        # Match the materialized schema so the join key needs no cast and the window can reuse the join's shuffle.
        return [cell.cast(_CELL_SCHEMA).alias("cell"), doc_hash.alias("draw")]

    def _with_copies(self, docs: DataFrame, targets: DataFrame) -> DataFrame:
        start = col("cell_start") + _exclusive_running_sum(
            "expected", Window.partitionBy("cell").orderBy("draw")
        )
        intervals = docs.join(self._cells(targets), "cell").withColumn("start", start)
        end = col("start") + col("expected")
        return intervals.withColumn(
            "copies", shiftright(end, _PART_BITS) - shiftright("start", _PART_BITS)
        )

    def _cells(self, targets: DataFrame) -> DataFrame:
        """Compute each cell's start offset within its source. Window partitions hold only one row per size or slice."""
        cells = self._sized.groupBy("cell").count().select("cell", "cell.*", "count")
        size_counts = cells.groupBy("origin", "size").agg(F.sum("count").alias("count"))
        target_lookup = targets.select(
            struct("source").alias("origin"), "source_size", "target"
        )
        sampling_rate = when(col("size") > 0, try_divide("target", "source_size"))
        expected_copies = coalesce(
            F.round(sampling_rate * (1 << _PART_BITS)).cast("bigint"), lit(0)
        )
        size_counts = join_lookup(size_counts, target_lookup, ["origin"]).withColumn(
            "expected", expected_copies
        )
        random_offset = pmod(xxhash64(lit(self._seed), "origin"), lit(1 << _PART_BITS))
        length = col("count") * col("expected")
        size_start = random_offset + _exclusive_running_sum(
            length, Window.partitionBy("origin").orderBy("size")
        )
        cells = cells.join(
            size_counts.withColumn("size_start", size_start).drop("count"),
            ["origin", "size"],
        )
        cell_start = col("size_start") + _exclusive_running_sum(
            length, Window.partitionBy("origin", "size").orderBy("slice")
        )
        return cells.select(
            "cell", "source_size", "target", "expected", cell_start.alias("cell_start")
        )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    ranked = Ranking("source", descending=False).positions(sources)
    weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(
    source_weights: DataFrame, volume: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Add a ``target`` to (source, source_size, weight): its weighted share of ``volume`` times the total word count.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed among the remaining
    sources. Sources without a positive weight get a target of 0.
    """
    sources = materialize(
        source_weights.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale, previous_scale = 0.0, -1.0
    while previous_scale < scale < math.inf:
        is_capped = (weight > 0) & (cap <= weight * scale)
        remaining_words = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        previous_scale = scale
        scale = math.inf if next_scale is None else next_scale
    return sources.withColumn(
        "target", when(weight > 0, least(cap, weight * scale)).otherwise(0.0)
    )


def _exclusive_running_sum(value: str | Column, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )

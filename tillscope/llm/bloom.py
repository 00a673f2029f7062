"""Prefilter selective joins with a Bloom filter to avoid shuffling most non-matching rows.

The broadcast filter has a fixed size. As it fills up, more false positives are left for the join to remove.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from tillscope.llm.corpus import pack_rows

_NUM_WORDS = 1 << 20
_BITS_PER_KEY = 3
# Number of keys at which the false positive rate reaches about 50%.
_CAPACITY = 32 * _NUM_WORDS


def bloom_filter_rows(df: DataFrame, subset: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``subset``, plus a few false positives."""
    return _join_bloom_filter(df, subset, key, "left_semi")


def join_subset(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Inner join large document rows to ``subset`` on doc_id, without shuffling most non-matching rows.

    Rows that pass the filter are always shuffled to balance downstream work, since matches may be clustered.
    """
    return bloom_filter_rows(docs, subset, "doc_id").join(
        subset.hint("merge"), "doc_id"
    )


def left_join_subset(
    docs: DataFrame, subset: DataFrame, capacity: int = _CAPACITY
) -> DataFrame:
    """Like :func:`join_subset`, but as a left join with null-safe equality on doc_id.

    Skipping the shuffle for non-matching rows costs a second scan, which is only worthwhile if ``subset`` has at most
    ``capacity`` rows.
    """
    lookup_df = subset.withColumnRenamed("doc_id", "_named").hint("merge")

    def left_join(df: DataFrame) -> DataFrame:
        return df.join(lookup_df, col("doc_id").eqNullSafe(col("_named")), "left").drop(
            "_named"
        )

    if subset.count() > capacity:
        return left_join(docs)
    unmatched_df = _join_bloom_filter(docs, subset, "doc_id", "left_anti")
    return left_join(bloom_filter_rows(docs, subset, "doc_id")).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def anti_join_subset(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose doc_id is not in ``subset``, preserving all columns."""
    flagged_df = left_join_subset(
        pack_rows(docs, "doc_id"), subset.select("doc_id", lit(True).alias("named"))
    )
    return flagged_df.filter(col("named").isNull()).select("row.*")


def _join_bloom_filter(
    df: DataFrame, subset: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = pmod(xxhash64(key), lit(_NUM_WORDS))
    one = lit(1).cast("bigint")
    hash_bits = (
        call_function("shiftleft", one, F.hash(key, lit(seed)))
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, hash_bits)
    keys = subset.select(col(key).cast(df.schema[key].dataType))
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )

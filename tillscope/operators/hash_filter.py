"""Shuffle-free set membership tests for large numbers of 64-bit hashes.

The Bloom filter is sized to the set and broadcast as dense pages, so each probe reads a single word of memory.
Its size is capped. Beyond the cap the false positive rate rises, but there are never false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    when,
)

_PAGE_BITS = 10
_MAX_PAGES = 1 << 13
_HASHES_PER_WORD = 3
# Each word stores its slot index above these bits, so sorting a page's words orders them by slot.
_WORD_BITS = 63 - _PAGE_BITS
# The low 32 bits of a hash select the word, and each of the four high bytes selects a bit within it.
_BIT_SHIFTS = (32, 40, 48, 56)


class BloomFilter:
    """Bloom filter over a single-column DataFrame of about ``count`` hashes. It is rebuilt on every use."""

    def __init__(self, hashes_df: DataFrame, count: int):
        self._page_count = min(
            1 << (count // _HASHES_PER_WORD >> _PAGE_BITS).bit_length(), _MAX_PAGES
        )
        hash_value = col("value")
        padding_df = hashes_df.sparkSession.range(
            self._page_count << _PAGE_BITS
        ).select("id", lit(False))
        values_df = (
            hashes_df.select("*", lit(True))
            .union(padding_df)
            .toDF("value", "is_member")
        )
        paged_df = values_df.withColumn("_page", self._page(hash_value)).repartition(
            "_page"
        )
        bitmask = bit_or(when(col("is_member"), _bits(hash_value)).otherwise(0))
        words_df = paged_df.groupBy(
            "_page", _slot(hash_value).cast("bigint").alias("slot")
        ).agg(bitmask.alias("bits"))
        packed_word = shiftleft("slot", _WORD_BITS).bitwiseOR(col("bits"))
        self._pages = words_df.groupBy("_page").agg(
            sort_array(collect_list(packed_word)).alias("_words")
        )

    def likely(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return all rows whose ``hash_col`` is in the set, plus any false positives."""
        return self._tested(df, hash_col, True)

    def absent(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return the rows that are definitely not in the set, the exact complement of :meth:`likely`."""
        return self._tested(df, hash_col, False)

    def _tested(self, df: DataFrame, hash_col: str, keep_matches: bool) -> DataFrame:
        """Probe the filter with an inner broadcast join.

        Spark would push a semi-join below the hash projection and recompute the hash for every reference.
        """
        hash_value = col(hash_col)
        is_match = col("_words")[_slot(hash_value)].bitwiseAND(
            _bits(hash_value)
        ) == _bits(hash_value)
        join_condition = (self._page(hash_value) == col("_page")) & (
            is_match if keep_matches else ~is_match
        )
        return df.join(broadcast(self._pages), join_condition).drop("_page", "_words")

    def _page(self, hash_value: Column) -> Column:
        return shiftright(hash_value, _PAGE_BITS).bitwiseAND(self._page_count - 1)


def _slot(hash_value: Column) -> Column:
    return hash_value.bitwiseAND((1 << _PAGE_BITS) - 1).cast("int")


def _bits(hash_value: Column) -> Column:
    high_bytes = (
        shiftright(hash_value, shift).bitwiseAND(255).cast("int")
        for shift in _BIT_SHIFTS
    )
    positions = (shiftright(byte * _WORD_BITS, 8) for byte in high_bytes)
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions),
    )

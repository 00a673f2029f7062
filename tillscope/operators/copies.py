"""Assign an index to exact duplicate rows so that each one hashes independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from tillscope.operators.hash_filter import BloomFilter
from tillscope.operators.repeats import bucketed_hash, find_duplicate_hashes
from tillscope.plans.sizing import (
    is_small,
    is_file_scan,
    get_shuffle_partitions,
    compute_task_count,
)
from tillscope.session import NARROW_ROW_ARROW_CONF, temporary_settings
from tillscope.sources.scratch import store_step

COPY_INDEX = "_copy"
COPIES_PER_BLOCK = 10_000
_HASH = "_row_hash"


def number_duplicates(rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Add ``_copy``, a zero-based index within each set of identical rows, unless the column already exists.

    Hashing a row with its index distributes any table evenly while depending only on the table's content.
    For large tables, only the hashes are shuffled, followed by the candidate duplicates. ``key`` optionally names
    a few high-cardinality columns to hash, which is cheaper and gives the same result. ``rows`` is evaluated once.
    """
    if COPY_INDEX in rows.columns:
        return rows
    if is_small(rows):
        return _number_duplicates_by_count(rows)
    source_df = rows if is_file_scan(rows) else store_step(rows)
    short_hash = bucketed_hash(
        key or rows.columns,
        max(get_shuffle_partitions(rows.sparkSession), compute_task_count(source_df)),
    )
    with temporary_settings(rows.sparkSession, NARROW_ROW_ARROW_CONF):
        # Rehash the short hashes because the Bloom filter needs entropy in all 64 bits.
        duplicate_hashes = store_step(
            find_duplicate_hashes(source_df.select(short_hash)).select(
                xxhash64("hash").alias(_HASH)
            )
        )
    hashed_df = source_df.withColumn(_HASH, xxhash64(short_hash))
    bloom_filter = BloomFilter(duplicate_hashes, duplicate_hashes.count())
    unique_df = (
        bloom_filter.absent(hashed_df, _HASH)
        .drop(_HASH)
        .withColumn(COPY_INDEX, lit(0).cast("long"))
    )
    return unique_df.union(
        _number_duplicates_by_count(bloom_filter.likely(hashed_df, _HASH).drop(_HASH))
    )


def _number_duplicates_by_count(rows: DataFrame) -> DataFrame:
    """Number duplicates by counting each distinct row and exploding the count into indices.

    Duplicates are aggregated map-side and large counts are exploded in blocks, so no task holds all copies.
    """
    counts_df = store_step(rows.groupBy(*rows.columns).agg(count("*").alias("_copies")))
    copy_count = col("_copies")
    block_start = col("_first")
    single_block_df = counts_df.filter(copy_count <= COPIES_PER_BLOCK).withColumn(
        "_first", lit(0).cast("long")
    )
    block_offsets = explode(sequence(lit(0), copy_count - 1, lit(COPIES_PER_BLOCK)))
    multi_block_df = counts_df.filter(copy_count > COPIES_PER_BLOCK).withColumn(
        "_first", block_offsets
    )
    blocks_df = single_block_df.union(
        multi_block_df.repartition(get_shuffle_partitions(rows.sparkSession))
    )
    copy_indices = explode(
        sequence(block_start, least(block_start + COPIES_PER_BLOCK, copy_count) - 1)
    )
    return blocks_df.withColumn(COPY_INDEX, copy_indices).drop("_copies", "_first")

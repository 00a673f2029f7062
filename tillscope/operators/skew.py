"""Skew-aware joins and aggregations that distribute hot keys across tasks."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillscope.plans.sizing import is_small, get_shuffle_partitions, compute_task_count

SALT = "_salt"
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_KEY_HASH = "_key_hash"
_SALT_COUNT = "_salts"
_SAMPLE_FRACTION = 0.01
# Without a minimum, any key sampled from a small table would be classified as hot.
_MIN_SAMPLE_HITS = 8
# Salt buckets hash to arbitrary partitions and can collide, so each must be much smaller than a partition.
_SALTS_PER_PARTITION = 16
_ROWS_PER_BLOCK = 1024
# Key columns compress very well, so check the row count as well as the size before broadcasting them.
_SMALL_FACT_TABLE_ROWS = 1_000_000


def row_block_id(rows: DataFrame) -> Column:
    """Return an ID shared by only a few rows. Unlike a random value, it is stable across task retries.

    For Parquet scans, the ID is derived from the row index in the file. This also splits large runs of exact
    duplicates, which compress so well that a single task reads them. Otherwise it is derived from the row's content.
    """
    try:
        row_index = rows.metadataColumn("_metadata").getField("row_index")
        rows.select(row_index)
    except AnalysisException:
        return xxhash64(spark_partition_id(), *rows.columns)
    return xxhash64(spark_partition_id(), floor(row_index / _ROWS_PER_BLOCK))


class HotKeys:
    """Detects and salts the keys that have more rows than an average shuffle partition.

    There are fewer hot keys than shuffle partitions, which bounds the data collected to the driver.
    Detection uses a sample, which affects only the partitioning and never the results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._key_hash = xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in rows.select(*keys).schema)
        )
        counts_df = (
            rows.select(*keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(self._key_hash.alias(_KEY_HASH))
            .count()
        )
        skew_ratio = (
            col("count")
            * get_shuffle_partitions(rows.sparkSession)
            / counts_df.agg(F.sum("count")).scalar()
        )
        candidates_df = counts_df.filter(col("count") >= _MIN_SAMPLE_HITS)
        salt_counts_df = candidates_df.select(
            _KEY_HASH, ceil(skew_ratio * _SALTS_PER_PARTITION).alias(_SALT_COUNT)
        )
        self._salts = dict(
            salt_counts_df.filter(col(_SALT_COUNT) > _SALTS_PER_PARTITION).collect()
        )

    def __len__(self) -> int:
        return len(self._salts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._key_hash.isin(list(self._salts))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        return rows.withColumn(
            SALT, pmod(row_block_id(rows), self._salt_count()).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return rows.withColumn(SALT, explode(sequence(lit(0), self._salt_count() - 1)))

    def _salt_count(self) -> Column:
        """Return the key's salt count, rounded up to a power of two so a few ``isin`` checks can replace a join."""
        keys_by_count = defaultdict(list)
        for key_hash, salt_count in sorted(self._salts.items()):
            keys_by_count[1 << (salt_count - 1).bit_length()].append(key_hash)
        return coalesce(
            *(when(self._key_hash.isin(keys), n) for n, keys in keys_by_count.items()),
            lit(1),
        )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that has few rows per key.

    A lookup that passes ``is_small`` is broadcast. A larger one uses a shuffle hash join if each of its
    partitions is small, and a sort-merge join otherwise. For a small fact table, such as a streaming
    micro-batch, the lookup is first filtered to the matching keys; for a large one, hot keys are salted.

    ``how`` is left, inner, left_semi or left_anti. ``keys_from`` is an optional DataFrame with the same
    join keys as ``fact_df`` that is cheaper to scan.
    """
    if is_small(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    join_hint = (
        "shuffle_hash"
        if is_small(lookup_df, parts=get_shuffle_partitions(fact_df.sparkSession))
        else "merge"
    )
    keys_df = fact_df if keys_from is None else keys_from
    if is_small(keys_df) and keys_df.count() <= _SMALL_FACT_TABLE_ROWS:
        lookup_df = lookup_df.join(
            broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi"
        )
    elif hot_keys := HotKeys(keys_df, keys):
        fact_df = hot_keys.scatter(fact_df)
        lookup_df = hot_keys.replicate(lookup_df)
        keys = [*keys, SALT]
        if fact_df.sparkSession.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF) == "false":
            # Spark would otherwise reuse the lookup's existing partitioning and ignore the salt.
            lookup_df = lookup_df.repartition(*keys)
    return fact_df.join(lookup_df.hint(join_hint), list(keys), how).drop(SALT)


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` with a single shuffle. All of its groupings and window partitions must include ``keys``.

    By default, ``func`` shuffles once per step. That pre-aggregates a hot key before it reaches one task, but
    shuffles all rows twice if the first grouping barely reduces the row count. Only hot keys and small
    inputs use that plan; all other rows are repartitioned by ``keys`` up front. Each task holds all of
    its groups in memory, so the partition count scales with the input size.
    """
    if is_small(rows):
        return func(rows)
    num_tasks = max(get_shuffle_partitions(rows.sparkSession), compute_task_count(rows))
    if hot_keys := HotKeys(rows, keys):
        return func(
            rows.filter(~hot_keys.is_hot()).repartition(num_tasks, *keys)
        ).union(func(rows.filter(hot_keys.is_hot())))
    return func(rows.repartition(num_tasks, *keys))

"""Deterministic partitioning of training data, so that seeded training is reproducible."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Bounds on rows per partition. Partition counts are rounded up to a multiple of eight to match typical core counts.
_MIN_ROWS_PER_PARTITION = 10_000
_MAX_ROWS_PER_PARTITION = 1_000_000
_PARTITION_STEP = 8


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``key_cols`` and sort each partition by all columns. The key must not be heavily skewed.

    MLlib sampling depends on partitioning and row order. With this layout, the same data produces the
    same model regardless of storage layout or cluster, and a partition is recomputed identically after
    executor loss. Pass ``row_count``, if known, to avoid an extra scan.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count == 0:
        raise EmptyTrainingSetError("There are no rows to train on")
    target_partitions = _PARTITION_STEP * math.ceil(
        row_count / (_MAX_ROWS_PER_PARTITION * _PARTITION_STEP)
    )
    n_partitions = min(
        target_partitions, math.ceil(row_count / _MIN_ROWS_PER_PARTITION)
    )
    sort_cols = [*key_cols, *(name for name in df.columns if name not in key_cols)]
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*sort_cols)

"""Shared size check for choosing broadcasts, hash joins and small-input fast paths."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from tillscope.sources.scratch import store_step

# Number of rows a task can aggregate, sort or cache in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def is_small(rows: DataFrame, parts: int = 1) -> bool:
    """Whether all that ``rows`` is computed from, cut into ``parts``, fits ``spark.sql.autoBroadcastJoinThreshold``.

    It adds up the whole sources and trusts no estimate of what filters or groupings leave. Sources
    of unknown size count as large, as does everything when the setting is -1. No job is run.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    leaf_sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(leaf_sizes) <= threshold * parts


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed for at most ``ROWS_PER_TASK`` rows each. Triggers a count."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a file scan of a single table with only filters and projections applied."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse if its input is large; otherwise let each consumer recompute it."""
    return rows if is_small(rows) else store_step(rows)


def ensure_min_parallelism(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition ``rows`` if it has fewer partitions than cores. Use before expensive per-row work.

    Rows with equal ``keys`` go to the same partition. A DataFrame with enough partitions is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )

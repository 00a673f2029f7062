"""Utilities for scoped caching, concurrent job submission and query plan inspection."""

import io
import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to memory and disk, and unpersist on exit, even if the block raises.

    Lineage is preserved, so blocks are recomputed after an executor loss. A DataFrame that is
    already cached is reused and stays cached.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so low-parallelism stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in submission order."""
    return map_concurrently(spark, lambda job: job(), jobs, at_once=len(jobs))


def explain_string(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string. Mode 'extended' also includes the logical plans."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def log_plan(name: str, rows: DataFrame) -> None:
    """Log the logical and physical plans of ``rows`` if debug logging is enabled."""
    if log.isEnabledFor(logging.DEBUG):
        log.debug(
            "Plans of %s:\n%s", name, explain_string(rows.select("*"), "extended")
        )


def execute_and_capture_plans(rows: DataFrame) -> tuple[int, dict[str, str]]:
    """Evaluate all rows and columns. Return the row count and each phase's plan, ending with the executed plan."""
    # A DataFrame memoizes its query plan, which may predate caching, so build a new one.
    query_execution = rows.select("*")._jdf.queryExecution()
    row_count = query_execution.toRdd().count()
    plans = {
        "parsed": query_execution.logical(),
        "analyzed": query_execution.analyzed(),
        "optimized": query_execution.optimizedPlan(),
        "physical": query_execution.executedPlan(),
    }
    return row_count, {phase: plan.toString() for phase, plan in plans.items()}

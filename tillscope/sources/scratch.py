"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import temporary_settings
from tillscope.sources.files import temporary_folder
from tillscope.sources.sinks import store_table


class Store(Protocol):
    """A callable that materializes a DataFrame as an optionally partitioned table and reads it back."""

    def __call__(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame: ...


_STEP_STORE: ContextVar[Store] = ContextVar("step_store")
# A materialized step is never recomputed, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder named in ``spark.checkpoint.dir``.

    Results are read from it lazily, so the library leaves it in place. All paths of one Spark
    application lie in one folder, which can be dropped once that application has ended.
    """
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage and snapshotting the data."""
    return store_table(rows, new_scratch_path(rows.sparkSession, "rows"), partition_by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit.

    Tables written by :func:`store_step` inside the block are also deleted. Use :func:`materialize`
    for results that must outlive the block.
    """
    with temporary_folder(
        spark, _application_folder(spark)
    ) as folder, temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):

        def materialize_in_workspace(
            rows: DataFrame, partition_by: Sequence[str] = ()
        ) -> DataFrame:
            return store_table(rows, f"{folder}/{uuid.uuid4().hex}", partition_by)

        token = _STEP_STORE.set(materialize_in_workspace)
        try:
            yield materialize_in_workspace
        finally:
            _STEP_STORE.reset(token)


def store_step(rows: DataFrame) -> DataFrame:
    """Write an operator's intermediate result to the innermost workspace, falling back to :func:`materialize`."""
    return _STEP_STORE.get(materialize)(rows)


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/tillscope-{spark.sparkContext.applicationId}"


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_mode_root().name


@cache
def _local_mode_root() -> tempfile.TemporaryDirectory:
    """Return the local-mode scratch folder, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillscope-", ignore_cleanup_errors=True)

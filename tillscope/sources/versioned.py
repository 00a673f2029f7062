"""A versioned Parquet table with atomic partition overwrites.

An in-place overwrite deletes before it writes, so a failure in between loses data. Here each commit
writes its partitions to a new directory, then adds a small numbered manifest that maps each
partition to its directory. Readers use the latest manifest; files are never modified or deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit
from pyspark.sql.types import StructType

from tillscope.plans.sizing import is_small
from tillscope.session import temporary_settings
from tillscope.sources.files import Folder
from tillscope.sources.tables import create_local_dataframe

_UNPARTITIONED = ""
_CHANGES = "changes"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each column of each open file has its own buffers, so this limit bounds memory usage per write task.
_OPEN_COLUMNS = 512


class VersionedTable:
    """A versioned table that supports one writer at a time.

    ``partition_by`` should name calendar columns (year, month, date) or low-cardinality buckets, so the
    partition count stays small regardless of row count. Without it, each commit overwrites the whole table.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)
        self._manifests = Folder(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none.

        Versions are contiguous, so an exponential search needs only a few lookups even for a long-running stream.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                key=lambda version: not self._has_version(version),
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(0)

    def partition_name(self) -> Column:
        """The name of a row's partition, such as ``sales_year=2022/sales_month=3``."""
        values = (
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self._partition_by
        )
        return format_string(
            "/".join(f"{name}=%s" for name in self._partition_by), *values
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition names for the rows in ``df``."""
        names_df = (
            df.select(*self._partition_by).distinct().select(self.partition_name())
        )
        return sorted(name for (name,) in names_df.collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits don't affect the result."""
        manifest = self._manifest(self.version())
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["partitions"]
        names = (
            folders if partitions is None else sorted(folders.keys() & set(partitions))
        )
        if not names:
            return create_local_dataframe(self._spark, [], schema)
        # Read the commit directories as partitions of one table. Unlike a union, a single scan exposes each row's
        # index within its file, which is used to salt heavily duplicated rows.
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/{_CHANGES}"
        )
        return reader.parquet(
            *(f"{self._path}/{folders[name]}/{name}" for name in names)
        ).select(*schema.names)

    def beside(self, name: str) -> "VersionedTable":
        """Return a table nested in this table's directory, with the same partitioning."""
        return VersionedTable(self._spark, f"{self._path}/{name}", self._partition_by)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions (the whole table by default) with ``df``.

        Streaming jobs pass their batch ID as ``batch`` for idempotency: already committed batches are skipped.
        """
        version = self.version()
        previous_manifest = (
            self._manifest(version) if version >= 0 else {"partitions": {}, "batch": -1}
        )
        if batch is not None and batch <= previous_manifest["batch"]:
            return
        replaced = (
            previous_manifest["partitions"].keys()
            if partitions is None
            else set(partitions)
        )
        unchanged = {
            name: folder
            for name, folder in previous_manifest["partitions"].items()
            if name not in replaced
        }
        new_folder = f"{_CHANGES}/change=v{version + 1}-{uuid.uuid4().hex}"
        manifest = {
            "schema": df.schema.jsonValue(),
            "partitions": unchanged
            | dict.fromkeys(self._write(df, f"{self._path}/{new_folder}"), new_folder),
            "batch": previous_manifest["batch"] if batch is None else batch,
        }
        self._manifests.create_json(f"{version + 1}.json", manifest)

    def _write(self, df: DataFrame, path: str) -> list[str]:
        """Write ``df`` to a new directory and return the names of the partitions written."""
        if not self._partition_by:
            df.write.parquet(path)
            return [_UNPARTITIONED]
        # Only small writes are repartitioned to one file per partition. For large ones, each task writes its own files.
        parallelism = self._spark.sparkContext.defaultParallelism
        output_df = (
            df.repartition(parallelism, *self._partition_by) if is_small(df) else df
        )
        # Concurrent writers avoid a sort. A task only sorts the rows that remain once it reaches the writer limit.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(
                _OPEN_COLUMNS // len(df.columns)
            )
        }
        # Planned writes choose the sort and the writer type independently, and the two choices can conflict.
        with temporary_settings(
            df.sparkSession,
            writer_conf | {"spark.sql.optimizer.plannedWrite.enabled": "false"},
        ):
            output_df.write.parquet(path, partitionBy=self._partition_by)
        return Folder(self._spark, path).names(
            "/".join(f"{column}=*" for column in self._partition_by)
        )

    def _has_version(self, version: int) -> bool:
        return self._manifests.has(f"{version}.json")

    def _manifest(self, version: int) -> dict:
        if version < 0:
            raise FileNotFoundError(f"No table has been stored at {self._path}")
        return self._manifests.read_json(f"{version}.json")


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned or plain Parquet table with the schema it was written with."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)

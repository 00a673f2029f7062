"""File stream sources and micro-batch processing with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillscope.plans.execution import cached
from tillscope.sources.files import Folder
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import Table, Tables

BATCH = "batch"
MAX_FILES_PER_BATCH = 1000
_DATA_FILES = "*.parquet"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. Any backlog is processed in bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    tables: Tables, table: Table, staging_folder: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table unchanged as a stream of at least ``min_batches`` micro-batches, as in a backfill.

    A micro-batch consists of whole files, so a table with too few is first rewritten as more files in ``staging_folder``.
    """
    spark, folder = tables.spark, tables.path(table)
    if Folder(spark, folder).count(_DATA_FILES) < min_batches:
        df, folder = tables.read(table), staging_folder
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(folder)
    file_count = Folder(spark, folder).count(_DATA_FILES)
    return read_parquet_stream(
        spark,
        folder,
        table.schema,
        min(max(file_count // min_batches, 1), MAX_FILES_PER_BATCH),
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], output_folder: str
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch and its ID, checkpointing in the output folder.

    After a restart, Spark replays the uncommitted batch with the same rows and batch ID.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # Materialize the batch so stateful operators see every row exactly once, however ``handler`` reads it.
            cached_df.count()
            handler(cached_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_cached_batch)
    return writer.option("checkpointLocation", f"{output_folder}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append idempotently to a table partitioned by batch ID. A retried batch overwrites its own partition."""
    return store_table(df, f"{path}/{BATCH}={batch_id}")


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a table written with :func:`append_batch`."""
    return spark.read.parquet(path).drop(BATCH)

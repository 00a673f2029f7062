"""Writers for tables, small CSV results and models. Each overwrites only the output of a previous run."""

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.sources.files import Folder
from tillscope.sources.schemas import quoted

# Preserve leading and trailing whitespace, and escape quotes by doubling them, as spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Glob patterns for the entries that Spark writes to table and model folders.
_TABLE_FILES_GLOB = "{part-*,*=*,_*,.*.crc}"
_MODEL_FILES_GLOB = "{metadata,data,stages,treesMetadata}"


def require_safe_to_overwrite(
    spark: SparkSession, path: str, output_glob: str = _TABLE_FILES_GLOB
) -> None:
    """Raise a FileExistsError unless ``path`` is missing, is an empty folder or contains only previous output.

    Spark clears the target folder on overwrite, so a wrong path could delete the input tables.
    """
    folder = Folder(spark, path)
    if folder.is_file() or folder.count("*") != folder.count(output_glob):
        raise FileExistsError(
            f"{path} holds something other than earlier output, so it is not replaced"
        )


def store_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and read the table back, preserving column order."""
    require_safe_to_overwrite(rows.sparkSession, path)
    # Force static overwrite regardless of the session config, so that no stale partitions remain.
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def write_summary_csv(
    summary: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write a small result as one CSV file with a header.

    Uses ``repartition(1)`` rather than ``coalesce(1)`` so that upstream stages still run in parallel.
    """
    require_safe_to_overwrite(summary.sparkSession, path)
    single_partition = summary.repartition(1)
    ordered = (
        single_partition.sortWithinPartitions(*order_by)
        if order_by
        else single_partition
    )
    ordered.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_summary_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file from :func:`write_summary_csv`, distinguishing nulls (empty fields) from quoted empty strings."""
    # The reader parses empty strings as null unless nullValue is overridden. Unquoted empty fields stay null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue="\0"
    )


def save_model(model: MLWritable, path: str) -> None:
    """Save a fitted model."""
    writer = model.write()
    require_safe_to_overwrite(writer.sparkSession, path, _MODEL_FILES_GLOB)
    writer.overwrite().save(path)

"""Read and write the raw CSV folder.

A dataset can be stored as delivered files (a file or directory such as ``train.csv``, with a header row), as landed
uploads (under ``landed/file_name=train.csv``), or both.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    split,
)

from tillscope.functions.csv_fields import SEPARATOR
from tillscope.ingest.headers import (
    LOADED,
    validate_by_header,
    find_files_with_invalid_header,
)
from tillscope.ingest.lines import (
    validate_lines,
    explode_numbered_lines,
    filter_uploads,
)
from tillscope.operators.skew import join_lookup
from tillscope.sources.files import Folder
from tillscope.sources.scratch import materialize, workspace
from tillscope.sources.sinks import require_safe_to_overwrite
from tillscope.sources.tables import RAW_DATASETS, Dataset, create_local_dataframe

_LANDED_FOLDER = "landed"
_LINES_SCHEMA = "upload_id bigint, path string, file_name string, line_number bigint, line_text string"
MAX_FILES_IN_MESSAGE = 20


def land_uploads(uploads: DataFrame, raw_folder: str) -> None:
    """Write uploads for the four datasets as CSV, overwriting previously landed data but not delivered files.

    Small uploads are compacted into a few large, splittable files, so each non-empty line is prefixed with its
    upload_id and line_number. Lines are otherwise written unchanged, whether valid or not.
    """
    lines = explode_numbered_lines(filter_uploads(uploads, *RAW_DATASETS))
    landed_path = f"{raw_folder}/{_LANDED_FOLDER}"
    prefixed_lines = lines.select(
        "file_name", concat_ws(SEPARATOR, "upload_id", "line_number", "line_text")
    )
    require_safe_to_overwrite(uploads.sparkSession, landed_path)
    prefixed_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("file_name").text(landed_path)


def read_raw_lines(
    spark: SparkSession, raw_folder: str, dataset: Dataset
) -> dict[str, DataFrame]:
    """Read a dataset's non-empty lines, keyed by source ('landed', 'delivered') for each source that exists.

    Each line has an upload_id or a file path, and a 1-based line_number that also counts empty lines. LF, CRLF and CR
    line endings are supported.
    """
    folder = Folder(spark, raw_folder)
    landed_partition = f"{_LANDED_FOLDER}/file_name={dataset.file_name}"
    lines_by_source = {}
    if folder.has(landed_partition):
        lines_by_source["landed"] = _read_landed_lines(
            spark, f"{raw_folder}/{landed_partition}", dataset
        )
    elif folder.has(_LANDED_FOLDER):
        lines_by_source["landed"] = create_local_dataframe(spark, [], _LINES_SCHEMA)
    if folder.has(dataset.file_name):
        lines_by_source["delivered"] = _read_delivered_lines(
            spark, f"{raw_folder}/{dataset.file_name}", dataset
        )
    if not lines_by_source:
        raise FileNotFoundError(f"{raw_folder} holds no {dataset.file_name}")
    return lines_by_source


def validate_raw_files(
    spark: SparkSession, raw_folder: str, dataset: Dataset
) -> DataFrame:
    """Validate a dataset's raw data lines and return them with parsed ``fields`` and an ``is_good`` flag.

    Uploads use a fixed column order and no quoting. Delivered files are parsed by header; a ValueError lists any
    files with a missing or invalid header.
    """
    lines_by_source = read_raw_lines(spark, raw_folder, dataset)
    validated_dfs = []
    if "landed" in lines_by_source:
        validated_dfs.append(
            validate_lines(
                lines_by_source["landed"].filter(col("line_number") > 1), dataset
            )
        )
    if "delivered" in lines_by_source:
        if (
            invalid_files := find_files_with_invalid_header(
                lines_by_source["delivered"], dataset
            )
            .orderBy("file")
            .take(MAX_FILES_IN_MESSAGE)
        ):
            raise ValueError(
                f"The header must name each column once in {', '.join(row.file for row in invalid_files)}"
            )
        delivered_df = validate_by_header(lines_by_source["delivered"], dataset)
        validated_dfs.append(
            delivered_df.withColumn("is_good", col("status") == LOADED).drop("status")
        )
    return reduce(DataFrame.unionByName, validated_dfs)


def _read_landed_lines(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    parts = split("value", SEPARATOR, 3)
    return spark.read.text(path).select(
        parts[0].cast("bigint").alias("upload_id"),
        lit(None).cast("string").alias("path"),
        lit(dataset.file_name).alias("file_name"),
        parts[1].cast("bigint").alias("line_number"),
        parts[2].alias("line_text"),
    )


def _read_delivered_lines(
    spark: SparkSession, path: str, dataset: Dataset
) -> DataFrame:
    """Read delivered files, numbering each line by its position in its split plus the line count of earlier splits."""
    split_cols = col("_metadata.file_path").alias("path"), col(
        "_metadata.file_block_start"
    ).alias("start")
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with workspace(spark) as store:
        lines = store(
            spark.read.text(path).select(
                *split_cols, monotonically_increasing_id().alias("id"), "value"
            )
        )
        split_stats = lines.groupBy("path", "start").agg(
            F.min("id").alias("first_id"), count("*").alias("lines")
        )
        offset = (
            coalesce(F.sum("lines").over(preceding_splits), lit(0))
            + 1
            - col("first_id")
        )
        offsets = store(split_stats.select("path", "start", offset.alias("shift")))
        numbered_lines = join_lookup(
            lines.filter(col("value") != ""), offsets, ["path", "start"]
        ).select(
            lit(None).cast("bigint").alias("upload_id"),
            "path",
            lit(dataset.file_name).alias("file_name"),
            (col("id") + col("shift")).alias("line_number"),
            col("value").alias("line_text"),
        )
        return materialize(numbered_lines)

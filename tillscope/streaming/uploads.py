"""Streaming ingestion of CSV uploads into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from tillscope.ingest.lines import (
    validate_uploads,
    parse_valid_lines,
    get_rejected_lines,
    filter_uploads,
)
from tillscope.plans.execution import map_concurrently
from tillscope.sources.tables import RAW_DATASETS
from tillscope.streaming.batches import append_batch, for_each_batch


def ingest_uploads(uploads: DataFrame, output_folder: str) -> DataStreamWriter:
    """Append valid lines to one table per dataset and rejected lines to ``quarantine``, all tagged with their upload_id.

    The ``ledger`` audit table records the valid and rejected line counts for each upload.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_uploads(batch_df)
        tables = {
            dataset.name: parse_valid_lines(validated_df, dataset, keep=["upload_id"])
            for dataset in RAW_DATASETS
        }
        tables["quarantine"] = get_rejected_lines(validated_df)

        def append_to_table(name: str) -> DataFrame:
            return append_batch(tables[name], f"{output_folder}/{name}", batch_id)

        *valid_dfs, quarantined_df = map_concurrently(
            batch_df.sparkSession, append_to_table, tables
        )
        append_batch(
            _build_upload_audit(batch_df, valid_dfs, quarantined_df),
            f"{output_folder}/ledger",
            batch_id,
        )

    return for_each_batch(uploads, process_batch, output_folder)


def _build_upload_audit(
    uploads: DataFrame, valid_dfs: Sequence[DataFrame], quarantined_df: DataFrame
) -> DataFrame:
    """Count valid and rejected lines per upload, using the written tables so that only persisted rows are counted."""
    lines = quarantined_df.select("upload_id", lit(False).alias("good"))
    for valid_df in valid_dfs:
        lines = lines.union(valid_df.select("upload_id", lit(True)))
    counts = lines.groupBy("upload_id").agg(
        count_if("good").alias("good_lines"), count_if(~col("good")).alias("bad_lines")
    )
    recognized_uploads = filter_uploads(uploads, *RAW_DATASETS).select(
        "upload_id", "file_name"
    )
    return recognized_uploads.join(counts, "upload_id", "left").fillna(
        0, ["good_lines", "bad_lines"]
    )

"""Named queries that run the full pipeline on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.enrichment.enrich import write_scratch_enriched_table
from tillscope.sources.scratch import new_scratch_path
from tillscope.workflow.full_run import run_all
from tillscope.workflow.handover import hand_over_models


def restartable_full_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the pipeline through reports, resume for the model stages, and return which run completed each stage."""
    output_folder = new_scratch_path(spark, "full-run")
    run_all(spark, data_folder, output_folder, stop_after="reports")
    return run_all(spark, data_folder, output_folder)


def portable_saved_models(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the random forest and store clustering models for plain Spark, reload them, and return per-store predictions."""
    return hand_over_models(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "handover"),
    )

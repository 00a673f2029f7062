"""A six-stage pipeline from raw tables to reports and models. Each stage writes to a folder named after it.

A stage is complete once its completion marker exists in ``_finished``. The marker is written last, atomically.
Output without a marker is treated as partial and is overwritten by the next run.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.clustering.stores import build_store_features, cluster_stores
from tillscope.enrichment.enrich import build_enriched_table
from tillscope.forecasting.jobs import train_sales_forest
from tillscope.quality.completeness import verify_stored_table
from tillscope.reports.suite import run_report_suite
from tillscope.sources.files import Folder
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import create_local_dataframe
from tillscope.sources.versioned import read_stored_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunContext:
    spark: SparkSession
    input_folder: str
    output_folder: str

    def folder(self, stage: str) -> str:
        return f"{self.output_folder}/{stage}"


def _run_enrich_stage(run: _RunContext) -> int:
    return build_enriched_table(
        run.spark, run.input_folder, run.folder("enrich")
    ).count()


def _run_verify_stage(run: _RunContext) -> int:
    return store_table(
        verify_stored_table(run.spark, run.folder("enrich")), run.folder("verify")
    ).count()


def _run_reports_stage(run: _RunContext) -> int:
    return (
        run_report_suite(run.spark, run.folder("enrich"), run.folder("reports"))
        .agg(F.sum("result_rows"))
        .first()[0]
    )


def _run_forecast_stage(run: _RunContext) -> int:
    return train_sales_forest(
        run.spark, run.folder("enrich"), run.folder("forecast")
    ).count()


def _run_store_features_stage(run: _RunContext) -> int:
    return build_store_features(
        run.spark, run.folder("enrich"), run.folder("store_features")
    ).count()


def _run_clusters_stage(run: _RunContext) -> int:
    return cluster_stores(
        read_stored_table(run.spark, run.folder("store_features")),
        run.folder("clusters"),
    ).count()


# Stages in execution order. Each writes its output, reads it back and returns the row count.
STAGES: dict[str, Callable[[_RunContext], int]] = {
    "enrich": _run_enrich_stage,
    "verify": _run_verify_stage,
    "reports": _run_reports_stage,
    "forecast": _run_forecast_stage,
    "store_features": _run_store_features_stage,
    "clusters": _run_clusters_stage,
}


def run_all(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    stop_after: str | None = None,
) -> DataFrame:
    """Run incomplete stages up to and including ``stop_after``, and return a summary row for each stage reached."""
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"There is no stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    runs = Folder(spark, f"{output_folder}/_runs")
    markers = Folder(spark, f"{output_folder}/_finished")
    run_id = runs.count("*.json") + 1
    if (
        run_id > 1
        and (original_input := runs.read_json("1.json")["input_folder"]) != input_folder
    ):
        raise ValueError(
            f"{output_folder} holds a run over {original_input}; use a new folder for other input"
        )
    runs.create_json(f"{run_id}.json", {"input_folder": input_folder})

    records = []
    for stage_order, (stage, run_stage) in enumerate(STAGES.items(), start=1):
        if not markers.has(f"{stage}.json"):
            row_count = run_stage(_RunContext(spark, input_folder, output_folder))
            markers.create_json(f"{stage}.json", {"run": run_id, "rows": row_count})
        marker = markers.read_json(f"{stage}.json")
        log.info(
            "Stage %s finished in run %d with %d rows",
            stage,
            marker["run"],
            marker["rows"],
        )
        records.append((stage, stage_order, marker["run"], marker["rows"]))
        if stage == stop_after:
            break
    return create_local_dataframe(
        spark,
        records,
        "stage string, stage_order int, finished_in_run int, output_rows bigint",
    )

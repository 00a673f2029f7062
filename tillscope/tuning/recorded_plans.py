"""Query plan capture for selected reports, used to debug slow queries and compare plans across releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.forecasting.jobs import Holdout
from tillscope.plans.execution import execute_and_capture_plans
from tillscope.reports.suite import BUSINESS_REPORTS
from tillscope.sources.enriched import read_enriched
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import create_local_dataframe
from tillscope.tuning.timing import filled_cache

PLANNED_REPORTS = ("economic_condition_sales", "peak_weeks", "type_year_holiday_cube")


def record_plans(
    spark: SparkSession,
    enriched_folder: str,
    output_folder: str,
    reports: Sequence[str] = PLANNED_REPORTS,
) -> DataFrame:
    """Run the given business reports, scan the random forest's cached test predictions, and save their query plans.

    The output has one row per query and planning stage. The physical plan is the final plan after adaptive execution.
    """
    enriched = read_enriched(spark, enriched_folder)
    reports_by_name = {report.name: report for report in BUSINESS_REPORTS}
    runs = {
        name: execute_and_capture_plans(reports_by_name[name].build(enriched))
        for name in reports
    }
    with filled_cache(
        "predictions", Holdout.train(enriched).test_predictions()
    ) as predictions:
        runs["cached_test_predictions"] = execute_and_capture_plans(predictions)
    records = [
        (query_name, stage_order, stage, row_count, plan_text)
        for query_name, (row_count, plans) in runs.items()
        for stage_order, (stage, plan_text) in enumerate(plans.items(), start=1)
    ]
    schema = "subject string, stage_order int, plan_stage string, result_rows bigint, plan_text string"
    return store_table(create_local_dataframe(spark, records, schema), output_folder)

"""Batch runner for the twelve business reports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillscope.enrichment.late_joins import store_group_columns, week_group_columns
from tillscope.functions.money import exact_sum
from tillscope.operators.totals import roll_up
from tillscope.plans.execution import log_plan, map_concurrently
from tillscope.reports import (
    conditions,
    cubes,
    departments,
    holidays,
    periods,
    promotions,
    stores,
)
from tillscope.sources.enriched import read_enriched
from tillscope.sources.scratch import materialize
from tillscope.sources.sinks import store_table


@dataclass(frozen=True)
class Report:
    """A report over the enriched table, and the column summed as a control total to reconcile its output."""

    build: Callable[[DataFrame], DataFrame]
    control_column: str

    @property
    def name(self) -> str:
        """The report name used in its output path and control totals."""
        return self.build.__name__

    def controls(self) -> list[Column]:
        """Return aggregate expressions for the report's row count and control total."""
        total = coalesce(exact_sum(col(self.control_column)).cast("double"), lit(0.0))
        return [count("*").alias("result_rows"), total.alias("control_total")]


# Reports that can be computed at store-week grain.
WEEKLY_REPORTS = (
    Report(stores.volatile_stores, "avg_store_week_sales"),
    Report(promotions.markdown_lift, "avg_sales_with_markdown"),
    Report(conditions.economic_condition_sales, "total_sales"),
    Report(promotions.promotion_dependency, "promo_sales"),
    Report(holidays.holiday_lift, "avg_sales_holiday"),
    Report(periods.peak_weeks, "total_weekly_sales"),
    Report(periods.monthly_moving_average, "moving_avg_3_months"),
    Report(cubes.type_year_holiday_cube, "total_sales"),
)
# Reports that can be computed at store-department grain.
DEPARTMENT_REPORTS = (
    Report(stores.store_efficiency_segments, "total_sales"),
    Report(departments.leading_departments, "total_sales_from_top_rank"),
    Report(departments.department_contribution, "dept_sales"),
    Report(departments.store_department_outliers, "store_dept_sales"),
)
BUSINESS_REPORTS = (*WEEKLY_REPORTS, *DEPARTMENT_REPORTS)


def run_report_suite(
    spark: SparkSession, enriched_folder: str, output_folder: str
) -> DataFrame:
    """Write each business report in full to ``output_folder/<report>`` and return a row of control totals for each.

    The enriched table is scanned twice, to materialize two rollups that feed all twelve reports.
    """
    enriched = read_enriched(spark, enriched_folder)
    rollups = [
        roll_up(
            enriched,
            *week_group_columns(enriched),
            "markdown_total",
            "fuel_price",
            "cpi",
            "unemployment",
        ),
        roll_up(enriched, *store_group_columns(enriched), "dept"),
    ]
    by_week, by_department = map_concurrently(spark, materialize, rollups)

    def run_report(report: Report) -> DataFrame:
        report_df = report.build(by_week if report in WEEKLY_REPORTS else by_department)
        log_plan(report.name, report_df)
        written_df = store_table(report_df, f"{output_folder}/{report.name}")
        return written_df.agg(lit(report.name).alias("report"), *report.controls())

    return reduce(
        DataFrame.union,
        map_concurrently(spark, run_report, BUSINESS_REPORTS, at_once=6),
    )

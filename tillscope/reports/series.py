"""Time series reports for each store department.

Rows are first aggregated by date or month, so a series has at most one row per period, regardless
of duplicate keys in the input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_r2,
    regr_slope,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from tillscope.functions.dates import with_calendar
from tillscope.functions.money import exact_sum
from tillscope.functions.statistics import stable_mean, is_non_constant
from tillscope.operators.skew import apply_per_key
from tillscope.sources.schemas import (
    MONTH_KEY,
    SALES_FACT_COLUMNS,
    SALES_KEY,
    SERIES_KEY,
)


def apply_per_series(
    sales: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sum non-null sales per store department and date into ``week_sales``, then apply ``transform``.

    ``transform`` must process each store department independently.
    """
    amount = col("weekly_sales")

    def transform_weekly_totals(df: DataFrame) -> DataFrame:
        return transform(
            df.groupBy(*SALES_KEY).agg(exact_sum(amount).alias("week_sales"))
        )

    return apply_per_key(
        sales.filter(amount.isNotNull()).select(*SALES_FACT_COLUMNS),
        SERIES_KEY,
        transform_weekly_totals,
    )


def store_department_moving_average(sales: DataFrame, *, months: int = 3) -> DataFrame:
    """Compute monthly sales and a trailing moving average per store department. Months without rows are skipped."""
    monthly_sales = exact_sum(col("weekly_sales")).alias("monthly_sales")
    totals = with_calendar(sales).groupBy(*SERIES_KEY, *MONTH_KEY).agg(monthly_sales)
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(*MONTH_KEY).rowsBetween(1 - months, 0)
    )
    return totals.withColumn(
        f"moving_avg_{months}_months", avg("monthly_sales").over(trailing_window)
    )


def weekly_sales_anomalies(
    sales: DataFrame, *, min_weeks: int = 30, z_limit: float = 3.0
) -> DataFrame:
    """Return weeks whose sales are more than ``z_limit`` standard deviations from the store department's mean."""
    weekly = apply_per_series(sales, _with_series_moments)
    scored = weekly.withColumn(
        "z_score", try_divide(col("week_sales") - col("series_mean"), "series_stddev")
    )
    is_anomaly = (
        col("varies") & (col("total_weeks") >= min_weeks) & (F.abs("z_score") > z_limit)
    )
    return scored.filter(is_anomaly).drop("varies", "total_weeks")


def store_department_trend(sales: DataFrame, *, min_weeks: int = 30) -> DataFrame:
    """Fit a least-squares line to each store department's weekly totals, with the intercept at its first week."""
    return apply_per_series(sales, _fit_trend_lines).filter(
        col("total_weeks") >= min_weeks
    )


def _with_series_moments(totals: DataFrame) -> DataFrame:
    week_sales = col("week_sales")
    series_window = Window.partitionBy(*SERIES_KEY)
    return totals.withColumns(
        {
            "series_mean": avg(week_sales).over(series_window),
            "series_stddev": stddev_samp(week_sales).over(series_window),
            "total_weeks": count(week_sales).over(series_window),
            "varies": F.min(week_sales).over(series_window)
            < F.max(week_sales).over(series_window),
        }
    )


def _fit_trend_lines(totals: DataFrame) -> DataFrame:
    week_sales = col("week_sales")
    epoch_week = unix_date("week_date") / 7
    slope = when(
        is_non_constant(week_sales), regr_slope(week_sales, epoch_week)
    ).otherwise(0.0)
    return totals.groupBy(*SERIES_KEY).agg(
        count("*").alias("total_weeks"),
        F.min("week_date").alias("first_week"),
        slope.alias("slope_per_week"),
        (stable_mean(week_sales) - slope * (avg(epoch_week) - F.min(epoch_week))).alias(
            "start_level"
        ),
        when(is_non_constant(week_sales), regr_r2(week_sales, epoch_week)).alias("r2"),
    )

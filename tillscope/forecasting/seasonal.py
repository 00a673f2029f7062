"""Seasonal baseline forecasts. They need only a few aggregations, so a model must beat them to justify its cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, unix_date

from tillscope.forecasting.splits import filter_valid_sales
from tillscope.functions.dates import with_calendar
from tillscope.functions.statistics import forecast_errors
from tillscope.operators.skew import join_lookup
from tillscope.plans.sizing import materialize_if_large
from tillscope.reports.series import apply_per_series
from tillscope.sources.schemas import SERIES_KEY

_SEASON_KEY = ("dept", "week_of_year")


def evaluate_seasonal_baseline(sales: DataFrame, *, lag_days: int = 364) -> DataFrame:
    """Evaluate a seasonal naive forecast with a lag of ``lag_days``, per department and overall (null dept)."""
    lag_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("week_date"))
        .rangeBetween(-lag_days, -lag_days)
    )
    forecast = F.max("week_sales").over(lag_window)
    forecast_df = apply_per_series(
        filter_valid_sales(sales),
        lambda totals: totals.withColumn("forecast", forecast),
    )
    return (
        forecast_df.filter(col("forecast").isNotNull())
        .rollup("dept")
        .agg(
            count("*").alias("pair_count"),
            *forecast_errors(col("week_sales"), col("forecast"))
        )
    )


def forecast_by_season(history_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add a prediction to ``scoring_df``: the series level times its department's seasonal factor for the ISO week.

    The level is the store department's mean sales in ``history_df``. It falls back to the department mean for a new
    series and to the global mean for a new department. The factor is total sales divided by total level across all
    stores for that department and week, or 1 for an unseen week. Predictions are null only if the history is empty.
    """
    amount = col("weekly_sales")
    series_totals = materialize_if_large(
        history_df.groupBy(*SERIES_KEY).agg(
            F.sum(amount).alias("sum"), count(amount).alias("count")
        )
    )
    series_levels = series_totals.select(
        *SERIES_KEY, try_divide("sum", "count").alias("level")
    )
    pooled_level = try_divide(F.sum("sum"), F.sum("count"))
    dept_levels = materialize_if_large(
        series_totals.groupBy("dept").agg(pooled_level.alias("dept_level"))
    )
    level = coalesce(
        "level", "dept_level", lit(series_totals.agg(pooled_level).first()[0])
    )
    season_groups = with_calendar(
        join_lookup(history_df, series_levels, SERIES_KEY, "inner")
    ).groupBy(*_SEASON_KEY)
    seasonal_factors = materialize_if_large(
        season_groups.agg(try_divide(F.sum(amount), F.sum("level")).alias("factor"))
    )
    with_levels_df = join_lookup(with_calendar(scoring_df), series_levels, SERIES_KEY)
    with_levels_df = join_lookup(
        with_levels_df, dept_levels, ["dept"], keys_from=scoring_df
    )
    with_factors_df = join_lookup(
        with_levels_df,
        seasonal_factors,
        _SEASON_KEY,
        keys_from=with_calendar(scoring_df),
    )
    return with_factors_df.select(
        *scoring_df.columns, (level * coalesce("factor", lit(1.0))).alias("prediction")
    )

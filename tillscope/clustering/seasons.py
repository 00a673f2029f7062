"""Clustering of store departments by seasonal sales profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, count, lit, transform, when

from tillscope.clustering.geometry import with_nearest_centre
from tillscope.clustering.kmeans import get_cluster_centres, fit_kmeans
from tillscope.forecasting.splits import filter_valid_sales
from tillscope.functions.dates import with_calendar
from tillscope.functions.money import exact_sum
from tillscope.learning.layout import EmptyTrainingSetError
from tillscope.learning.preparation import FEATURES
from tillscope.sources.schemas import SERIES_KEY
from tillscope.sources.scratch import materialize

_MONTHS = range(1, 13)


def build_seasonal_profiles(sales_df: DataFrame) -> DataFrame:
    """Return each store department's twelve monthly means, divided by their average, as ``features``.

    Only series with valid sales in all twelve months and a positive average are included.
    """
    by_month = with_calendar(filter_valid_sales(sales_df)).groupBy(
        *SERIES_KEY, "sales_month"
    )
    means_df = by_month.agg((exact_sum(col("weekly_sales")) / count("*")).alias("mean"))
    monthly_means = array(
        *(F.max(when(col("sales_month") == month, col("mean"))) for month in _MONTHS)
    )
    series_df = means_df.groupBy(*SERIES_KEY).agg(monthly_means.alias("means"))
    # A missing month makes the level null, so the filter below drops the series.
    levels_df = series_df.withColumn(
        "level", aggregate("means", lit(0.0), lambda acc, mean: acc + mean) / 12
    )
    seasonal_indices = transform("means", lambda mean: mean / col("level"))
    return levels_df.filter(col("level") > 0).select(
        *SERIES_KEY, seasonal_indices.alias(FEATURES)
    )


def cluster_seasonal_profiles(
    sales_df: DataFrame, *, k: int = 4, seed: int = 42
) -> DataFrame:
    """Return each store department's seasonal profile (monthly_shape) and its k-means cluster_id."""
    profiles_df = materialize(build_seasonal_profiles(sales_df))
    try:
        assigned_df = with_nearest_centre(
            profiles_df,
            get_cluster_centres(fit_kmeans(profiles_df, SERIES_KEY, k=k, seed=seed)),
        )
    except EmptyTrainingSetError:
        assigned_df = profiles_df.withColumn("cluster_id", lit(0))
    return assigned_df.select(
        *SERIES_KEY, col(FEATURES).alias("monthly_shape"), "cluster_id"
    )

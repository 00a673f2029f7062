"""Reports on how sales vary with weather and economic conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from tillscope.enrichment.late_joins import (
    store_group_columns,
    select_weekly_measures,
    with_measures,
    with_store_details,
)
from tillscope.functions.labels import CPI_BANDS, FUEL_BANDS, UNEMPLOYMENT_BANDS, Bands
from tillscope.functions.money import exact_sum, percent, ratio, remove_float_noise
from tillscope.functions.statistics import correlation
from tillscope.operators.skew import join_lookup
from tillscope.operators.totals import (
    amount_count,
    group_sales,
    record_count,
    roll_up,
    sales_sum,
)
from tillscope.sources.schemas import FEATURES_JOIN_KEY, INDICATORS

EXTERNAL_FACTORS = (*INDICATORS, "markdown_total")


def economic_condition_sales(
    sales: DataFrame,
    features: DataFrame | None = None,
    stores: DataFrame | None = None,
    *,
    min_records: int = 1000,
    fuel_bands: Bands = FUEL_BANDS,
    cpi_bands: Bands = CPI_BANDS,
    unemployment_bands: Bands = UNEMPLOYMENT_BANDS,
) -> DataFrame:
    """Aggregate sales by fuel price, CPI and unemployment band, and compare them with the store type's mean.

    Enrichment fills null indicators with 0, which falls in the Low band. If the input retains the nulls,
    those rows contribute to their store type's mean but form no group. Stores with a null type are excluded.
    """
    bands = {
        "fuel_group": fuel_bands,
        "cpi_group": cpi_bands,
        "unemployment_group": unemployment_bands,
    }
    with_indicators = with_measures(
        sales, features, [band.column for band in bands.values()]
    )
    band_labels = [
        when(col(band.column).isNotNull(), band.label()).alias(name)
        for name, band in bands.items()
    ]
    per_store = with_store_details(
        roll_up(with_indicators, *store_group_columns(sales), *band_labels), stores
    )
    groups = group_sales(
        per_store.filter(col("store_type").isNotNull()), "store_type", *bands
    ).agg(
        record_count().alias("total_records"),
        sales_sum().alias("sum"),
        amount_count().alias("amounts"),
    )
    type_window = Window.partitionBy("store_type")
    groups = groups.withColumn("type_sum", exact_sum(col("sum"), over=type_window))
    means = groups.select(
        "store_type",
        *bands,
        "total_records",
        F.round("sum", 2).alias("total_sales"),
        F.round(ratio(col("sum"), col("amounts")), 2).alias("avg_weekly_sales"),
        F.round(ratio(col("type_sum"), F.sum("amounts").over(type_window)), 2).alias(
            "avg_sales_by_type"
        ),
    )
    type_mean = col("avg_sales_by_type")
    difference = F.round(col("avg_weekly_sales") - type_mean, 2)
    eligible_groups = means.dropna(subset=list(bands)).filter(
        col("total_records") >= min_records
    )
    comparison = eligible_groups.withColumn("difference_from_type_avg", difference)
    comparison = comparison.withColumn(
        "difference_percent", percent(col("difference_from_type_avg"), type_mean)
    )
    return comparison.orderBy(desc("difference_percent"), "store_type", *bands)


def external_factor_correlation(
    sales: DataFrame, features: DataFrame, *, min_pairs: int = 30
) -> DataFrame:
    """Compute the Pearson correlation between weekly sales and each external factor, per department.

    Uses raw features because the enriched table fills nulls with 0, which would bias the correlation.
    """
    markdown = remove_float_noise(col("markdown_total"))
    weekly_factors = select_weekly_measures(features, EXTERNAL_FACTORS).withColumn(
        "markdown_total", markdown
    )
    amount = col("weekly_sales")
    joined = join_lookup(
        sales.filter(amount.isNotNull()), weekly_factors, FEATURES_JOIN_KEY, "inner"
    )
    factor_stats = [
        struct(
            lit(factor).alias("factor"),
            count(factor).alias("pair_count"),
            correlation(amount, col(factor)).alias("correlation"),
        )
        for factor in EXTERNAL_FACTORS
    ]
    correlations = joined.groupBy("dept").agg(array(*factor_stats).alias("factors"))
    return correlations.select("dept", inline("factors")).filter(
        col("pair_count") >= min_pairs
    )

"""Reports that compare stores with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
    when,
)

from tillscope.enrichment.late_joins import (
    store_group_columns,
    with_measures,
    with_store_details,
)
from tillscope.functions.dates import month_number
from tillscope.functions.labels import SIZE_BANDS, Bands
from tillscope.functions.money import exact_mean, ratio, round_double
from tillscope.functions.promotions import has_markdown
from tillscope.functions.statistics import sample_stddev
from tillscope.operators.ranking import Ranking
from tillscope.operators.totals import group_sales, sales_mean, sales_sum
from tillscope.sources.schemas import MONTH_KEY


def store_efficiency_segments(
    sales: DataFrame,
    stores: DataFrame | None = None,
    *,
    top: int = 5,
    size_bands: Bands = SIZE_BANDS
) -> DataFrame:
    """Return the stores of each type in the top sales quartile or the ``top`` ranks by sales per floor area."""
    totals = group_sales(sales, *store_group_columns(sales)).agg(
        count_distinct("dept").alias("total_departments"),
        sales_sum().alias("sum"),
        sales_mean().alias("mean"),
    )
    per_store = with_store_details(totals, stores).select(
        "store",
        "store_type",
        size_bands.label().alias("size_group"),
        "store_size",
        "total_departments",
        F.round("sum", 2).alias("total_sales"),
        F.round("mean", 2).alias("avg_weekly_sales"),
        F.round(ratio(col("sum"), col("store_size")), 4).alias("sales_per_size"),
    )
    with_quartiles = _ranking_by_store_type("total_sales").ntile(
        per_store, "sales_quartile_in_type", 4
    )
    ranked = _ranking_by_store_type("sales_per_size").dense_rank(
        with_quartiles, "efficiency_rank_in_type"
    )
    top_stores = ranked.filter(
        (col("sales_quartile_in_type") == 1) | (col("efficiency_rank_in_type") <= top)
    )
    return top_stores.orderBy(
        "store_type", "efficiency_rank_in_type", desc("total_sales"), "store"
    )


def volatile_stores(
    sales: DataFrame,
    stores: DataFrame | None = None,
    *,
    top: int = 5,
    min_weeks: int = 30
) -> DataFrame:
    """Return the top stores of each type by coefficient of variation of weekly sales, for inventory planning."""
    store_key = store_group_columns(sales)
    weekly = group_sales(sales, *store_key, "sales_year", "week_of_year").agg(
        F.round(sales_sum(), 2).alias("week_sales")
    )
    week_sales = col("week_sales")
    per_store = weekly.groupBy(*store_key).agg(
        exact_mean(week_sales).alias("mean"),
        sample_stddev(week_sales).alias("spread"),
        count("*").alias("total_weeks"),
    )
    mean, stddev = col("mean"), col("spread")
    eligible_stores = with_store_details(
        per_store.filter(col("total_weeks") >= min_weeks), stores
    ).select(
        "store",
        "store_type",
        F.round(mean, 2).alias("avg_store_week_sales"),
        round_double(stddev, 2).alias("std_store_week_sales"),
        round_double(try_divide(stddev, mean), 4).alias("coefficient_variation"),
        "total_weeks",
    )
    ranked = _ranking_by_store_type("coefficient_variation").top_values(
        eligible_stores, "volatility_rank", top
    )
    return ranked.orderBy("store_type", "volatility_rank", "store")


def store_sales_statistics(sales: DataFrame) -> DataFrame:
    """Compute total, mean and maximum weekly department sales per store, without rounding."""
    statistics = group_sales(sales, "store").agg(
        sales_sum().alias("total_weekly_sales"),
        sales_mean().alias("avg_weekly_sales"),
        F.max("weekly_sales").alias("max_weekly_sales"),
    )
    return statistics.orderBy("store")


def yearly_store_ranking(sales: DataFrame) -> DataFrame:
    """Rank all stores within each year by mean weekly department sales. Ties share a rank."""
    means = group_sales(sales, "sales_year", "store").agg(
        sales_mean().alias("avg_sales")
    )
    ranked = Ranking("avg_sales", within=["sales_year"], tie_break=["store"]).rank(
        means, "store_rank"
    )
    return ranked.orderBy("sales_year", "store_rank", "store")


def store_month_ranking(sales: DataFrame) -> DataFrame:
    """Rank each store's months by total sales, highest first, breaking ties by earliest month."""
    monthly = group_sales(sales, "store", *MONTH_KEY).agg(
        sales_sum().alias("total_weekly_sales")
    )
    rank_window = Window.partitionBy("store").orderBy(
        desc_nulls_last("total_weekly_sales"), *MONTH_KEY
    )
    ranked = monthly.withColumn("sales_rank", row_number().over(rank_window))
    return ranked.orderBy("store", "sales_rank")


def store_rank_movement(sales: DataFrame) -> DataFrame:
    """Compute each store's chain-wide monthly sales rank and the positions gained since the previous month."""
    monthly = group_sales(sales, "store", *MONTH_KEY).agg(
        F.round(sales_sum(), 2).alias("monthly_sales")
    )
    non_null_monthly = monthly.filter(col("monthly_sales").isNotNull())
    ranked = Ranking("monthly_sales", within=MONTH_KEY, tie_break=["store"]).rank(
        non_null_monthly, "store_rank"
    )
    previous_month_window = (
        Window.partitionBy("store").orderBy(month_number()).rangeBetween(-1, -1)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank", F.max("store_rank").over(previous_month_window)
    )
    return with_previous_rank.withColumn(
        "places_gained", col("previous_rank") - col("store_rank")
    )


def store_scorecard(
    sales: DataFrame, features: DataFrame | None = None, stores: DataFrame | None = None
) -> DataFrame:
    """Return rank within type, top department, promotion share and holiday ratio per store with non-null sales."""
    total = F.round(sales_sum(), 2)
    is_holiday = col("is_holiday")
    promo_sales = coalesce(F.round(sales_sum(has_markdown()), 2), lit(0))
    holiday_mean = sales_mean(is_holiday)
    non_holiday_mean = sales_mean(~is_holiday)
    totals = group_sales(
        with_measures(sales, features, ["markdown_total"]), *store_group_columns(sales)
    ).agg(
        total.alias("total_sales"),
        when(total > 0, try_divide(promo_sales, total)).alias("promo_share"),
        when(non_holiday_mean > 0, try_divide(holiday_mean, non_holiday_mean)).alias(
            "holiday_ratio"
        ),
    )
    dept_totals = group_sales(sales, "store", "dept").agg(total.alias("dept_sales"))
    top_depts = Ranking("dept_sales", within=["store"], tie_break=["dept"]).top_rows(
        dept_totals, "place", 1
    )
    scorecards = with_store_details(
        totals.filter(col("total_sales").isNotNull()), stores
    ).join(top_depts.select("store", col("dept").alias("top_dept")), "store")
    ranked = _ranking_by_store_type("total_sales").dense_rank(
        scorecards, "rank_in_type"
    )
    return ranked.select(
        "store",
        "store_type",
        "total_sales",
        "rank_in_type",
        "top_dept",
        "promo_share",
        "holiday_ratio",
    )


def _ranking_by_store_type(value_column: str) -> Ranking:
    return Ranking(value_column, within=["store_type"], tie_break=["store"])

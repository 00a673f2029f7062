"""Weekly, monthly and yearly reports. Window functions run on data pre-aggregated to one row per period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    try_divide,
    unix_date,
    when,
)

from tillscope.enrichment.late_joins import store_group_columns, with_store_details
from tillscope.functions.dates import month_number, with_calendar
from tillscope.functions.money import exact_sum, percent, ratio, round_double
from tillscope.operators.ranking import Ranking
from tillscope.operators.totals import group_sales, record_count, sales_mean, sales_sum
from tillscope.sources.schemas import MONTH_KEY


def peak_weeks(sales: DataFrame, *, top: int = 3) -> DataFrame:
    """Return each year's ``top`` weeks by sales. Different holiday flags within a week are ranked separately."""
    weekly = group_sales(sales, "sales_year", "week_of_year", "is_holiday").agg(
        F.round(sales_sum(), 2).alias("total_weekly_sales"),
        F.round(sales_mean(), 2).alias("avg_weekly_sales"),
        count_distinct("store").alias("total_stores"),
    )
    top_weeks = Ranking("total_weekly_sales", within=["sales_year"]).top_values(
        weekly, "week_rank", top
    )
    return top_weeks.orderBy("sales_year", "week_rank", "week_of_year", "is_holiday")


def monthly_moving_average(sales: DataFrame, *, months: int = 3) -> DataFrame:
    """Compute chain-wide monthly sales and their trailing average. Missing months are skipped, not treated as 0."""
    monthly = group_sales(sales, *MONTH_KEY).agg(
        F.round(sales_sum(), 2).alias("monthly_sales"),
        F.round(sales_mean(), 2).alias("avg_weekly_sales"),
        record_count().alias("total_records"),
    )
    trailing_window = Window.orderBy(*MONTH_KEY).rowsBetween(1 - months, 0)
    with_sum = monthly.withColumn(
        "sum", exact_sum(col("monthly_sales"), over=trailing_window)
    )
    moving_avg = ratio(col("sum"), count("monthly_sales").over(trailing_window))
    return (
        with_sum.withColumn(f"moving_avg_{months}_months", F.round(moving_avg, 2))
        .drop("sum")
        .orderBy(*MONTH_KEY)
    )


def monthly_revenue_share(sales: DataFrame) -> DataFrame:
    """Compute each month's revenue as a percentage of that year's total."""
    monthly_revenue = col("revenue")
    yearly_revenue = col("of_year")
    monthly = group_sales(sales, *MONTH_KEY).agg(sales_sum().alias("revenue"))
    shares = monthly.withColumn(
        "of_year", exact_sum(monthly_revenue, over=Window.partitionBy("sales_year"))
    ).select(
        *MONTH_KEY,
        F.round(monthly_revenue, 2).alias("monthly_revenue"),
        F.round(yearly_revenue, 2).alias("yearly_revenue"),
        percent(monthly_revenue, yearly_revenue, 4).alias("monthly_revenue_percent"),
    )
    return shares.orderBy(*MONTH_KEY)


def monthly_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each store's monthly sales year over year. Growth is null unless prior-year sales are positive."""
    monthly = group_sales(sales, "store", *MONTH_KEY).agg(
        F.round(sales_sum(), 2).alias("monthly_sales")
    )
    prior_window = (
        Window.partitionBy("store").orderBy(month_number()).rangeBetween(-12, -12)
    )
    with_prior = monthly.withColumn(
        "prior_year_sales", F.max("monthly_sales").over(prior_window)
    )
    prior = col("prior_year_sales")
    growth = try_divide((col("monthly_sales") - prior) * 100, prior)
    return with_prior.withColumn("growth_percent", when(prior > 0, growth))


def comparable_store_growth(
    sales: DataFrame, stores: DataFrame | None = None, *, lag_days: int = 364
) -> DataFrame:
    """Compute like-for-like growth by month and store type, using store weeks that also had sales ``lag_days`` earlier.

    Unlike a whole-month comparison, this is unaffected by openings, closures or the number of Fridays in a month.
    """
    weekly = group_sales(sales, *store_group_columns(sales), "week_date").agg(
        sales_sum().alias("now")
    )
    prior_window = (
        Window.partitionBy("store")
        .orderBy(unix_date("week_date"))
        .rangeBetween(-lag_days, -lag_days)
    )
    dated_weeks = weekly.filter(col("week_date").isNotNull())
    comparable = dated_weeks.withColumn(
        "before", F.max("now").over(prior_window)
    ).dropna(subset=["now", "before"])
    current, prior = col("now"), col("before")
    sums = exact_sum(current).alias("now"), exact_sum(prior).alias("before")
    per_store = (
        with_calendar(comparable)
        .groupBy(*store_group_columns(sales), *MONTH_KEY)
        .agg(count("*").alias("weeks"), *sums)
    )
    totals = (
        with_store_details(per_store, stores)
        .groupBy(*MONTH_KEY, "store_type")
        .agg(
            count("*").alias("comparable_stores"),
            F.sum("weeks").alias("comparable_weeks"),
            *sums,
        )
    )
    growth = totals.select(
        *totals.columns[:-2],
        F.round(current, 2).alias("comparable_sales"),
        F.round(prior, 2).alias("prior_year_sales"),
        when(prior > 0, round_double((current - prior) * 100 / prior, 2)).alias(
            "growth_percent"
        ),
    )
    return growth.orderBy(*MONTH_KEY, "store_type")

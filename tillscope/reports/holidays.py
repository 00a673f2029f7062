"""Reports that compare holiday and non-holiday weeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from tillscope.enrichment.late_joins import store_group_columns, with_store_details
from tillscope.functions.dates import week_number
from tillscope.functions.labels import SIZE_BANDS, Bands
from tillscope.functions.money import as_percent, ratio, round_double
from tillscope.functions.statistics import sample_stddev
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.operators.totals import (
    amount_count,
    group_sales,
    record_count,
    roll_up,
    sales_mean,
)
from tillscope.plans.sizing import materialize_if_large

_MEAN_COLUMNS = ("avg_sales_holiday", "avg_sales_normal")


def holiday_lift(
    sales: DataFrame, stores: DataFrame | None = None, *, size_bands: Bands = SIZE_BANDS
) -> DataFrame:
    """Rank store type and size groups by holiday lift, computed from rounded mean sales."""
    per_store = with_store_details(
        roll_up(sales, *store_group_columns(sales), "is_holiday"), stores
    )
    groups = _aggregate_by_holiday_flag(
        per_store, "store_type", size_bands.label().alias("size_group")
    )
    comparable = _filter_comparable_groups(
        groups.withColumns({name: F.round(name, 2) for name in _MEAN_COLUMNS})
    )
    holiday_mean, normal_mean = map(col, _MEAN_COLUMNS)
    with_lift = comparable.withColumn(
        "holiday_sales_lift", F.round(holiday_mean - normal_mean, 2)
    )
    with_lift = with_lift.withColumn(
        "impact", ratio(col("holiday_sales_lift"), normal_mean)
    )
    with_percent = with_lift.withColumn(
        "holiday_lift_percent", as_percent(col("impact"))
    )
    ranked = (
        Ranking("impact", tie_break=["store_type"])
        .dense_rank(with_percent, "holiday_impact_rank")
        .drop("impact")
    )
    return ranked.orderBy("holiday_impact_rank", "store_type", "size_group")


def holiday_department_ranking(sales: DataFrame) -> DataFrame:
    """Rank departments by percentage holiday lift across all stores."""
    depts = _filter_comparable_groups(_aggregate_by_holiday_flag(sales, "dept"))
    holiday_mean, normal_mean = map(col, _MEAN_COLUMNS)
    with_lift = depts.withColumn(
        "holiday_lift_percent",
        round_double((holiday_mean - normal_mean) * 100 / normal_mean, 2),
    )
    return Ranking("holiday_lift_percent", tie_break=["dept"]).dense_rank(
        with_lift, "holiday_rank"
    )


def type_holiday_statistics(
    sales: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Compute the unrounded mean and sample standard deviation of weekly sales per store type and holiday flag."""
    with_type = (
        sales
        if stores is None
        else join_lookup(sales, stores.select("store", "store_type"), ["store"])
    )
    statistics = group_sales(with_type, "store_type", "is_holiday").agg(
        sales_mean().alias("avg_weekly_sales"),
        sample_stddev(col("weekly_sales")).alias("stddev_weekly_sales"),
    )
    return statistics.orderBy("store_type", "is_holiday")


def holiday_window_profile(
    sales: DataFrame, features: DataFrame, *, reach: int = 2
) -> DataFrame:
    """Compute each department's mean sales per week within ``reach`` weeks of a holiday, for inventory planning.

    weeks_from_holiday is the offset in calendar weeks from the store's nearest holiday; ties go to the upcoming one.
    If a store has no features for a week, the holiday flag is the majority vote of the stores that do. sales_index
    is the ratio to the baseline mean of weeks outside any holiday window, or null unless that baseline is positive.
    """
    store_weeks = features.groupBy("store", week_number(col("week_date")).alias("week"))
    store_weeks = materialize_if_large(
        store_weeks.agg(bool_or("is_holiday").alias("is_holiday"))
    )
    majority_flags = store_weeks.groupBy("week").agg(
        (2 * count_if("is_holiday") > count("*")).alias("is_holiday")
    )
    chain_holidays = lit(
        [row.week for row in majority_flags.filter("is_holiday").collect()]
    ).cast("array<int>")
    store_holidays = collect_list(when(col("is_holiday"), col("week")))
    feature_weeks = collect_list("week")
    calendars = store_weeks.groupBy("store").agg(
        array_union(store_holidays, array_except(chain_holidays, feature_weeks)).alias(
            "holidays"
        )
    )

    joined = join_lookup(
        sales.select("store", "week_date", "dept", "weekly_sales"), calendars, ["store"]
    )
    holidays = coalesce("holidays", chain_holidays)
    week = week_number(col("week_date"))
    sorted_offsets = sorted(range(-reach, reach + 1), key=abs)
    distance = coalesce(
        *(
            when(array_contains(holidays, week - offset), offset)
            for offset in sorted_offsets
        )
    )
    means = group_sales(joined, "dept", distance.alias("weeks_from_holiday")).agg(
        amount_count().alias("total_records"), sales_mean().alias("avg_weekly_sales")
    )
    is_baseline = col("weeks_from_holiday").isNull()
    baseline = F.max(when(is_baseline, col("avg_weekly_sales"))).over(
        Window.partitionBy("dept")
    )
    with_index = means.withColumn(
        "sales_index", when(baseline > 0, try_divide("avg_weekly_sales", baseline))
    )
    return with_index.filter(~is_baseline & (col("total_records") > 0))


def _aggregate_by_holiday_flag(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Pivot row counts and mean sales into holiday and non-holiday columns. Rows with a null flag count in neither."""
    is_holiday = col("is_holiday")
    return group_sales(sales, *keys).agg(
        record_count(is_holiday).alias("holiday_records"),
        record_count(~is_holiday).alias("normal_records"),
        sales_mean(is_holiday).alias("avg_sales_holiday"),
        sales_mean(~is_holiday).alias("avg_sales_normal"),
    )


def _filter_comparable_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(
        col("avg_sales_holiday").isNotNull() & (col("avg_sales_normal") > 0)
    )

"""Reports on the effect of markdowns on sales."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from tillscope.enrichment.late_joins import (
    store_group_columns,
    week_group_columns,
    select_weekly_measures,
    with_measures,
    with_store_details,
)
from tillscope.functions.labels import SIZE_BANDS, Bands
from tillscope.functions.money import (
    as_percent,
    exact_mean,
    exact_sum,
    percent,
    ratio,
    round_double,
    remove_float_noise,
)
from tillscope.functions.promotions import has_markdown, has_no_markdown
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.operators.totals import (
    RECORD_COUNT,
    amount_count,
    group_sales,
    record_count,
    sales_mean,
    sales_sum,
)
from tillscope.sources.schemas import FEATURES_JOIN_KEY, MARKDOWNS, SERIES_KEY


def markdown_lift(
    sales: DataFrame,
    features: DataFrame | None = None,
    stores: DataFrame | None = None,
    *,
    size_bands: Bands = SIZE_BANDS,
) -> DataFrame:
    """Compare mean sales with and without markdowns by store type and size group. Lift uses the rounded means."""
    enriched = with_store_details(
        with_measures(sales, features, ["markdown_total"]), stores
    )
    is_promo = has_markdown()
    is_non_promo = has_no_markdown()
    enriched = enriched.withColumn(
        "spent", when(is_promo, remove_float_noise(col("markdown_total")))
    )
    group_stats = group_sales(
        enriched, "store_type", size_bands.label().alias("size_group")
    ).agg(
        record_count().alias("total_records"),
        record_count(is_promo).alias("records_with_markdown"),
        record_count(is_non_promo).alias("records_without_markdown"),
        F.round(exact_mean(col("spent"), times=col(RECORD_COUNT)), 2).alias(
            "avg_markdown_when_used"
        ),
        F.round(sales_mean(is_promo), 2).alias("avg_sales_with_markdown"),
        F.round(sales_mean(is_non_promo), 2).alias("avg_sales_without_markdown"),
    )
    baseline = col("avg_sales_without_markdown")
    lift = F.round(col("avg_sales_with_markdown") - baseline, 2)
    with_lift = group_stats.filter(lift.isNotNull() & (baseline > 0)).withColumn(
        "markdown_sales_lift", lift
    )
    result = with_lift.withColumn(
        "markdown_lift_percent", percent(col("markdown_sales_lift"), baseline)
    )
    return result.orderBy(desc("markdown_lift_percent"), "store_type", "size_group")


def promotion_dependency(
    sales: DataFrame,
    features: DataFrame | None = None,
    stores: DataFrame | None = None,
    *,
    top: int = 5,
) -> DataFrame:
    """Return the stores of each type with the highest share of sales in promotion weeks."""
    is_promo = has_markdown()
    totals = group_sales(
        with_measures(sales, features, ["markdown_total"]), *store_group_columns(sales)
    ).agg(
        F.round(sales_sum(), 2).alias("total_sales"),
        coalesce(F.round(sales_sum(is_promo), 2), lit(0)).alias("promo_sales"),
        percent(record_count(is_promo), record_count()).alias("promo_record_ratio"),
    )
    stores_with_sales = with_store_details(
        totals.filter(col("total_sales") > 0), stores
    )
    shares = stores_with_sales.withColumn(
        "share", ratio(col("promo_sales"), col("total_sales"))
    )
    # Any number of stores may tie at 100%, so use the full ranking, which distributes ties, instead of a top-N cutoff.
    ranked = Ranking("share", within=["store_type"], tie_break=["store"]).dense_rank(
        shares, "promo_dependency_rank"
    )
    top_stores = ranked.filter(col("promo_dependency_rank") <= top).select(
        "store",
        "store_type",
        "total_sales",
        "promo_sales",
        as_percent(col("share")).alias("promo_sales_ratio"),
        "promo_record_ratio",
        "promo_dependency_rank",
    )
    return top_stores.orderBy("store_type", "promo_dependency_rank", "store")


def department_markdown_lift(
    sales: DataFrame, features: DataFrame | None = None
) -> DataFrame:
    """Compute the ratio of mean sales with markdowns to mean sales without, per store department."""
    if features is not None:
        weekly_markdowns = select_weekly_measures(features, ["markdown_total"])
        sales = join_lookup(sales, weekly_markdowns, FEATURES_JOIN_KEY).fillna(
            0.0, "markdown_total"
        )
    is_promo = has_markdown()
    is_non_promo = has_no_markdown()
    series_stats = group_sales(sales, *SERIES_KEY).agg(
        amount_count(is_promo).alias("records_with_markdown"),
        amount_count(is_non_promo).alias("records_without_markdown"),
        sales_mean(is_promo).alias("avg_sales_with_markdown"),
        sales_mean(is_non_promo).alias("avg_sales_without_markdown"),
    )
    promo_mean = col("avg_sales_with_markdown")
    baseline = col("avg_sales_without_markdown")
    return series_stats.filter(promo_mean.isNotNull() & (baseline > 0)).withColumn(
        "lift_ratio", promo_mean / baseline
    )


def markdown_return_by_kind(
    sales: DataFrame, features: DataFrame | None = None, stores: DataFrame | None = None
) -> DataFrame:
    """Compute incremental sales per unit of markdown spend, by store type, for each of the five markdown kinds.

    A week's incremental sales are measured against a baseline: the store's mean in non-markdown weeks with
    the same holiday flag. They are allocated proportionally across the week's positive markdowns.
    """
    weekly = group_sales(
        with_measures(sales, features, MARKDOWNS),
        *week_group_columns(sales),
        *MARKDOWNS,
    ).agg(sales_sum().alias("sold"), amount_count().alias("amounts"))
    spend = reduce(operator.add, (greatest(name, lit(0.0)) for name in MARKDOWNS))
    window = Window.partitionBy("store", "is_holiday")
    baseline = try_divide(
        *(
            F.sum(when(spend == 0, col(name))).over(window)
            for name in ("sold", "amounts")
        )
    )
    weekly_returns = weekly.withColumn(
        "return", try_divide(col("sold") - baseline * col("amounts"), spend)
    )
    unpivoted = weekly_returns.dropna(subset="return").unpivot(
        [*store_group_columns(sales), "return"], list(MARKDOWNS), "kind", "markdown"
    )
    per_store = (
        unpivoted.filter(col("markdown") > 0)
        .groupBy(*store_group_columns(sales), "kind")
        .agg(
            count("*").alias("weeks"),
            exact_sum(col("markdown")).alias("spent"),
            exact_sum(col("markdown") * col("return")).alias("extra"),
        )
    )
    spend, incremental_sales = exact_sum(col("spent")), exact_sum(col("extra"))
    returns = (
        with_store_details(per_store, stores)
        .groupBy("store_type", col("kind").alias("markdown_kind"))
        .agg(
            F.sum("weeks").alias("promotion_weeks"),
            F.round(spend, 2).alias("total_markdown"),
            round_double(incremental_sales, 0).alias("extra_sales"),
            round_double(try_divide(incremental_sales, spend), 4).alias(
                "return_per_unit"
            ),
        )
    )
    return returns.orderBy("store_type", "markdown_kind")

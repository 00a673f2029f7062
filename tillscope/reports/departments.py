"""Department-level sales reports.

The number of departments per store and of stores per department is unbounded, so totals over
either are aggregated and joined back rather than computed with a window function.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, when

from tillscope.enrichment.late_joins import store_group_columns, with_store_details
from tillscope.functions.dates import count_days_within_year
from tillscope.functions.money import as_percent, exact_mean, exact_sum, percent, ratio
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.operators.totals import amount_count, group_sales, sales_sum
from tillscope.plans.sizing import materialize_if_large

_DEPT_RANKING_BY_STORE = Ranking("dept_sales", within=["store"])


def leading_departments(sales: DataFrame) -> DataFrame:
    """Count the stores in which each department ranks first by sales, including ties."""
    top_depts = _DEPT_RANKING_BY_STORE.top_values(_department_sales(sales), "place", 1)
    departments = top_depts.groupBy("dept").agg(
        count("store").alias("number_of_stores"),
        exact_sum(col("dept_sales")).alias("total_sales_from_top_rank"),
        F.round(exact_mean(col("dept_sales")), 2).alias("avg_sales_per_store"),
    )
    ranked = Ranking("number_of_stores", tie_break=["dept"]).dense_rank(
        departments, "department_rank"
    )
    return ranked.orderBy("department_rank", desc("total_sales_from_top_rank"), "dept")


def department_contribution(
    sales: DataFrame, stores: DataFrame | None = None, *, top: int = 3
) -> DataFrame:
    """Return each store's ``top`` departments and their share of its sales."""
    dept_totals = materialize_if_large(_department_sales(sales))
    by_store = dept_totals.groupBy(col("store").alias("owner"))
    store_totals = by_store.agg(exact_sum(col("dept_sales")).alias("store_total_sales"))
    top_depts = _DEPT_RANKING_BY_STORE.top_values(dept_totals, "dept_rank", top)
    with_totals = top_depts.join(store_totals, col("store").eqNullSafe(col("owner")))
    shares = with_store_details(with_totals, stores).select(
        "store",
        "store_type",
        "dept",
        "dept_sales",
        "store_total_sales",
        percent(col("dept_sales"), col("store_total_sales")).alias(
            "contribution_percent"
        ),
        "dept_rank",
    )
    return shares.orderBy("store", "dept_rank", "dept")


def department_abc_classes(
    sales: DataFrame, *, a_percent: float = 80, b_percent: float = 95
) -> DataFrame:
    """Assign ABC classes to each store's departments with positive sales, to prioritize shelf space and stock.

    In descending order of sales, departments are class A until the cumulative share reaches ``a_percent``,
    B until it reaches ``b_percent``, and C after that. Ties are broken by ascending department number.
    """
    positive = (
        _department_sales(sales)
        .filter(col("dept_sales") > 0)
        .select("store", "dept", "dept_sales")
    )
    cumulative = Ranking("dept_sales", within=["store"], tie_break=["dept"]).positions(
        positive, weight="dept_sales"
    )
    sums = {
        "reached": col("position"),
        "before": col("position") - col("dept_sales"),
        "all": col("group_size"),
    }
    cumulative = cumulative.withColumns(
        {name: F.round(amount, 2) for name, amount in sums.items()}
    )
    cumulative_share, prior_share = (
        ratio(col(name), col("all")) for name in ("reached", "before")
    )
    return cumulative.select(
        *positive.columns,
        as_percent(cumulative_share).alias("cumulative_percent"),
        when(prior_share < a_percent / 100, "A")
        .when(prior_share < b_percent / 100, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def store_department_outliers(
    sales: DataFrame, stores: DataFrame | None = None, *, top: int = 20
) -> DataFrame:
    """Return the ``top`` store departments by absolute percent deviation from the department's mean across stores."""
    totals = materialize_if_large(
        _department_sales(sales).withColumnRenamed("dept_sales", "store_dept_sales")
    )
    dept_sales = col("store_dept_sales")
    dept_mean = col("avg_dept_sales_all_stores")
    means = totals.groupBy("dept").agg(
        F.round(exact_mean(dept_sales), 2).alias("avg_dept_sales_all_stores")
    )
    joined = join_lookup(totals, materialize_if_large(means), ["dept"], "inner").filter(
        dept_mean > 0
    )
    gaps = joined.withColumn("sales_gap", F.round(dept_sales - dept_mean, 2))
    gaps = gaps.withColumn("gap_percent", percent(col("sales_gap"), dept_mean))
    sort_order = F.abs("gap_percent").desc_nulls_last(), "store", "dept"
    outliers = with_store_details(gaps.orderBy(*sort_order).limit(top), stores)
    report = outliers.select(
        "store", "store_type", "dept", dept_sales, dept_mean, "sales_gap", "gap_percent"
    )
    return report.orderBy(*sort_order)


def top_store_departments(
    sales: DataFrame, stores: DataFrame | None = None, *, top: int = 100
) -> DataFrame:
    """Return each year's ``top`` store departments by sales, with their count of dates with non-null sales."""
    non_null_sales = sales.filter(col("weekly_sales").isNotNull())
    yearly = group_sales(
        non_null_sales, "sales_year", *store_group_columns(sales), "dept"
    ).agg(
        F.round(sales_sum(), 2).alias("total_sales"),
        count_days_within_year(col("week_date")).alias("weeks_reported"),
    )
    ranked = Ranking(
        "total_sales", within=["sales_year"], tie_break=["store", "dept"]
    ).top_rows(yearly, "sales_rank", top)
    return with_store_details(ranked, stores).select(
        "sales_year",
        "sales_rank",
        "store",
        "dept",
        "store_type",
        "total_sales",
        "weeks_reported",
    )


def department_seasonal_index(sales: DataFrame) -> DataFrame:
    """Compute each department's mean sales per ISO week and its ratio to the department's overall mean."""
    weekly = group_sales(sales, "dept", "week_of_year").agg(
        amount_count().alias("total_records"), sales_sum().alias("sum")
    )
    dept_window = Window.partitionBy("dept")
    week_mean = col("sum") / col("total_records")
    overall_mean = exact_sum(col("sum"), over=dept_window) / F.sum(
        "total_records"
    ).over(dept_window)
    return weekly.filter(col("total_records") > 0).select(
        "dept",
        "week_of_year",
        "total_records",
        week_mean.alias("avg_weekly_sales"),
        when(overall_mean > 0, try_divide(week_mean, overall_mean)).alias(
            "seasonal_index"
        ),
    )


def _department_sales(sales: DataFrame) -> DataFrame:
    return group_sales(sales, *store_group_columns(sales), "dept").agg(
        F.round(sales_sum(), 2).alias("dept_sales")
    )

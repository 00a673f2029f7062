"""Fast approximations from sketches and samples, each with a known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sqrt,
    xxhash64,
)

from tillscope.functions.dates import with_calendar
from tillscope.functions.labels import holiday_group
from tillscope.functions.money import exact_sum
from tillscope.operators.skew import join_lookup
from tillscope.reports.cubes import build_labelled_cube
from tillscope.sources.schemas import MONTH_KEY

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_sales_quantiles(sales: DataFrame, *, accuracy: int = 2000) -> DataFrame:
    """Estimate weekly sales quartiles and p99 per department and year, with relative rank error <= 1/``accuracy``."""
    amount = col("weekly_sales")
    grouped = with_calendar(sales.filter(amount.isNotNull())).groupBy(
        "dept", "sales_year"
    )
    summaries = grouped.agg(
        count("*").alias("value_count"),
        F.min(amount).alias("min_sales"),
        percentile_approx(amount, list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max(amount).alias("max_sales"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summaries.select(
        "dept", "sales_year", "value_count", "min_sales", *quantiles, "max_sales"
    )


def approx_distinct_cube(
    sales: DataFrame, stores: DataFrame | None = None, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct active stores and store departments by type, year and holiday group, with subtotals.

    HyperLogLog sketches with 2**``precision`` registers (0.8% standard error at 14) are built once at the
    finest grain and merged for the subtotals.
    """
    with_type = (
        sales
        if stores is None
        else join_lookup(sales, stores.select("store", "store_type"), ["store"])
    )
    grouped = with_calendar(with_type).groupBy(
        "store_type", "sales_year", holiday_group().alias("holiday_group")
    )
    sketches = grouped.agg(
        count("*").alias("records"),
        hll_sketch_agg("store", precision).alias("stores"),
        hll_sketch_agg(xxhash64("store", "dept"), precision).alias("pairs"),
    )
    return build_labelled_cube(
        sketches,
        total_records=F.sum("records"),
        approx_stores=hll_sketch_estimate(hll_union_agg("stores")),
        approx_store_departments=hll_sketch_estimate(hll_union_agg("pairs")),
    )


def sampled_sales_estimate(
    sales: DataFrame, *, fraction: float = 0.08, seed: int = 42
) -> DataFrame:
    """Estimate monthly sales and their standard error from a random sample of rows (Horvitz-Thompson)."""
    amount = col("weekly_sales")
    sample = with_calendar(sales.filter(amount.isNotNull()).sample(fraction, seed))
    return sample.groupBy(*MONTH_KEY).agg(
        count("*").alias("sample_rows"),
        (exact_sum(amount) / fraction).alias("estimated_sales"),
        sqrt(F.sum(amount * amount) * ((1 - fraction) / fraction**2)).alias(
            "standard_error"
        ),
    )

"""Additive sales aggregates that allow rows to be pre-aggregated before a join.

A *rollup* stores each group's row count, non-null amount count and exact sum of amounts.
Raw sales data is a rollup with one row per group, so the aggregates in this module give the same
result on raw sales, on the enriched table and on any rollup that retains the grouping columns.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillscope.functions.dates import with_calendar
from tillscope.functions.money import combine_amount_parts, split_amount

RECORD_COUNT = "_records"
_AMOUNT_COUNT = "_amounts"
_SUM_COMPONENTS = ("_whole", "_millionths", "_other")
ROLLUP_COLUMNS = (RECORD_COUNT, _AMOUNT_COUNT, *_SUM_COMPONENTS)


def as_rollup(sales_df: DataFrame) -> DataFrame:
    """Add calendar columns to raw sales or a rollup, along with the rollup columns if they are missing."""
    with_calendar_df = with_calendar(sales_df)
    if RECORD_COUNT in sales_df.columns:
        return with_calendar_df
    amount = col("weekly_sales")
    parts = dict(zip(_SUM_COMPONENTS, split_amount(amount), strict=True))
    return with_calendar_df.withColumns(
        {RECORD_COUNT: lit(1), _AMOUNT_COUNT: amount.isNotNull().cast("int"), **parts}
    )


def weight_rollup(sales_df: DataFrame, weight: Column) -> DataFrame:
    """Return a rollup with each row scaled by ``weight``. A weight of -1 exactly retracts the row from a total."""
    return as_rollup(sales_df).withColumns(
        {name: col(name) * weight for name in ROLLUP_COLUMNS}
    )


def group_sales(sales_df: DataFrame, *keys: str | Column) -> GroupedData:
    """Group raw sales or a rollup by ``keys`` for use with this module's aggregates."""
    return as_rollup(sales_df).groupBy(*keys)


def rollup_sums() -> list[Column]:
    """Return aggregate expressions that sum the rollup columns, so the result is also a rollup."""
    return [F.sum(name).alias(name) for name in ROLLUP_COLUMNS]


def roll_up(sales_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate raw sales or a rollup to one row per combination of ``keys``."""
    return group_sales(sales_df, *keys).agg(*rollup_sums())


def record_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts sales rows, including those with a null amount."""
    return coalesce(_sum(RECORD_COUNT, condition), lit(0))


def amount_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts sales rows with a non-null amount."""
    return coalesce(_sum(_AMOUNT_COUNT, condition), lit(0))


def sales_sum(condition: Column | None = None) -> Column:
    """Return an aggregate for the exact sum of ``weekly_sales``, which is null if there are no amounts."""
    return combine_amount_parts(*(_sum(part, condition) for part in _SUM_COMPONENTS))


def sales_mean(condition: Column | None = None) -> Column:
    """Return an aggregate for the mean of ``weekly_sales``, which is null if there are no amounts."""
    return combine_amount_parts(
        *(_sum(part, condition) for part in _SUM_COMPONENTS),
        count=amount_count(condition)
    )


def _sum(column: str, condition: Column | None) -> Column:
    return F.sum(column if condition is None else when(condition, col(column)))

"""Post-aggregation enrichment for reports that accept either the enriched table or the raw tables.

With the enriched table, a report keeps the columns it needs through its aggregations and needs no
joins. With raw sales, it aggregates first and joins the totals. That leaves at most a few rows per
store and week regardless of the number of departments, so these joins are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillscope.functions.promotions import markdown_total
from tillscope.operators.totals import as_rollup, roll_up
from tillscope.sources.schemas import (
    FEATURES_JOIN_KEY,
    STORE_ATTRIBUTES,
    require_columns,
)


def store_group_columns(sales: DataFrame) -> list[str]:
    """Return the store-level grouping columns: the store ID and any store attributes present in ``sales``."""
    return ["store", *(name for name in STORE_ATTRIBUTES if name in sales.columns)]


def with_store_details(totals: DataFrame, stores: DataFrame | None) -> DataFrame:
    """Join store_type and store_size, null for unmatched stores. If ``stores`` is None, assume they are present."""
    return (
        totals
        if stores is None
        else totals.drop(*STORE_ATTRIBUTES).join(stores, "store", "left")
    )


def select_weekly_measures(features: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select ``measures``, which may include markdown_total, deduplicated by store and week."""
    selected = features.withColumn("markdown_total", markdown_total()).select(
        *FEATURES_JOIN_KEY, *measures
    )
    return selected.dropDuplicates(list(FEATURES_JOIN_KEY))


def week_group_columns(sales: DataFrame) -> list[str]:
    """Return the grouping columns for store, week and holiday flag, the grain of the weekly measures."""
    return [*store_group_columns(sales), "week_date", "is_holiday"]


def with_measures(
    sales: DataFrame, features: DataFrame | None, measures: Sequence[str]
) -> DataFrame:
    """Return a rollup at the :func:`week_group_columns` grain or finer, with ``measures`` added and 0 where missing.

    If ``features`` is None, ``sales`` must already contain the measures and is not aggregated further.
    """
    if features is None:
        require_columns(sales, measures)
        return as_rollup(sales)
    # Both sides are grouped by the join key, so the join needs no extra shuffle.
    weekly_totals = roll_up(sales, *week_group_columns(sales))
    return weekly_totals.join(
        select_weekly_measures(features, measures), list(FEATURES_JOIN_KEY), "left"
    ).fillna(0.0, list(measures))

"""Impute missing weekly measures instead of filling them with zero. Feature rows are deduplicated first."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, lit, percentile_approx

from tillscope.operators.skew import apply_per_key
from tillscope.sources.schemas import FEATURES_KEY, INDICATORS, MEASURES


def impute_medians(features: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Fill null measures with the column median and record the number filled per row in imputed_count.

    The approximate median is an actual column value, with a relative rank error of at most 1/``accuracy``.
    """
    deduplicated = features.dropDuplicates(list(FEATURES_KEY))
    medians = deduplicated.agg(
        *(percentile_approx(name, 0.5, accuracy).alias(name) for name in MEASURES)
    ).first()
    return _fill_nulls(
        deduplicated,
        {name: lit(medians[name]).cast("double") for name in MEASURES},
        "imputed_count",
    )


def forward_fill_indicators(features: DataFrame) -> DataFrame:
    """Forward-fill null indicators within each store and record the number filled per row in carried_count."""
    window = (
        Window.partitionBy("store")
        .orderBy("week_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_non_null = {
        name: last(name, ignorenulls=True).over(window) for name in INDICATORS
    }

    def forward_fill(df: DataFrame) -> DataFrame:
        return _fill_nulls(
            df.dropDuplicates(list(FEATURES_KEY)), last_non_null, "carried_count"
        )

    return apply_per_key(features, ["store"], forward_fill)


def _fill_nulls(
    df: DataFrame, fill_values: dict[str, Column], count_column: str
) -> DataFrame:
    filled_columns = {
        name: coalesce(name, value) for name, value in fill_values.items()
    }
    fill_flags = (
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in fill_values.items()
    )
    return df.withColumns(
        {**filled_columns, count_column: reduce(operator.add, fill_flags)}
    )

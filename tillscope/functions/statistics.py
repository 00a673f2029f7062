"""Aggregate expressions that are numerically stable on constant groups.

Merging partial moments leaves a variance of about 1e-25 for identical values. Dividing by it gives
meaningless results, so constant groups are detected by comparing min and max, never by variance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def is_non_constant(value: Column) -> Column:
    """Check whether a group has more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def stable_mean(value: Column) -> Column:
    """Compute the group mean, returning the exact value for a constant group."""
    return when(is_non_constant(value), avg(value)).otherwise(F.min(value))


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 for a constant group, null for fewer than two values."""
    return when(is_non_constant(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over a group's non-null pairs; null if either column is constant across them."""
    both_non_null = left.isNotNull() & right.isNotNull()
    denominator = sqrt(regr_sxx(left, right) * regr_syy(left, right))
    is_defined = is_non_constant(when(both_non_null, left)) & is_non_constant(
        when(both_non_null, right)
    )
    return when(is_defined, try_divide(regr_sxy(left, right), denominator))


def forecast_errors(actual: Column, forecast: Column) -> list[Column]:
    """Return rmse, mae and r2 as single-pass aggregates. r2 is null if the actuals are constant."""
    error = forecast - actual
    mse = avg(error * error)
    return [
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(is_non_constant(actual), 1 - try_divide(mse, var_pop(actual))).alias("r2"),
    ]

"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order, which can change how a half cent rounds or break a tie. Integer sums don't.
Amounts with up to six decimal places are therefore split into whole units and millionths, which are summed separately.
Each result is the double nearest to the exact value, so equal totals compare equal and ``round`` handles midpoints
correctly. Any other finite amount goes into a third, ordinary sum to avoid truncation and overflow.

These expressions repeat their arguments. Pass plain column references, or query planning takes longer than execution.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

_MILLION = 1e6
# At or above this magnitude, a double no longer has six decimal places of precision.
_LARGE_AMOUNT_THRESHOLD = 2.0**33
# Tolerance for the floating-point error in a sum of a few typical amounts.
FLOAT_TOLERANCE = 1e-9
# Extra decimal places kept before final rounding. Anything beyond them is treated as floating-point error.
_GUARD_DIGITS = 7


def split_amount(amount: Column) -> tuple[Column, Column, Column]:
    """Split ``amount`` into (nearest integer, signed remainder in millionths, 0), or (0, 0, amount) if that is lossy."""
    whole_units = rint(amount)
    is_representable = (_to_millionths(amount) / _MILLION == amount) & (
        F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
    )
    return (
        when(is_representable, whole_units).otherwise(0.0),
        when(is_representable, _to_millionths(amount - whole_units)).otherwise(0.0),
        when(is_representable, 0.0).otherwise(amount),
    )


def combine_amount_parts(
    whole_units: Column,
    millionths: Column,
    unsplit_amount: Column,
    count: Column | None = None,
) -> Column:
    """Recombine the parts from :func:`split_amount`, or their sums. Divide by ``count`` if given (null if it is 0)."""
    total_millionths = whole_units * _MILLION + millionths
    if count is None:
        return (
            when(
                F.abs(whole_units) < _LARGE_AMOUNT_THRESHOLD,
                total_millionths / _MILLION,
            ).otherwise(whole_units + millionths / _MILLION)
            + unsplit_amount
        )
    return try_divide(total_millionths, count * _MILLION) + try_divide(
        unsplit_amount, count
    )


def exact_sum(
    amount: Column, times: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum a column per group, or over the window ``over``, optionally weighted by the frequency ``times``."""
    part_sums = (
        F.sum(part if times is None else part * times) for part in split_amount(amount)
    )
    return combine_amount_parts(
        *(total if over is None else total.over(over) for total in part_sums)
    )


def exact_mean(amount: Column, times: Column | None = None) -> Column:
    """Average a column per group, optionally weighted by the frequency ``times``; null if there are no values."""
    part_sums = (
        F.sum(part if times is None else part * times) for part in split_amount(amount)
    )
    return combine_amount_parts(
        *part_sums,
        count=(
            F.count(amount) if times is None else F.sum(when(amount.isNotNull(), times))
        )
    )


def remove_float_noise(amount: Column) -> Column:
    """Round to six decimal places if the change is within tolerance, so that 0.1 + 0.2 - 0.3 is 0."""
    rounded = _to_millionths(amount) / _MILLION
    return when(F.abs(amount - rounded) <= FLOAT_TOLERANCE, rounded).otherwise(amount)


def ratio(amount: Column, divisor: Column) -> Column:
    """Divide so that proportional pairs give identical results. Return null if the divisor is 0 or null."""
    numerator = _to_millionths(amount)
    denominator = _to_millionths(divisor)
    is_representable = (numerator / _MILLION == amount) & (
        denominator / _MILLION == divisor
    )
    return when(is_representable, try_divide(numerator, denominator)).otherwise(
        try_divide(amount, divisor)
    )


def as_percent(quotient: Column, places: int = 2) -> Column:
    """Convert a :func:`ratio` to a rounded percentage. Round first, as multiplying by 100 could shift a midpoint."""
    return rint(F.round(quotient, places + 2) * 10.0 ** (places + 2)) / 10.0**places


def percent(amount: Column, total: Column, places: int = 2) -> Column:
    """Return ``amount`` as a rounded percentage of ``total``, or null if ``total`` is 0 or null."""
    return as_percent(ratio(amount, total), places)


def round_double(value: Column, places: int) -> Column:
    """Round a double half away from zero, even if floating-point error left it just below the midpoint."""
    return F.round(F.round(value, places + _GUARD_DIGITS), places)


def _to_millionths(amount: Column) -> Column:
    return rint(amount * _MILLION)

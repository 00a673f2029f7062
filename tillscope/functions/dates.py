"""Calendar columns and date expressions for sales weeks."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    dayofyear,
    floor,
    lit,
    month,
    shiftright,
    unix_date,
    unix_seconds,
    weekofyear,
    when,
    year,
)

# The year is the calendar year and the week is the ISO week, so 2022-01-01 is week 52 of 2022.
_CALENDAR_FUNCTIONS = {
    "sales_year": year,
    "sales_month": month,
    "week_of_year": weekofyear,
}

# The Unix epoch, 1970-01-01, was a Thursday: three days after a Monday and one before a Friday.
_DAYS_SINCE_MONDAY = 3
_DAYS_TO_FRIDAY = 1

# Six 64-bit words hold one bit for each day of a year.
_BITMAP_WORDS_PER_YEAR = 6


def with_calendar(df: DataFrame) -> DataFrame:
    """Derive any missing sales_year, sales_month and week_of_year columns from week_date, if it is present."""
    existing_columns = df.columns
    if "week_date" not in existing_columns:
        return df
    return df.withColumns(
        {
            name: extract("week_date")
            for name, extract in _CALENDAR_FUNCTIONS.items()
            if name not in existing_columns
        }
    )


def month_number() -> Column:
    """Combine sales_year and sales_month into a sequential month index."""
    return col("sales_year") * 12 + col("sales_month")


def week_number(date: Column) -> Column:
    """Return the sequential index of the Monday-to-Sunday week containing ``date``."""
    return floor((unix_date(date) + _DAYS_SINCE_MONDAY) / 7).cast("int")


def friday_of_week(week_index: Column) -> Column:
    """Return the Friday for a week index from :func:`week_number`."""
    return date_from_unix_date(week_index * 7 + _DAYS_TO_FRIDAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def count_days_within_year(date: Column) -> Column:
    """Compute the exact distinct date count of a group whose dates all fall within one year.

    Using a bitmap with one bit per day avoids the second shuffle of ``count_distinct``.
    """
    day_of_year = dayofyear(date)
    word_index = shiftright(day_of_year, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), day_of_year % 64)
    bitmap_words = (
        bit_or(when(word_index == index, bit_mask).otherwise(0))
        for index in range(_BITMAP_WORDS_PER_YEAR)
    )
    return reduce(operator.add, map(bit_count, bitmap_words)).cast("long")

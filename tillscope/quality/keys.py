"""Audits for duplicate keys, unmatched join keys and missing weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
)

from tillscope.functions.dates import friday_of_week, week_number
from tillscope.operators.skew import apply_per_key
from tillscope.operators.totals import record_count, roll_up
from tillscope.sources.schemas import FEATURES_JOIN_KEY, INDICATORS, SERIES_KEY

# Use 62 of a long's 64 bits so that adding 1 can't overflow.
_WEEKS_PER_WORD = 62


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with multiple rows. distinct_rows is 1 for exact duplicates and higher for conflicting versions."""

    def count_versions(subset_df: DataFrame) -> DataFrame:
        versions = subset_df.groupBy(*subset_df.columns).agg(
            F.count("*").alias("copies")
        )
        return versions.groupBy(*key).agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    return apply_per_key(df, key, count_versions).filter(col("row_count") > 1)


def compute_join_coverage(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count sales rows per store that match a features row, mismatch on the holiday flag, or have no features row."""
    has_null_indicator = greatest(*(col(name).isNull() for name in INDICATORS))
    feature_weeks = features.groupBy("store", "week_date").agg(
        bool_or("is_holiday").alias("feature_flag"),
        bool_or(has_null_indicator).alias("incomplete"),
    )
    joined = roll_up(sales, *FEATURES_JOIN_KEY).join(
        feature_weeks, ["store", "week_date"], "left"
    )
    has_features = col("incomplete").isNotNull()
    is_matched = coalesce(col("is_holiday") == col("feature_flag"), lit(False))
    counts = {
        "sales_rows": record_count(),
        "matched_rows": record_count(is_matched),
        "flag_mismatch_rows": record_count(has_features & ~is_matched),
        "no_feature_rows": record_count(~has_features),
        "incomplete_rows": record_count(is_matched & col("incomplete")),
    }
    per_store = joined.groupBy("store").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    listed_stores = stores.select("store", lit(True).alias("is_listed"))
    return listed_stores.join(per_store, "store", "full").fillna(
        {"is_listed": False, **dict.fromkeys(counts, 0)}
    )


def find_missing_weeks(sales: DataFrame) -> DataFrame:
    """Return the ranges of weeks with no sales amount between two reported weeks of a store department."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_week")
    gaps = _reported_week_ranges(sales).select(
        *SERIES_KEY,
        (lag("last_week").over(series_window) + 1).alias("first"),
        (col("first_week") - 1).alias("last"),
    )
    return gaps.filter(col("first") <= col("last")).select(
        *SERIES_KEY,
        friday_of_week(col("first")).alias("first_missing"),
        friday_of_week(col("last")).alias("last_missing"),
        (col("last") - col("first") + 1).alias("missing_weeks"),
    )


def _reported_week_ranges(sales: DataFrame) -> DataFrame:
    """Return ranges of consecutive reported weeks as first_week and last_week. Ranges may be adjacent.

    Reported weeks are encoded as a bitmap, reducing each series to a few longs before the shuffle.
    """
    week = week_number(col("week_date"))
    offset = pmod(week, lit(_WEEKS_PER_WORD))
    grouped = sales.filter(col("weekly_sales").isNotNull()).groupBy(
        *SERIES_KEY, (week - offset).alias("base")
    )
    bitmaps = grouped.agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), offset)).alias("bits")
    )

    run_starts = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    bit_positions = bitmaps.withColumn(
        "bit", explode(sequence(lit(0), lit(_WEEKS_PER_WORD - 1)))
    )
    shifted_bits = call_function("shiftright", col("bits"), col("bit"))
    first_week = col("base") + col("bit")
    # Adding 1 flips the trailing ones and the zero bit above them.
    run_length = bit_count(shifted_bits.bitwiseXOR(shifted_bits + 1)) - 1
    return bit_positions.filter(bit_get(run_starts, "bit") == 1).select(
        *SERIES_KEY,
        first_week.alias("first_week"),
        (first_week + run_length - 1).alias("last_week"),
    )

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.compare import assert_rows_equal
from tillscope.functions import dates, labels, money, statistics
from tillscope.functions.promotions import has_markdown, has_no_markdown, markdown_total
from tillscope.functions.vectors import squared_distances
from tillscope.session import temporary_settings


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(table):
    rng = random.Random(5)
    amounts = [
        Decimal(rng.randrange(-(10**11), 10**11)) / 10 ** rng.choice([2, 6])
        for _ in range(5000)
    ]
    df = table("amount double", [(float(amount),) for amount in amounts] + [(None,)])
    for partitioned_df in (df, df.repartition(7)):
        assert partitioned_df.agg(money.exact_sum(col("amount"))).first()[0] == float(
            sum(amounts)
        )


def test_exact_sum_does_not_overflow_when_cents_exceed_long_range(table):
    df = table("amount double, times bigint", [(50_000.01, 10**13), (0.01, 1)])
    assert (
        df.agg(money.exact_sum(col("amount"), col("times"))).first()[0]
        == 500000100000000000.01
    )


def test_exact_sum_cancels_to_zero_and_is_null_for_all_null_group(table):
    df = table("part int, amount double", [(1, 0.1), (1, 0.2), (1, -0.3), (2, None)])
    assert sorted(df.groupBy("part").agg(money.exact_sum(col("amount"))).collect()) == [
        (1, 0.0),
        (2, None),
    ]


def test_exact_sum_handles_extreme_magnitudes(table):
    groups = [
        [4e-7] * 3,
        [1e-300, 2e-300],
        [1e19, 1e19, 5.0],
        [1e19, 5.25, -1e19],
        [1e307, 3e307],
        [0.1234567891, 2.0],
    ]
    df = table(
        "part int, amount double",
        [
            (group_id, amount)
            for group_id, group in enumerate(groups)
            for amount in group
        ],
    )
    total = money.exact_sum(col("amount"))
    actual = (
        df.groupBy("part")
        .agg(total, money.ratio(total, count("*")))
        .orderBy("part")
        .collect()
    )
    for (_, total, mean), group in zip(actual, groups, strict=True):
        assert (total, mean) == pytest.approx(
            (math.fsum(group), math.fsum(group) / len(group)), rel=1e-14, abs=0
        )


def test_proportional_amounts_yield_identical_ratios(table):
    pairs = table(
        "part double, whole double",
        [(7 * n / 100, 3 * n / 100) for n in range(1, 10**10, 10**7)],
    )
    part, whole = col("part"), col("whole")
    assert pairs.select(
        money.ratio(part, whole), money.percent(whole, whole)
    ).distinct().collect() == [(7 / 3, 100.0)]


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(table):
    quotients = [
        (2.01, 2),
        (-2.01, 2),
        (10049999.99, 10_000_000),
        (1.0, 0),
        (1.0, None),
    ]
    df = table("amount double, divisor bigint", quotients)
    quotients = df.select(
        F.round(money.ratio(col("amount"), col("divisor")), 2).alias("quotient")
    )
    assert [row.quotient for row in quotients.collect()] == [
        1.01,
        -1.01,
        1.0,
        None,
        None,
    ]


def test_round_double_tolerates_only_floating_point_error(table):
    df = table(
        "value double", [(0.12499999999999997,), (0.124999,), (-0.12499999999999997,)]
    )
    assert [
        row[0] for row in df.select(money.round_double(col("value"), 2)).collect()
    ] == [0.13, 0.12, -0.13]


def test_medium_size_band_includes_both_boundaries(table):
    sizes = table(
        "store_size int", [(99_999,), (100_000,), (180_000,), (180_001,), (None,)]
    )
    actual = [
        row[0].split()[0] for row in sizes.select(labels.SIZE_BANDS.label()).collect()
    ]
    assert actual == ["Small", "Medium", "Medium", "Large", "Large"]


def test_negative_markdown_total_matches_neither_predicate(table):
    schema = ", ".join(f"markdown{number} double" for number in range(1, 6))
    df = table(
        schema,
        [
            (1.0, None, None, None, 2.0),
            (None,) * 5,
            (0.1, 0.2, -0.3, 0.0, None),
            (-1.0,) * 5,
        ],
    )
    flags = df.withColumn("markdown_total", markdown_total()).select(
        has_markdown(), has_no_markdown()
    )
    assert flags.collect() == [
        (True, False),
        (False, True),
        (False, True),
        (False, False),
    ]


def test_with_calendar_uses_calendar_year_and_iso_week(table):
    days = [date(2022, 1, 1), date(2021, 1, 1), date(2024, 12, 30)]
    calendar = dates.with_calendar(
        table("week_date date", [(day,) for day in days])
    ).drop("week_date")
    assert calendar.collect() == [(2022, 1, 52), (2021, 1, 53), (2024, 12, 1)]


def test_every_day_maps_to_the_friday_of_its_week(table):
    days = [
        start + timedelta(offset)
        for start in (date(1969, 12, 20), date(2021, 12, 20))
        for offset in range(21)
    ]
    friday = dates.friday_of_week(dates.week_number(col("day")))
    fridays = table("day date", [(day,) for day in days]).select("day", friday)
    assert_rows_equal(
        fridays, [(day, day + timedelta(4 - day.weekday())) for day in days]
    )


def test_count_days_within_year_ignores_duplicates(table):
    leap_year = [(date(2020, 1, 1) + timedelta(offset),) for offset in range(366)]
    assert (
        table("day date", leap_year * 2)
        .agg(dates.count_days_within_year(col("day")))
        .first()[0]
        == 366
    )


def test_utc_date_ignores_the_session_time_zone(spark, table):
    timestamps = table(
        "sent timestamp", [(datetime(2023, 3, 4, 23, 59, 59, 999_999, timezone.utc),)]
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert timestamps.select(dates.utc_date(col("sent"))).first()[0] == date(
            2023, 3, 4
        )


def test_constant_column_has_zero_stddev_and_null_correlation(table):
    df = table(
        "x double, y double", [(0.1, float(number)) for number in range(999)]
    ).repartition(7)
    x, y = col("x"), col("y")
    actual = df.agg(
        statistics.stable_mean(x),
        statistics.sample_stddev(x),
        statistics.correlation(x, y),
    ).first()
    assert actual == (0.1, 0.0, None)
    assert df.limit(1).agg(statistics.sample_stddev(x)).first()[0] is None


def test_forecast_errors(table):
    df = table(
        "part int, actual double, forecast double",
        [(1, 0.0, 1.0), (1, 20.0, 13.0), (2, 5.0, 7.0)],
    )
    errors = df.groupBy("part").agg(
        *statistics.forecast_errors(col("actual"), col("forecast"))
    )
    assert_rows_equal(errors, [(1, 5.0, 4.0, 0.75), (2, 2.0, 2.0, None)])


def test_squared_distances_preserve_centroid_order(table):
    points = table("point array<double>", [([1.0, 2.0],)])
    assert points.select(squared_distances(col("point"), [[4, 6], [1.0, 2.0]])).first()[
        0
    ] == [25.0, 0.0]

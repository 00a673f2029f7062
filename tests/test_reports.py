"""Tests for report edge cases, using hand-computed results, and for the reports' query plans."""

import logging
import re
from datetime import date, timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import friday
from tillscope.enrichment.enrich import build_enriched_table
from tillscope.plans.execution import explain_string
from tillscope.reports import (
    conditions,
    cubes,
    departments,
    holidays,
    periods,
    promotions,
    queries,
    series,
    stores,
)
from tillscope.reports.suite import BUSINESS_REPORTS, run_report_suite
from tillscope.sources import schemas
from tillscope.sql_text import load_sql

_DEFAULTS = {
    "store bigint": 1,
    "dept bigint": 1,
    "week_date date": friday(0),
    "weekly_sales double": 1.0,
    "is_holiday boolean": False,
    "store_type string": "A",
    "store_size int": 100,
    "markdown_total double": 0.0,
    "fuel_price double": 0.0,
    "cpi double": 0.0,
    "unemployment double": 0.0,
}


@pytest.fixture
def enriched(table):
    """Return a factory that builds an enriched DataFrame, using defaults for unspecified columns."""

    def build_df(columns: str, *rows: tuple):
        overrides = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        full_rows = [
            [row.get(name.split()[0], default) for name, default in _DEFAULTS.items()]
            for row in overrides
        ]
        return table(", ".join(_DEFAULTS), full_rows)

    return build_df


def test_stores_with_zero_or_null_size_rank_last_in_efficiency(enriched):
    df = enriched(
        "store store_size weekly_sales",
        (1, 0, 900.0),
        (2, None, 5.0),
        (3, 3, 100.0),
        (4, 200, 100.0),
    )
    result_df = stores.store_efficiency_segments(df, top=1).select(
        "store", "sales_per_size", "efficiency_rank_in_type"
    )
    assert result_df.collect() == [(3, 33.3333, 1), (1, None, 3)]


def test_new_years_day_is_grouped_with_week_52_of_same_calendar_year(enriched):
    rows = [(date(2022, 1, 1), 1.0), (date(2022, 12, 30), 2.0), (date(2022, 6, 3), 1.0)]
    df = enriched("week_date weekly_sales", *rows)
    assert stores.volatile_stores(df, min_weeks=2).collect() == [
        (1, "A", 2.0, 1.41, 0.7071, 2, 1)
    ]
    assert stores.volatile_stores(df, min_weeks=3).collect() == []


def test_equal_decimal_means_get_same_rank(enriched):
    df = enriched(
        "store weekly_sales",
        (1, 0.1),
        (1, 0.2),
        (2, 0.15),
        (3, 0.1),
        (4, None),
        (5, None),
    )
    assert [row.store_rank for row in stores.yearly_store_ranking(df).collect()] == [
        1,
        1,
        3,
        4,
        4,
    ]


def test_markdown_lift_uses_rounded_means_and_excludes_negative_markdowns(enriched):
    df = enriched(
        "markdown_total weekly_sales",
        (4.0, 1.0),
        (6.0, 1.01),
        (8.0, None),
        (0.0, 0.5),
        (-1.0, 99.0),
    )
    assert promotions.markdown_lift(df).collect() == [
        ("A", "Small Store", 5, 3, 1, 6.0, 1.01, 0.5, 0.51, 102.0)
    ]


def test_promotion_dependency_includes_ties_at_cutoff(enriched):
    df = enriched(
        "store markdown_total weekly_sales",
        (1, 1.0, 3.0),
        (2, 1.0, 7.0),
        (3, 0.0, 5.0),
        (4, 1.0, -5.0),
    )
    assert [
        row.store for row in promotions.promotion_dependency(df, top=1).collect()
    ] == [1, 2]


def test_store_type_mean_includes_small_and_unknown_condition_groups(enriched):
    df = enriched(
        "fuel_price weekly_sales",
        (3.0, 10.0),
        (3.7, 20.0),
        (3.71, 45.0),
        (None, 40.0),
        (None, 35.0),
    )
    assert conditions.economic_condition_sales(df, min_records=2).collect() == [
        (
            "A",
            "Medium Fuel Price",
            "Low CPI",
            "Low Unemployment",
            2,
            30.0,
            15.0,
            30.0,
            -15.0,
            -50.0,
        )
    ]


def test_holiday_lift_ignores_null_holiday_flags(enriched):
    df = enriched("is_holiday weekly_sales", (True, 3.0), (False, 2.0), (None, 100.0))
    assert holidays.holiday_lift(df).collect() == [
        ("A", "Small Store", 1, 1, 3.0, 2.0, 1.0, 50.0, 1)
    ]


def test_department_share_is_null_when_store_sales_sum_to_zero(enriched):
    df = enriched("dept weekly_sales", (1, 0.1), (2, 0.2), (3, -0.3))
    assert departments.department_contribution(df, top=1).collect() == [
        (1, "A", 2, 0.2, 0.0, None, 1)
    ]


def test_outlier_ties_are_broken_by_store(enriched):
    df = enriched("store weekly_sales", (3, 15.0), (2, 5.0), (1, 10.0))
    assert departments.store_department_outliers(df, top=1).collect() == [
        (2, "A", 1, 5.0, 10.0, -5.0, -50.0)
    ]


def test_moving_average_skips_missing_months(enriched):
    rows = [
        (date(2021, 11, 5), 1.0),
        (date(2021, 12, 3), 1.01),
        (date(2022, 5, 6), None),
        (date(2022, 6, 3), 3.0),
    ]
    result_df = periods.monthly_moving_average(
        enriched("week_date weekly_sales", *rows)
    )
    assert [row.moving_avg_3_months for row in result_df.collect()] == [
        1.0,
        1.01,
        1.01,
        2.01,
    ]


def test_cube_distinguishes_null_store_type_from_subtotal(enriched):
    cube_df = cubes.type_year_holiday_cube(
        enriched("store store_type weekly_sales", (1, None, 1.0), (2, "A", 2.0))
    )
    totals_df = cube_df.filter(
        "sales_year = 'ALL_YEARS' AND holiday_group = 'ALL_HOLIDAY_GROUPS'"
    )
    assert totals_df.select("store_type", "total_sales").collect() == [
        (None, 1.0),
        ("A", 2.0),
        ("ALL_TYPES", 3.0),
    ]


def test_trend_handles_gaps_and_constant_series(enriched):
    increasing_rows = [(1, friday(week), 10.0 + 2 * week) for week in (1, 2, 9)]
    df = enriched(
        "dept week_date weekly_sales",
        *increasing_rows,
        *((2, friday(week), 0.1) for week in range(3)),
    )
    expected = [
        (1, 1, 3, friday(1), 2.0, 12.0, 1.0),
        (1, 2, 3, friday(0), 0.0, 0.1, None),
    ]
    assert_rows_equal(series.store_department_trend(df, min_weeks=3), expected)


def test_comparable_store_growth_excludes_new_and_closed_stores(enriched):
    rows = [
        (1, friday(0), 10.0),
        (1, friday(52), 11.0),
        (2, friday(52), 500.0),
        (3, friday(0), 70.0),
    ]
    growth_df = periods.comparable_store_growth(
        enriched("store week_date weekly_sales", *rows, (3, friday(52), None))
    )
    assert growth_df.collect() == [(2021, 11, "A", 1, 1, 11.0, 10.0, 10.0)]


def test_abc_class_ends_with_department_that_reaches_threshold(enriched):
    df = enriched(
        "dept weekly_sales",
        (1, 70.0),
        (2, 10.0),
        (3, 10.0),
        (4, 6.0),
        (5, 4.0),
        (6, -9.0),
    )
    classes_df = departments.department_abc_classes(df).select(
        "dept", "cumulative_percent", "abc_class"
    )
    assert_rows_equal(
        classes_df,
        [
            (1, 70.0, "A"),
            (2, 80.0, "A"),
            (3, 90.0, "B"),
            (4, 96.0, "B"),
            (5, 100.0, "C"),
        ],
    )


def test_incremental_sales_are_allocated_proportionally_to_weekly_markdowns(table):
    sales_df = table(
        schemas.SALES,
        [(1, 1, friday(0), 100.0, False), (1, 1, friday(1), 180.0, False)],
    )
    features_df = table(
        schemas.FEATURES,
        [(1, friday(1), None, None, 30.0, 10.0, -5.0, 0.0, None, None, None, False)],
    )
    returns_df = promotions.markdown_return_by_kind(
        sales_df, features_df, table(schemas.STORES, [])
    )
    assert returns_df.collect() == [
        (None, "markdown1", 1, 30.0, 60.0, 2.0),
        (None, "markdown2", 1, 10.0, 20.0, 2.0),
    ]


def test_week_midway_between_holidays_is_assigned_to_next_holiday(table):
    sales_df = table(
        schemas.SALES,
        [(1, 1, friday(week), 10.0 * (week + 1), None) for week in range(5)],
    )
    features_df = table(
        schemas.FEATURES,
        [(1, friday(week), *[None] * 9, week in (0, 2)) for week in range(5)],
    )
    profile_df = holidays.holiday_window_profile(sales_df, features_df, reach=1)
    assert_rows_equal(
        profile_df, [(1, -1, 1, 20.0, 0.4), (1, 0, 2, 20.0, 0.4), (1, 1, 1, 40.0, 0.8)]
    )


@pytest.mark.parametrize(
    ("weeks_with_features", "days_late"), [((), 0), ((0, 1, 3, 4, 5), 0), (range(6), 1)]
)
def test_holiday_profile_is_unaffected_by_missing_features_and_saturday_dates(
    table, weeks_with_features, days_late
):
    sales_dates = [
        (store, week, friday(week) + timedelta(days_late * (store - 1)))
        for store in (1, 2)
        for week in range(6)
    ]
    sales_df = table(
        schemas.SALES,
        [
            (store, 1, day, 100.0 if week == 2 else 10.0, None)
            for store, week, day in sales_dates
        ],
    )
    feature_keys = [(1, week) for week in range(6)] + [
        (2, week) for week in weeks_with_features
    ]
    features_df = table(
        schemas.FEATURES,
        [(store, friday(week), *[None] * 9, week == 2) for store, week in feature_keys],
    )
    profile_df = holidays.holiday_window_profile(sales_df, features_df, reach=1)
    assert_rows_equal(
        profile_df,
        [(1, -1, 2, 10.0, 1.0), (1, 0, 2, 100.0, 10.0), (1, 1, 2, 10.0, 1.0)],
    )


def test_reports_preserve_very_small_and_very_large_amounts(enriched):
    df = enriched("store weekly_sales", *[(1, 4e-7)] * 3, (2, 1e19), (2, 3e19))
    actual = [
        value
        for row in stores.store_sales_statistics(df).collect()
        for value in row[1:]
    ]
    assert actual == pytest.approx(
        [1.2e-6, 4e-7, 4e-7, 4e19, 2e19, 3e19], rel=1e-14, abs=0
    )
    assert periods.monthly_revenue_share(df).first()[2:] == (4e19, 4e19, 100.0)
    for report in BUSINESS_REPORTS:
        report.build(df).collect()


def test_suite_writes_every_report_in_full(spark, medium_folder, tmp_path, caplog):
    caplog.set_level(logging.DEBUG, logger="tillscope")
    build_enriched_table(spark, medium_folder, f"{tmp_path}/enriched")
    summary_df = run_report_suite(spark, f"{tmp_path}/enriched", f"{tmp_path}/reports")
    assert_matches_sql(summary_df, load_sql("sales_report_suite"), medium_folder)
    for report in BUSINESS_REPORTS:
        assert f"Plans of {report.name}:" in caplog.text
        report_df = spark.read.parquet(f"{tmp_path}/reports/{report.name}")
        assert_matches_sql(report_df, load_sql(report.name), medium_folder)


@pytest.mark.parametrize("name", [report.name for report in BUSINESS_REPORTS])
def test_large_input_is_never_broadcast_or_cross_joined(
    spark, large_input, odd_folder, name
):
    plan = explain_string(getattr(queries, name)(spark, odd_folder), "simple")
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    assert all(
        "LocalTableScan" in source
        for source in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_folder):
    monthly_df = queries.monthly_revenue_share(spark, odd_folder)
    assert "ReadSchema: struct<week_date:date,weekly_sales:double>" in explain_string(
        monthly_df
    )
    assert "PushedFilters: [IsNotNull(weekly_sales)]" in explain_string(
        queries.store_department_trend(spark, odd_folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.volatile_stores,
        queries.leading_departments,
        queries.top_store_departments,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_folder, query):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain_string(query(spark, odd_folder), "simple"),
    )


def test_input_partitioned_by_store_needs_no_extra_hash_shuffle(odd):
    plan = explain_string(
        stores.store_month_ranking(odd.sales.repartition(8, "store")), "simple"
    )
    assert plan.count("Exchange hashpartitioning") == 1

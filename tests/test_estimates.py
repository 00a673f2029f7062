"""Tests that approximate queries stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_duckdb_sql, to_tuples
from tillscope.reports import queries
from tillscope.sql_text import load_sql


@pytest.fixture(params=["odd_folder", "medium_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _sorted_amounts_by_key(folder: str, keys: str) -> dict[tuple, np.ndarray]:
    statement = f"SELECT {keys}, list(weekly_sales) FROM dept_week_sales WHERE weekly_sales IS NOT NULL GROUP BY ALL"
    return {
        row[:-1]: np.sort(row[-1])
        for row in to_tuples(run_duckdb_sql(statement, folder))
    }


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = _sorted_amounts_by_key(folder, "dept, year(week_date)")
    estimates = queries.approx_sales_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row.dept, row.sales_year]
        assert (row.value_count, row.min_sales, row.max_sales) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in [
            (0.25, row.p25),
            (0.5, row.p50),
            (0.75, row.p75),
            (0.99, row.p99),
        ]:
            ranks = np.flatnonzero(amounts == value) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = load_sql("type_year_holiday_cube").replace(
        "SELECT store, amount", "SELECT store, dept, amount"
    )
    exact_sql = exact_sql.replace(
        "AS total_stores,", "AS total_stores, count(DISTINCT (store, dept)),"
    )
    exact_counts = {
        row[:3]: row[3:6] for row in to_tuples(run_duckdb_sql(exact_sql, folder))
    }
    estimates = queries.approx_distinct_cube(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        record_count, store_count, store_dept_count = exact_counts[row[:3]]
        assert row.total_records == record_count
        assert row.approx_stores == pytest.approx(store_count, rel=0.05, abs=2)
        assert row.approx_store_departments == pytest.approx(
            store_dept_count, rel=0.05, abs=2
        )


def test_sampled_sales_estimate_is_deterministic_and_within_error_bounds(spark, folder):
    amounts_by_month = _sorted_amounts_by_key(
        folder, "year(week_date), month(week_date)"
    )
    estimates = queries.sampled_sales_estimate(spark, folder).collect()
    assert_rows_equal(queries.sampled_sales_estimate(spark, folder), estimates)
    assert len(estimates) == len(amounts_by_month)
    for row in estimates:
        amounts = amounts_by_month[row.sales_year, row.sales_month]
        true_std_error = math.sqrt(0.92 / 0.08 * np.square(amounts).sum())
        assert abs(row.sample_rows - 0.08 * len(amounts)) <= 2 * math.sqrt(len(amounts))
        assert abs(row.estimated_sales - amounts.sum()) <= 6 * true_std_error
        assert true_std_error / 3 < row.standard_error < true_std_error * 3

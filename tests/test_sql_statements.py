"""Tests that every query with reference SQL returns the same columns and rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_duckdb_sql
from tillscope.catalog import discover_queries
from tillscope.session import temporary_settings
from tillscope.sql_text import has_sql, load_sql

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}
# Maps each input scenario to its folder fixture name and whether to treat its tables as large.
INPUTS = {
    "sample": ("small_folder", False),
    "odd": ("odd_folder", False),
    "odd_as_large": ("odd_folder", True),
    "empty": ("empty_folder", False),
}


@pytest.fixture(scope="module", params=INPUTS)
def results(request, spark, large_settings) -> tuple[str, dict[str, Future]]:
    """Return the input folder and a future per selected query. Queries run concurrently, as each leaves cores idle."""
    fixture_name, treat_as_large = INPUTS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str):
        return QUERIES[name](spark, input_dir).toArrow()

    with temporary_settings(
        spark, large_settings if treat_as_large else {}
    ), ThreadPoolExecutor(4) as pool:
        return input_dir, {
            name: pool.submit(run_query, name) for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    assert_tables_equal(
        futures[name].result(), run_duckdb_sql(load_sql(name), input_dir)
    )

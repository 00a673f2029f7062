"""Order-insensitive assertions for comparing Spark results with expected rows or DuckDB results."""

import datetime
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "dept_week_sales",
    "store_week_features",
    "stores",
    "scoring_weeks",
    "sales_feed",
    "csv_uploads",
)


def run_duckdb_sql(
    query: str, data_folder: str, tables: Sequence[str] = TABLE_NAMES
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. Float tolerance is well below a cent on any tested total."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    assert len(left) == len(
        right
    ), f"{len(left)} rows, expected {len(right)}: {left[:5]} and {right[:5]}"
    for actual_row, expected_row in zip(left, right, strict=True):
        if actual_row != expected_row and not _is_close(actual_row, expected_row):
            pytest.fail(f"found    {actual_row}\nexpected {expected_row}")


def assert_matches_sql(result: DataFrame, query: str, data_folder: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    assert_tables_equal(result.toArrow(), run_duckdb_sql(query, data_folder))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    tuples = (
        to_tuples(rows.toArrow())
        if isinstance(rows, DataFrame)
        else [tuple(row) for row in rows]
    )
    return sorted(tuples, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values before floats so that floating-point error can't misalign rows."""
    exact = [
        (index, str(value))
        for index, value in enumerate(row)
        if isinstance(value, int | str | datetime.date)
    ]
    flat = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    inexact = [
        (index, round(value, 5))
        for index, value in enumerate(flat)
        if isinstance(value, float)
    ]
    return exact, inexact


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return abs(found - wanted) <= 1e-8 + min(1e-9 * abs(wanted), 1e-4)
    return found == wanted

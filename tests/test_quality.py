import random
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, run_duckdb_sql, to_tuples
from tests.odd_tables import friday
from tillscope.operators.frequent import find_heavy_hitters
from tillscope.operators.profile import Profile, profile
from tillscope.quality.completeness import count_nulls, verify_stored_table
from tillscope.quality.keys import find_missing_weeks, find_duplicate_keys
from tillscope.quality.queries import dataset_requirement_check
from tillscope.sources import schemas
from tillscope.sql_text import load_sql


def test_profile_counts_only_nulls_as_missing_and_handles_special_column_names(table):
    df = table("`a.b` string, `rows` int", [("", 0), ("NA", None), (None, None)])
    assert profile(df) == Profile(3, {"a.b": 1, "rows": 2})


def test_empty_table_has_zero_null_count_and_no_percentage(spark, table):
    assert count_nulls(spark, {"empty": table("a int", [])}).collect() == [
        ("empty", "a", 0, 0, None)
    ]


def test_size_thresholds_are_exclusive_and_failures_log_without_raising(
    spark, table, tmp_path, reported
):
    table("a int, b int", [(1, None)] * 3).write.parquet(str(tmp_path / "t"))
    assert verify_stored_table(
        spark, str(tmp_path / "t"), min_rows=3, min_columns=1
    ).collect() == [
        ("row_count", 3, 3, False),
        ("column_count", 2, 1, True),
        ("nulls_a", 0, None, None),
        ("nulls_b", 3, None, None),
    ]
    assert "row_count is 3, not above 3" in reported.text
    assert "struct<a:int,b:int>" in reported.text


def test_dataset_summary(spark, medium_folder):
    per_column_sql = f"FROM ({load_sql('null_profile')}) UNION ALL BY NAME FROM ({load_sql('enriched_nulls')})"
    expected_sql = f"""
        SELECT table_name, max(row_count), count(*), sum(null_count)::BIGINT, count(*) FILTER (null_count > 0),
            CASE WHEN table_name = 'enriched' THEN max(row_count) > 100000 END
        FROM ({per_column_sql}) GROUP BY table_name
    """
    summary_df = dataset_requirement_check(spark, medium_folder)
    assert_rows_equal(
        summary_df.drop("table_role"),
        to_tuples(run_duckdb_sql(expected_sql, medium_folder)),
    )


def test_distinguishes_exact_duplicates_from_conflicts(table):
    df = table(
        "key int, value int", [(1, None), (1, None), (2, None), (2, 0), (2, 0), (3, 5)]
    )
    assert_rows_equal(find_duplicate_keys(df, ["key"]), [(1, 2, 1), (2, 3, 2)])


def test_detects_gaps_only_between_weeks_with_non_null_sales(table):
    dated_amounts = [
        (friday(0), 0.0),
        (friday(1), None),
        (friday(3) + timedelta(2), -1.0),
        (friday(4), 1.0),
        (friday(9), None),
    ]
    sales_df = table(
        schemas.SALES, [(1, 1, day, amount, False) for day, amount in dated_amounts * 2]
    )
    assert find_missing_weeks(sales_df).collect() == [(1, 1, friday(1), friday(2), 2)]


def test_detects_gaps_of_any_length_across_years(table):
    rng = random.Random(5)
    start_date = date(1965, 1, 1)
    steps = [1] * 200 + rng.choices(
        [1, 2, 3, 61, 62, 63, 200], [60, 20, 9, 3, 3, 3, 2], k=400
    )
    dates = [start_date + timedelta(weeks=week) for week in accumulate(steps)]
    week = timedelta(weeks=1)
    expected = [
        (1, 1, a + week, b - week, (b - a) // week - 1)
        for a, b in pairwise(dates)
        if b - a > week
    ]
    assert_rows_equal(
        find_missing_weeks(
            table(schemas.SALES, [(1, 1, day, 1.0, False) for day in dates])
        ),
        expected,
    )


def test_finds_heavy_hitter_at_exact_frequency_threshold(spark):
    row_id = col("id")
    key = (
        when(row_id % 100 == 0, -1)
        .when((row_id % 100 == 1) & (row_id > 1), -2)
        .otherwise(row_id)
    )
    df = spark.range(0, 50_000, 1, 7).select(key.alias("a"), row_id.alias("b"))
    assert find_heavy_hitters(df, ["a", "b"]).collect() == [("a", -1, 500, 50_000)]

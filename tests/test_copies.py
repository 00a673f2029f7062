"""Tests for splitting, sampling and partitioning a skewed table in which a third of the rows are identical."""

import math

import pytest
from pyspark.sql.functions import col, greatest, lit, sign, spark_partition_id, when

from tests.compare import assert_rows_equal
from tests.odd_tables import friday
from tillscope.forecasting.splits import with_random_split
from tillscope.learning.layout import repartition_deterministically
from tillscope.operators import copies
from tillscope.operators.copies import COPY_INDEX, number_duplicates
from tillscope.sources.schemas import SALES_FACT_COLUMNS

ROWS = 90_000


@pytest.fixture
def sales(spark):
    skewed_id = when(col("id") % 3 != 0, col("id")).otherwise(0)
    return spark.range(0, ROWS, 1, 5).select(
        (skewed_id % 50).alias("store"),
        lit(None).cast("long").alias("dept"),
        lit(friday(0)).alias("week_date"),
        skewed_id.cast("double").alias("weekly_sales"),
    )


@pytest.mark.parametrize("as_large", [False, True])
def test_numbering_skewed_duplicates_preserves_rows(request, sales, as_large):
    if as_large:
        request.getfixturevalue("large_input")
    pdf = number_duplicates(sales).toPandas()
    is_duplicate = pdf.weekly_sales == 0
    assert sorted(pdf[COPY_INDEX][is_duplicate]) == list(range(ROWS // 3))
    assert sorted(pdf.weekly_sales[~is_duplicate]) == [
        row_id for row_id in range(ROWS) if row_id % 3
    ]
    assert (pdf[COPY_INDEX][~is_duplicate] == 0).all()


def test_duplicates_in_small_groups_get_distinct_indices(table):
    rows = [(1, "thrice")] * 3 + [(1, None)] * 2 + [(2, None)]
    expected = [
        (*row, index) for row, index in zip(rows, [0, 1, 2, 0, 1, 0], strict=True)
    ]
    assert_rows_equal(number_duplicates(table("key int, note string", rows)), expected)


def test_split_ratio_holds_for_small_duplicate_group_in_large_table(spark):
    skewed_id = greatest(col("id") - 999, lit(0))
    sales = (
        spark.range(1_100_000)
        .select(sign(skewed_id), lit(1), lit(friday(0)), skewed_id)
        .toDF(*SALES_FACT_COLUMNS)
    )
    test_df = with_random_split(sales).where("store = 0 AND data_split = 'test'")
    assert test_df.count() / 1000 == pytest.approx(0.2, abs=2.5 / math.sqrt(1000))


def test_split_preserves_ratio_and_is_independent_of_partitioning(sales):
    split, repartitioned_split = (
        with_random_split(df) for df in (sales, sales.repartition(3))
    )
    assert split.exceptAll(repartitioned_split).isEmpty()
    assert split.where("data_split = 'test'").count() / ROWS == pytest.approx(
        0.2, abs=2.5 / math.sqrt(ROWS)
    )


def test_training_partitions_are_balanced(sales):
    repartitioned = repartition_deterministically(
        number_duplicates(sales), [*SALES_FACT_COLUMNS, COPY_INDEX]
    )
    sizes = [
        row["count"]
        for row in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert sizes == pytest.approx([ROWS / 8] * 8, rel=0.05)


def test_only_duplicates_are_materialized_for_large_stored_table(
    spark, large_input, monkeypatch, tmp_path
):
    spark.range(5000).union(spark.range(10)).write.parquet(str(tmp_path / "rows"))
    store_step, written_counts = copies.store_step, []
    monkeypatch.setattr(
        copies,
        "store_step",
        lambda df: written_counts.append(df.count()) or store_step(df),
    )
    numbered = number_duplicates(
        spark.read.parquet(str(tmp_path / "rows")).where("id > 0")
    )
    assert_rows_equal(
        numbered,
        [(key, 0) for key in range(1, 5000)] + [(key, 1) for key in range(1, 10)],
    )
    assert max(written_counts) < 20


def test_rows_sharing_only_a_key_are_not_duplicates(table, large_input):
    rows = [(1, "a"), (1, "a"), (1, None), (None, "a"), (None, "a"), (2, "a")]
    expected = [
        (*row, index) for row, index in zip(rows, [0, 1, 0, 0, 1, 0], strict=True)
    ]
    assert_rows_equal(
        number_duplicates(table("key int, note string", rows), ["key"]), expected
    )

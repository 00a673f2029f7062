"""Tests that a large enriched table is clustered by store, so downstream partial aggregation reduces shuffle size."""

from itertools import product

import pytest
from pyspark.sql.functions import count_distinct

from tests.compare import assert_rows_equal
from tests.odd_tables import friday, write_tables
from tillscope.enrichment.enrich import (
    build_enriched_table,
    enriched_sales,
    write_scratch_enriched_table,
)
from tillscope.plans import sizing
from tillscope.sources.tables import Tables


@pytest.mark.parametrize("in_scratch", [False, True])
def test_only_skewed_store_spans_multiple_files(
    spark, large_input, monkeypatch, tmp_path, in_scratch
):
    store_weeks = list(product(range(60), range(20)))
    input_dir = write_tables(
        tmp_path,
        dept_week_sales=[
            (s, dept, friday(w), 1.0, False)
            for s, w in store_weeks
            for dept in range(3 if s else 150)
        ],
        store_week_features=[
            (s, friday(w), *[float(s + w)] * 9, False) for s, w in store_weeks if w % 7
        ]
        * 2,
        stores=[(store, "A", store) for store in range(50)],
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    if in_scratch:
        enriched_df = spark.read.parquet(write_scratch_enriched_table(spark, input_dir))
    else:
        enriched_df = build_enriched_table(spark, input_dir, f"{input_dir}/enriched")
    file_counts = dict(
        enriched_df.groupBy("store")
        .agg(count_distinct("_metadata.file_path"))
        .collect()
    )
    assert file_counts.pop(0) > 1
    assert set(file_counts.values()) == {1}
    assert enriched_df.filter("store > 0").select(
        "_metadata.file_path"
    ).distinct().count() > sizing.get_shuffle_partitions(spark)
    assert_rows_equal(enriched_df, enriched_sales(Tables(spark, input_dir)))

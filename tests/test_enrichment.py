import bisect
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import NUM_WEEKS, feature_rows, friday, utc_timestamp, sales_rows
from tillscope.enrichment.enrich import build_enriched_table, enrich, enriched_sales
from tillscope.enrichment.feed import (
    get_latest_reports,
    merge_feed,
    open_monthly_table,
    refresh_enriched,
    write_sales_history,
)
from tillscope.enrichment.gaps import forward_fill_indicators, impute_medians
from tillscope.enrichment.versions import (
    merge_versions,
    sales_as_of,
    init_version_history,
)
from tillscope.plans.execution import explain_string
from tillscope.sources import schemas
from tillscope.sources.enriched import read_enriched, register_enriched
from tillscope.sources.files import Folder
from tillscope.sources.scratch import materialize
from tillscope.sql_text import load_sql


def week(
    store: int, week_index: int, is_holiday: bool = False, **measures: float
) -> tuple:
    return (
        store,
        friday(week_index),
        *(measures.get(name) for name in schemas.MEASURES),
        is_holiday,
    )


def test_enrich_preserves_sales_rows_and_joins_on_holiday_flag(table):
    sales = table(
        schemas.SALES,
        [
            (1, dept, friday(0), 1.0, is_holiday)
            for dept, is_holiday in [(1, False), (2, True), (3, None)]
        ],
    )
    features = table(
        schemas.FEATURES, [week(1, 0, cpi=200.0, markdown1=5.0, markdown5=-1.0)] * 2
    )
    stores = table(schemas.STORES, [(2, "A", 10)])
    columns = ("dept", "cpi", "fuel_price", "markdown_total", "store_type")
    filled = enrich(sales, features, stores)
    with_nulls = enrich(sales, features, stores, keep_unknown=True)
    assert filled.columns == list(schemas.ENRICHED_COLUMNS)
    unmatched = (0.0, 0.0, 0.0, None)
    assert_rows_equal(
        filled.select(*columns),
        [(1, 200.0, 0.0, 4.0, None), (2, *unmatched), (3, *unmatched)],
    )
    assert_rows_equal(
        with_nulls.select(*columns[:4]),
        [(1, 200.0, None, 4.0), (2, None, None, 0.0), (3, None, None, 0.0)],
    )


def test_build_is_idempotent_and_supports_partition_pruning(
    spark, odd, tmp_path, reported
):
    for _ in range(2):
        enriched_df = build_enriched_table(
            spark, odd.folder, str(tmp_path), ["sales_year"]
        )
    assert_rows_equal(enriched_df, enriched_sales(odd))
    partitions = sorted(path.name for path in tmp_path.glob("sales_year=*"))
    assert partitions == [f"sales_year={year}" for year in (2020, 2021, 2022)]
    assert "PartitionFilters: [isnotnull(sales_year" in explain_string(
        enriched_df.filter("sales_year = 2021")
    )
    rows = sales_rows()
    assert f"dept_week_sales: {len(rows)} rows, 5 columns" in reported.text
    assert (
        f"'weekly_sales': {sum(row[3] is None for row in rows)}, 'temperature': 0"
        in reported.text
    )


def test_impute_medians_replaces_only_nulls_with_column_median(odd):
    rows_by_key = {row[:2]: row for row in feature_rows()}
    imputed = impute_medians(odd.features).collect()
    assert sorted(row[:2] for row in imputed) == sorted(rows_by_key)
    assert all(row.imputed_count == rows_by_key[row[:2]].count(None) for row in imputed)
    for index in range(2, 11):
        non_null = sorted(
            row[index] for row in rows_by_key.values() if row[index] is not None
        )
        assert all(rows_by_key[row[:2]][index] in (None, row[index]) for row in imputed)
        (median,) = {
            row[index] for row in imputed if rows_by_key[row[:2]][index] is None
        }
        assert (
            bisect.bisect_left(non_null, median)
            <= len(non_null) / 2
            <= bisect.bisect_right(non_null, median)
        )


def test_all_null_column_is_not_imputed(table):
    imputed = impute_medians(table(schemas.FEATURES, [week(1, 0, cpi=1.0), week(1, 1)]))
    assert_rows_equal(
        imputed.select("cpi", "temperature", "imputed_count"),
        [(1.0, None, 0), (1.0, None, 1)],
    )


def test_forward_fill_uses_only_earlier_values_from_same_store(table):
    rows = [
        week(1, 0),
        week(1, 1, cpi=0.0),
        week(1, 50),
        week(1, 51, cpi=7.0),
        week(2, 52),
    ]
    features = table(schemas.FEATURES, rows)
    filled = (
        forward_fill_indicators(features)
        .orderBy("week_date")
        .select("cpi", "carried_count")
    )
    assert filled.collect() == [(None, 0), (0.0, 0), (0.0, 1), (7.0, 0), (None, 0)]


def test_latest_report_is_selected_by_timestamp_then_highest_id(table):
    reports = [(9, 1.0, 0), (2, 2.0, 5), (3, None, 5), (3, None, 5)]
    feed = table(
        schemas.FEED,
        [
            (n, 1, 1, friday(0), amount, False, utc_timestamp(friday(1), s))
            for n, amount, s in reports
        ],
    )
    assert get_latest_reports(feed).select("report_id", "weekly_sales").collect() == [
        (3, None)
    ]


def test_merge_feed_is_atomic_incremental_and_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    history = open_monthly_table(spark, str(tmp_path))
    write_sales_history(history, odd.sales)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_json", lambda *_: 1 / 0)
        merge_feed(history, odd.feed)
    assert_rows_equal(history.read().select(*schemas.SALES.names), odd.sales)

    for batch in (
        odd.feed.filter("report_id % 2 = 1"),
        odd.feed,
        odd.feed.filter("report_id % 2 = 0"),
    ):
        merge_feed(history, batch)
    merged = history.read().select(*schemas.SALES.names, "report_id", "change_kind")
    assert_matches_sql(merged, load_sql("sales_feed_upsert"), odd.folder)


def test_refresh_matches_full_enrichment_and_skips_unaffected_partitions(
    spark, odd, tmp_path
):
    table = open_monthly_table(spark, str(tmp_path))
    table.replace(enriched_sales(odd))
    old_partitions = table.partitions_of(
        table.read().filter(col("week_date") < friday(0).replace(month=12, day=1))
    )
    old_files = table.read(old_partitions).inputFiles()
    for _ in range(2):
        rewritten = refresh_enriched(table, odd.feed, odd.features, odd.stores)

    assert f"sales_year=2022/sales_month={friday(NUM_WEEKS + 2).month}" in rewritten
    assert old_files and table.read(old_partitions).inputFiles() == old_files
    reports = get_latest_reports(odd.feed).select(*schemas.SALES.names)
    merged = odd.sales.join(reports, list(schemas.SALES_KEY), "left_anti").unionByName(
        reports
    )
    assert_rows_equal(table.read(), enrich(merged, odd.features, odd.stores))


def test_refresh_ignores_stale_report(spark, table, odd, tmp_path):
    target = open_monthly_table(spark, str(tmp_path))
    target.replace(
        enrich(
            table(schemas.SALES, [(1, 1, friday(0), 5.0, False)]),
            odd.features,
            odd.stores,
        )
    )
    for report_id, amount, seconds in [(1, 200.0, 9), (2, 100.0, 3)]:
        feed = table(
            schemas.FEED,
            [
                (
                    report_id,
                    1,
                    1,
                    friday(0),
                    amount,
                    False,
                    utc_timestamp(friday(1), seconds),
                )
            ],
        )
        refresh_enriched(target, feed, odd.features, odd.stores)
    assert target.read().select("weekly_sales").collect() == [(200.0,)]


def test_skewed_duplicates_are_split_across_files_when_partitions_span_two_folders(
    spark, table, large_input, tmp_path
):
    def make_feed(*weeks: int):
        return table(
            schemas.FEED,
            [
                (n, 2, 2, friday(n), 1.0, False, utc_timestamp(friday(20), 0))
                for n in weeks
            ],
        )

    history = open_monthly_table(spark, str(tmp_path))
    duplicates = spark.range(300_000, numPartitions=1).select(
        *map(lit, (1, 1, friday(0), 5.0, False))
    )
    write_sales_history(
        history, duplicates.toDF(*schemas.SALES.names).to(schemas.SALES)
    )
    merge_feed(history, make_feed(10))
    merge_feed(history, make_feed(0, 10))
    rows_per_file = [
        row["count"]
        for row in history.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 300_002
    assert max(rows_per_file) < 75_000


def test_features_are_shuffled_once_for_a_join_without_hot_keys(
    spark, odd, large_input
):
    sales = spark.range(100_000).select(
        "id", "id", lit(friday(0)), lit(1.0), col("id") < 9
    )
    sales = materialize(sales.toDF(*schemas.SALES.names))
    plan = explain_string(enrich(sales, odd.features, odd.stores), "simple")
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\), ENSURE", plan)
    assert [keys.count(",") for keys in exchanges if "week_date" in keys] == [2, 2]


def test_late_arriving_report_is_inserted_in_version_order(spark, table, tmp_path):
    def make_feed(report_id: int, amount: float | None, seconds: int):
        return table(
            schemas.FEED,
            [
                (
                    report_id,
                    1,
                    1,
                    friday(0),
                    amount,
                    False,
                    utc_timestamp(friday(1), seconds),
                )
            ]
            * 2,
        )

    versions = open_monthly_table(spark, str(tmp_path))
    init_version_history(
        versions, table(schemas.SALES, [(1, 1, friday(0), 5.0, False)] * 2)
    )
    for reports in (
        make_feed(1, 30.0, 30),
        make_feed(3, None, 10),
        make_feed(2, 20.0, 10),
        make_feed(1, 30.0, 30),
    ):
        merge_versions(versions, reports)
    expected = [(None, 0, False)] * 2 + [(2, 1, False), (3, 2, False), (1, 3, True)]
    assert_rows_equal(
        versions.read().select("report_id", "version_number", "is_current"), expected
    )
    for second, amounts in [(9, [5.0, 5.0]), (10, [None]), (29, [None]), (30, [30.0])]:
        snapshot = sales_as_of(spark, str(tmp_path), utc_timestamp(friday(1), second))
        assert [row.weekly_sales for row in snapshot.collect()] == amounts


def test_read_enriched_normalizes_csv_header_column_names(spark, odd, tmp_path):
    enriched_df = build_enriched_table(spark, odd.folder, f"{tmp_path}/own")
    register_enriched(spark, f"{tmp_path}/own", "sales", header_names=True)
    spark.table("sales").withColumnRenamed(
        "weekly_sales", "Weekly_Sales"
    ).write.parquet(f"{tmp_path}/headers")
    assert spark.sql("SELECT max(Year), count(Date) FROM sales").collect() == [
        (2022, len(sales_rows()))
    ]
    reloaded_df = read_enriched(spark, f"{tmp_path}/headers")
    assert reloaded_df.columns == enriched_df.columns
    assert_rows_equal(reloaded_df, enriched_df)

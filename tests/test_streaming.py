"""Streaming tests. Recovery tests fail a job after a batch is written but before it is committed to the checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import feed_rows, friday, utc_timestamp, upload_rows, write_rows
from tillscope.sources import schemas
from tillscope.sources.tables import FEED, Tables
from tillscope.sources.versioned import VersionedTable, read_stored_table
from tillscope.sql_text import load_sql
from tillscope.streaming import monitoring, reports, totals, uploads
from tillscope.streaming.batches import (
    run_available_now,
    for_each_batch,
    read_batch_table,
    read_parquet_stream,
    replay_table,
)


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Run a job over two batches, fail after the second is processed, restart, and return the output folder."""

    def failing_for_each_batch(stream, handle, output_folder):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("planned stop")

        return for_each_batch(stream, handle_then_fail, output_folder)

    def run(module, job, schema=schemas.FEED, rows=None) -> str:
        rows = rows or feed_rows()
        output_folder = str(tmp_path / "output")
        for part in range(2):
            write_rows(tmp_path / "inbox" / f"{part}.parquet", schema, rows[part::2])
        stream = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schema, files_per_batch=1
        )
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="planned stop"
        ):
            patched.setattr(module, "for_each_batch", failing_for_each_batch)
            run_available_now(job(stream, output_folder))
        run_available_now(job(stream, output_folder))
        return output_folder

    return run


def test_replay_preserves_rows_across_batches(odd, tmp_path):
    batches = []
    stream = replay_table(odd, FEED, str(tmp_path / "inbox"))
    run_available_now(
        for_each_batch(
            stream,
            lambda batch_df, _: batches.append(batch_df.collect()),
            str(tmp_path),
        )
    )
    assert len(batches) == 3
    assert_rows_equal([row for batch in batches for row in batch], odd.feed.collect())


def test_replay_does_not_copy_multi_file_table(spark, tmp_path):
    for part in range(7):
        write_rows(
            tmp_path / "sales_feed.parquet" / f"{part}.parquet",
            schemas.FEED,
            feed_rows()[part::7],
        )
    batch_sizes = []
    stream = replay_table(Tables(spark, str(tmp_path)), FEED, str(tmp_path / "inbox"))
    run_available_now(
        for_each_batch(
            stream,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            str(tmp_path),
        )
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (4, len(feed_rows()))
    assert not (tmp_path / "inbox").exists()


def test_uploads_are_ingested_exactly_once(spark, odd_folder, run_with_a_stop):
    output = run_with_a_stop(
        uploads, uploads.ingest_uploads, schemas.UPLOADS, upload_rows()
    )
    for table, sql_name in [
        ("ledger", "stream_csv_ingest"),
        ("quarantine", "csv_rejected_lines"),
    ]:
        assert_matches_sql(
            read_batch_table(spark, f"{output}/{table}"), load_sql(sql_name), odd_folder
        )
    ledger_counts = dict(
        read_batch_table(spark, f"{output}/ledger")
        .select("upload_id", "good_lines")
        .collect()
    )
    for table, sql_name in [
        ("dept_week_sales", "ingest_sales_csv"),
        ("store_week_features", "ingest_features_csv"),
    ]:
        ingested_df = read_batch_table(spark, f"{output}/{table}")
        assert_matches_sql(
            ingested_df.drop("upload_id"), load_sql(sql_name), odd_folder
        )
        assert (
            dict(ingested_df.groupBy("upload_id").count().collect()).items()
            <= ledger_counts.items()
        )


def test_alerts_are_raised_exactly_once(spark, odd, run_with_a_stop):
    output = run_with_a_stop(
        reports, lambda feed, folder: reports.raise_alerts(feed, odd.sales, folder)
    )
    assert_matches_sql(
        read_batch_table(spark, f"{output}/alerts"),
        load_sql("stream_sales_alerts"),
        odd.folder,
    )


def test_store_totals_apply_corrections_exactly_once(
    spark, odd_folder, run_with_a_stop
):
    totals_df = read_stored_table(
        spark, f"{run_with_a_stop(totals, totals.track_store_weeks)}/totals"
    )
    actual_df = totals_df.select(
        "store",
        "week_date",
        "total_departments",
        "store_week_sales",
        "last_reported_at",
    )
    assert_matches_sql(actual_df, load_sql("stream_store_week_totals"), odd_folder)


def test_feed_quality_counts_each_batch_exactly_once(spark, odd, run_with_a_stop):
    output = run_with_a_stop(
        monitoring,
        lambda feed, folder: monitoring.monitor_feed_quality(feed, odd.stores, folder),
    )
    assert_matches_sql(
        read_stored_table(spark, f"{output}/days"),
        load_sql("stream_feed_quality"),
        odd.folder,
    )


def test_top_departments_recover_after_restart(spark, odd, run_with_a_stop):
    output = run_with_a_stop(
        totals,
        lambda feed, folder: totals.track_top_departments(feed, odd.stores, folder),
    )
    top_departments_df = read_stored_table(spark, f"{output}/leaders")
    assert_matches_sql(
        top_departments_df, load_sql("stream_top_departments"), odd.folder
    )


def test_top_departments_reflect_corrections_after_each_batch(spark, odd, tmp_path):
    def run_batch(*events: tuple) -> list[tuple]:
        rows = [
            (
                event_id,
                2,
                dept,
                friday(0),
                amount,
                False,
                utc_timestamp(friday(1), time_offset),
            )
            for event_id, dept, amount, time_offset in events
        ]
        write_rows(tmp_path / "inbox" / f"{events[0][0]}.parquet", schemas.FEED, rows)
        feed = read_parquet_stream(spark, str(tmp_path / "inbox"), schemas.FEED)
        run_available_now(
            totals.track_top_departments(feed, odd.stores, str(tmp_path), top=1)
        )
        return (
            read_stored_table(spark, f"{tmp_path}/leaders")
            .select("dept", "dept_sales")
            .collect()
        )

    assert run_batch((1, 1, 10.0, 5), (2, 2, 7.0, 5)) == [(1, 10.0)]
    assert run_batch((3, 1, 3.0, 6), (4, 2, 99.0, 4)) == [(2, 7.0)]
    assert run_batch((5, 1, None, 7), (6, 2, None, 7)) == []


def test_rows_read_per_batch_do_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    for batch in range(10):
        sent_at = utc_timestamp(friday(9), batch)
        rows = [
            (
                100 * batch + dept,
                1,
                dept,
                friday(batch % 2),
                float(batch),
                False,
                sent_at,
            )
            for dept in range(50)
        ]
        write_rows(tmp_path / "inbox" / f"{batch}.parquet", schemas.FEED, rows)
    original_read = VersionedTable.read
    row_counts = []

    def spy_read(table, partitions=None):
        row_counts.append(original_read(table, partitions).count())
        return original_read(table, partitions)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    feed = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.FEED, files_per_batch=1
    )
    run_available_now(totals.track_store_weeks(feed, str(tmp_path)))
    assert (len(row_counts), max(row_counts)) == (18, 50)
    assert_rows_equal(
        read_stored_table(spark, f"{tmp_path}/totals").select("store_week_sales"),
        [(400.0,), (450.0,)],
    )

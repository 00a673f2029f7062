"""Tests for duplicate detection on hashes packed by bucket."""

import pyarrow as pa

from tests.compare import assert_rows_equal
from tillscope.operators import repeats
from tillscope.session import temporary_settings


def test_finds_duplicates_across_chunks_and_partitions_but_not_across_buckets(
    spark, table, monkeypatch
):
    duplicate_hashes = [0, 2**32 - 1, 2**33 + 2**31]
    unique_hashes = [5, 2**32 + 5, 2**32]
    hashes_df = table(
        "value bigint",
        zip([*duplicate_hashes, *unique_hashes, *[7] * 9, *duplicate_hashes]),
    ).coalesce(2)
    monkeypatch.setattr(repeats, "_CHUNK_ROWS", 4)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert_rows_equal(
            repeats.find_duplicate_hashes(hashes_df), list(zip([*duplicate_hashes, 7]))
        )
        assert repeats.find_duplicate_hashes(hashes_df.distinct()).isEmpty()
        assert repeats.find_duplicate_hashes(hashes_df.limit(0)).isEmpty()


def test_packs_each_hash_into_four_bytes_and_keeps_at_most_two_copies():
    (packed_batch,) = repeats._split_by_bucket(
        [pa.record_batch({"hash": [*range(100), *[2**32] * 10_000]})]
    )
    assert [(row["bucket"], len(row["lows"])) for row in packed_batch.to_pylist()] == [
        (0, 400),
        (1, 8),
    ]

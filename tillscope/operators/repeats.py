"""Find duplicate hashes in large datasets, using bounded memory and shuffling four bytes per hash.

Grouping by hash would keep one entry per row in every task and spill once memory runs out. Instead, each task
sorts one chunk of hashes at a time and emits a single packed binary value per bucket.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ROWS = 2_000_000
_LOW_BITS = 32


def bucketed_hash(columns: Sequence[str], num_buckets: int) -> Column:
    """Hash ``columns`` to a value with a bucket ID in the high bits, followed by 32 more hash bits."""
    return pmod(xxhash64(*columns), lit(num_buckets << _LOW_BITS))


def find_duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
    """Return each ``hash`` that occurs more than once in a single-column DataFrame of :func:`bucketed_hash` values."""
    packed_df = hashes_df.toDF("hash").mapInArrow(
        _split_by_bucket, "bucket bigint, lows binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, "hash bigint"
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    arrays, row_count = [], 0
    for batch in filter(len, batches):
        arrays.append(batch["hash"].to_numpy())
        if (row_count := row_count + len(batch)) >= _CHUNK_ROWS:
            yield np.concatenate(arrays)
            arrays, row_count = [], 0
    if arrays:
        yield np.concatenate(arrays)


def _split_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in map(np.sort, _iter_chunks(batches)):
        # Two occurrences are enough to detect a duplicate, so drop the rest to avoid skewing the bucket.
        chunk = np.concatenate([chunk[:2], chunk[2:][chunk[2:] != chunk[:-2]]])
        bucket_starts = np.flatnonzero(np.diff(chunk >> _LOW_BITS, prepend=-1))
        packed_low_bits = [
            segment.tobytes()
            for segment in np.split(chunk.astype(np.uint32), bucket_starts[1:])
        ]
        yield pa.record_batch(
            [chunk[bucket_starts] >> _LOW_BITS, packed_low_bits],
            names=["bucket", "lows"],
        )


def _find_bucket_duplicates(shares: pa.Table) -> pa.Table:
    low_bits = np.sort(np.frombuffer(b"".join(shares["lows"].to_pylist()), np.uint32))
    duplicates = np.unique(low_bits[1:][low_bits[1:] == low_bits[:-1]]).astype(np.int64)
    return pa.table({"hash": duplicates | shares["bucket"][0].as_py() << _LOW_BITS})

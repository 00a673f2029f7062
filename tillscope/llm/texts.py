"""Flatten batches of texts into arrays of words, lines or characters for vectorised processing within a Spark task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillscope.llm.corpus import text_or_empty

TextMetricsFn = Callable[..., Sequence]
# Intermediate arrays are about fifty times the size of the input text, and should stay close to the CPU cache size.
CHUNK_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def compute_text_metrics(
    metrics_factory: Callable[[], TextMetricsFn], schema_ddl: str, *extra_cols: Column
) -> Column:
    """Compute a struct with schema ``schema_ddl`` from the ``text`` column, treating null as an empty string.

    Each task calls ``metrics_factory`` once. The returned function maps a chunk of complete texts to one array per
    field. It receives the chunk's values of any ``extra_cols`` as additional arguments.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def measure_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        metrics_fn = metrics_factory()
        for batch in batches:
            for chunk in chunk_slices(batch[0]):
                columns = zip(
                    metrics_fn(*(values[chunk] for values in batch)),
                    arrow_fields,
                    strict=True,
                )
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        release_memory()

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from measure_rows((batch,) for batch in batches)

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser doesn't repeat it in every filter and projection that uses a field.
    return arrow_udf(
        measure_rows if extra_cols else measure_texts, schema
    ).asNondeterministic()(text_or_empty(), *extra_cols)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few chunks, unless the session already sets a limit.

    The setting is not restored afterwards, because results are evaluated lazily.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that divide a batch into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    return split_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Partition items into contiguous slices. A slice exceeds ``limit`` by at most the size of its first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1)).tolist()
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=False)
    ]


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with sizes ``counts`` (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def count_by_group(
    group_ids: np.ndarray, bin_ids: np.ndarray, n_groups: int, n_bins: int
) -> np.ndarray:
    """Return a matrix of item counts with one row per group and one column per bin."""
    return np.bincount(
        group_ids * n_bins + bin_ids, minlength=n_groups * n_bins
    ).reshape(n_groups, n_bins)


class TextSegments:
    """The dictionary-encoded words or lines of a chunk of texts, in order.

    ``ids`` index into ``distinct``, ``owners`` holds each segment's text index, and ``counts`` the segments per text.
    """

    def __init__(self, segments: pa.ListArray):
        encoded = segments.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
                ids
            ]
            > 0
        )
        self.distinct = encoded.dictionary
        self.ids = ids[non_blank]
        self.owners = pc.list_parent_indices(segments).to_numpy()[non_blank]
        self.counts = np.bincount(self.owners, minlength=len(segments))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment integer or boolean values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def repeats_earlier(self) -> np.ndarray:
        """Return a mask of the segments that duplicate an earlier segment of the same text."""
        return pd.Index(self.owners * len(self.distinct) + self.ids).duplicated()

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first ``window_counts`` ``width``-grams, truncated at the text's end."""
        hashes = pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )
        padded = np.zeros(len(self.ids) + width * len(self.counts), np.uint64)
        padded[np.arange(len(self.ids)) + width * self.owners] = hashes[self.ids]
        combined = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            combined += padded[offset : offset + len(combined)]
            combined *= _GOLDEN_RATIO
            combined ^= combined >> np.uint64(32)
        return combined[
            concat_ranges(start_offsets(self.counts + width), window_counts)
        ]


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return TextSegments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return TextSegments(pc.split_pattern(texts, "\n"))


class CharacterMap:
    """A cached mapping from characters to non-negative integers, computed lazily once per distinct character."""

    def __init__(self, map_fn: Callable[[str], int]):
        self._number_of = map_fn
        self._known = np.full(0x110000, -1, np.int32)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mapped values of all characters as a flat array, and the length of each text."""
        code_points = np.frombuffer(
            "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<i4"
        )
        values = self._known.take(code_points)
        if values.min(initial=0) < 0:
            for code_point in np.unique(code_points[values < 0]):
                self._known[code_point] = self._number_of(chr(code_point))
            values = self._known.take(code_points)
        return values, pc.utf8_length(texts).to_numpy()

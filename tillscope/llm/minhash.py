"""Shingle sets, MinHash signatures and local similarity search within a block of sets."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillscope.llm.texts import (
    CHUNK_BYTES,
    compute_text_metrics,
    concat_ranges,
    release_memory,
    start_offsets,
    split_words,
)

_COMMON_FREQUENCY_DIVISOR = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words.

    Pairs whose signatures (of length ``coordinates``) have enough collisions are verified on their full shingle sets.
    The false negative rate is at most ``miss_chance`` at exactly ``percent``, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates can't find pairs of {self.percent} percent reliably"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of signature collisions for a candidate pair, derived from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    def is_reached(self, intersection_size, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def sketch(self) -> Column:
        """Compute the distinct shingle count, shingle set digest and MinHash signature of the ``text`` column."""

        def compute_sketches(texts: pa.Array) -> tuple:
            shingles, sizes = self._sets(texts)
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            digests = [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in shingle_sets
            ]
            return sizes, digests, self._signatures(shingles, sizes)

        return compute_text_metrics(
            lambda: compute_sketches,
            "n_shingles bigint, digest binary, signature array<bigint>",
        )

    def full_set(self) -> Column:
        """Compute the distinct 64-bit shingle hashes and MinHash signature of the ``text`` column."""

        def compute_shingle_sets(texts: pa.Array) -> tuple:
            shingles, sizes = self._sets(texts)
            return _lists(shingles, sizes), self._signatures(shingles, sizes)

        return compute_text_metrics(
            lambda: compute_shingle_sets,
            "shingles array<bigint>, signature array<bigint>",
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingle hashes, and the count per text."""
        words = split_words(pc.ascii_lower(texts))
        window_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        shingles = words.window_hashes(self.shingle_words, window_counts)
        for text_shingles in np.split(shingles, np.cumsum(window_counts)[:-1]):
            text_shingles.sort()
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))

    def _signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute MinHash signatures. Odd multipliers permute the hashes, so each minimum identifies one shingle."""
        multipliers = np.random.PCG64(self.seed).random_raw(
            self.coordinates
        ) | np.uint64(1)
        starts = start_offsets(sizes)[sizes > 0]
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return _lists(min_hashes.ravel(), (sizes > 0) * self.coordinates)


def spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges (a, b) between anchors that form a spanning forest of the similar (probe, indexed) row pairs.

    ``tile`` has the columns anchor, probes (probe side), posted (index side), signature and shingles. Rows with the
    same anchor are already connected. Connected rows are not compared, so there are fewer edges than rows.
    """
    edges = np.array(_find_component_edges(tile, similarity), np.int64).reshape(-1, 2)
    if tile.nbytes > CHUNK_BYTES:
        release_memory()
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _find_component_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    anchors, is_probe, is_indexed = (
        tile[name].to_numpy() for name in ("anchor", "probes", "posted")
    )
    index = _CoordinateIndex(
        pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1), is_indexed
    )
    sets = _ShingleSets(tile["shingles"])
    components = anchors.copy()
    edges = []
    threshold = similarity.min_collisions
    for row in np.flatnonzero(is_probe):
        is_eligible = is_indexed & (components != components[row])
        if is_indexed[row]:
            is_eligible[row:] &= ~is_probe[row:]
        is_eligible &= similarity.is_reached(
            sets.shared_at_most(row), sets.sizes[row], sets.sizes
        )
        if not is_eligible.any():
            continue
        candidates = index.colliding(row, is_eligible, threshold)
        matches = candidates[
            similarity.is_reached(
                sets.shared(row, candidates), sets.sizes[row], sets.sizes[candidates]
            )
        ]
        for other_component in np.unique(components[matches]):
            edges.append((components[row], other_component))
            components[components == other_component] = components[row]
    return edges


class _CoordinateIndex:
    """Inverted index from signature (coordinate, value) pairs to a block's index-side rows."""

    def __init__(self, signatures: np.ndarray, is_indexed: np.ndarray):
        n_rows, n_coordinates = signatures.shape
        self._lists = pd.factorize((signatures ^ np.arange(n_coordinates)).ravel())[
            0
        ].reshape(n_rows, n_coordinates)
        postings = self._lists[is_indexed].ravel()
        self._rows = np.flatnonzero(is_indexed)[
            np.argsort(postings, kind="stable") // n_coordinates
        ]
        self._lengths = np.bincount(postings, minlength=n_rows * n_coordinates)
        self._starts = start_offsets(self._lengths)

    def colliding(
        self, row: int, is_eligible: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the eligible rows that share at least ``threshold`` posting lists with ``row``.

        Uses prefix filtering: a match must appear outside the row's threshold - 1 longest lists. Only the shorter
        lists (the prefix) are merged, and the long lists are checked only for the resulting candidates.
        """
        list_ids = self._lists[row]
        prefix, suffix = np.split(
            np.argsort(self._lengths[list_ids]), [len(list_ids) - threshold + 1]
        )
        prefix_rows = self._rows[
            concat_ranges(
                self._starts[list_ids[prefix]], self._lengths[list_ids[prefix]]
            )
        ]
        collisions = np.bincount(prefix_rows, minlength=len(is_eligible))
        candidates = np.flatnonzero(is_eligible & (collisions > 0))
        return candidates[
            collisions[candidates]
            + (self._lists[candidates][:, suffix] == list_ids[suffix]).sum(axis=1)
            >= threshold
        ]


class _ShingleSets:
    """A block's full shingle sets, dictionary-encoded for constant-time membership tests."""

    def __init__(self, shingles: pa.ChunkedArray):
        encoded = pc.list_flatten(shingles).dictionary_encode().combine_chunks()
        self._members = encoded.indices.to_numpy()
        self._marks = np.full(len(encoded.dictionary), -1, np.int32)
        self.sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        self._starts = start_offsets(self.sizes)
        row_ids = np.arange(len(self.sizes), dtype=np.int32).repeat(self.sizes)
        doc_freqs = np.bincount(self._members)
        is_common = doc_freqs > max(len(self.sizes) // _COMMON_FREQUENCY_DIVISOR, 1)
        self._n_common = np.bincount(
            row_ids[is_common[self._members]], minlength=len(self.sizes)
        )
        self._list_lengths = np.where(is_common | (doc_freqs == 1), 0, doc_freqs)
        self._list_starts = start_offsets(self._list_lengths)
        indexed_positions = np.flatnonzero(self._list_lengths[self._members])
        self._listed_rows = row_ids[
            indexed_positions[np.argsort(self._members[indexed_positions])]
        ]

    def shared_at_most(self, row: int) -> np.ndarray:
        """Return a cheap upper bound on the intersection size of ``row`` with every other row.

        Rare shingles are counted exactly and common ones are assumed to overlap. Variants of a text have mostly the
        same common shingles, so the bound prunes nearly all dissimilar rows.
        """
        shingle_ids = self._own(row)
        overlapping_rows = self._listed_rows[
            concat_ranges(
                self._list_starts[shingle_ids], self._list_lengths[shingle_ids]
            )
        ]
        return np.bincount(overlapping_rows, minlength=len(self.sizes)) + np.minimum(
            self._n_common, self._n_common[row]
        )

    def shared(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of ``row`` with each of ``candidates``."""
        self._marks[self._own(row)] = row
        is_shared = (
            self._marks[
                self._members[
                    concat_ranges(self._starts[candidates], self.sizes[candidates])
                ]
            ]
            == row
        )
        return np.add.reduceat(
            is_shared, start_offsets(self.sizes[candidates]), dtype=np.int64
        )

    def _own(self, row: int) -> np.ndarray:
        return self._members[self._starts[row] : self._starts[row] + self.sizes[row]]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)), values.view(np.int64)
    )

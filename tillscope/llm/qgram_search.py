"""Approximate matching of sliding windows from known passages against texts (Rasmussen, Stoye and Myers 2006).

By the q-gram lemma, a window of w characters that matches with at most k edits shares at least w + 1 - q(k + 1)
q-grams with the match, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted in diagonal bands that
overlap by k, and only bands that reach this threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillscope.llm.texts import (
    CharacterMap,
    concat_ranges,
    split_by_size,
    start_offsets,
)

_BAND_STEP = 16
# Number of adjacent windows pruned as a group. Does not affect results.
_GROUP_SIZE = 8
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 13
_SLOTS_PER_LETTER = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for an approximate match. Comparison is case-insensitive and uses only alphanumeric characters.

    Passages are split into sliding windows of ``window`` characters (about a dozen words) with a stride of 1.
    A shorter passage is a single window. Passages shorter than ``min_letters`` are skipped because they could match
    by chance. The maximum edit distance is ``edit_percent`` of the window length, rounded down.
    """

    window: int = 64
    min_letters: int = 32
    edit_percent: int = 8
    q: int = 9

    def __post_init__(self):
        lengths = np.arange(self.min_letters, self.window + 1)
        if (
            not len(lengths)
            or self.shared_grams(lengths).min() < 1
            or self.edits(self.window) > _BAND_STEP
        ):
            raise ValueError(
                "An occurrence must keep a q-gram and fit a band: lower q or edit_percent"
            )

    def edits(self, length):
        """Return the maximum edit distance for a window of this length."""
        return length * self.edit_percent // 100

    def shared_grams(self, length):
        """Return the minimum number of q-grams that a window of this length shares with any match."""
        return length + 1 - self.q * (self.edits(length) + 1)


class NormalizedTexts:
    """The alphanumeric characters of a batch of texts, concatenated as lower-case code points."""

    def __init__(self, texts: pa.Array, char_map: CharacterMap):
        mapped_codes, lengths = char_map.apply(texts)
        self._origins = np.flatnonzero(mapped_codes)
        self._text_starts = start_offsets(lengths)
        self.codes = mapped_codes[self._origins]
        self.bounds = np.append(
            np.searchsorted(self._origins, self._text_starts), len(self.codes)
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def offset(self, positions: np.ndarray) -> np.ndarray:
        """Map each normalized position to its character offset in the original text."""
        return self._origins[positions] - self._text_starts[self.owner(positions)]

    def gram_slots(self, q: int, bits: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions and q-grams spanning two texts only add extra candidates."""
        codes = self.codes.view(np.uint32)
        hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
        for offset in range(q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - bits)


class PassageIndex:
    """Inverted q-gram index over passages and their sliding windows."""

    def __init__(self, passages: pa.Array, rule: MatchRule):
        self._rule = rule
        self._folding = CharacterMap(
            lambda character: ord(character.casefold()[0]) if character.isalnum() else 0
        )
        self._letters = normalized = NormalizedTexts(passages, self._folding)
        self._bits = (_SLOTS_PER_LETTER * len(normalized.codes) + 1).bit_length()
        slots = normalized.gram_slots(rule.q, self._bits)
        self._positions = np.argsort(slots, kind="stable")
        used_slots, self._firsts, self._counts = np.unique(
            slots[self._positions], return_index=True, return_counts=True
        )
        self._lists = np.full(1 << self._bits, -1, np.int32)
        self._lists[used_slots] = np.arange(len(used_slots))

        lengths = np.diff(normalized.bounds)
        widths = np.minimum(lengths, rule.window)
        self.n_windows = np.where(lengths < rule.min_letters, 0, lengths - widths + 1)
        self._passage = np.repeat(np.arange(len(lengths)), self.n_windows)
        self._start = concat_ranges(normalized.bounds[:-1], self.n_windows)
        self._end = self._start + widths[self._passage]
        self._needed = np.repeat(np.maximum(rule.shared_grams(widths), 1), lengths)
        self._group_first = np.flatnonzero(
            (self._start - normalized.bounds[self._passage]) % _GROUP_SIZE == 0
        )
        self._group_size = np.diff(self._group_first, append=len(self._start))
        self._group_start = self._start[self._group_first]
        self._group_end = self._end[self._group_first + self._group_size - 1]

    def search(self, texts: pa.Array) -> pd.DataFrame:
        """Return one row per matching (``text``, ``passage``) pair, sorted by those columns.

        ``windows`` is the number of matching windows and ``edits`` is their minimum edit distance. ``end`` is the
        exclusive end offset of the first match at that distance.
        """
        normalized = NormalizedTexts(texts, self._folding)
        best_matches = np.empty((0, 4), np.int64)
        for text_pos, passage_pos in self._hits(normalized):
            candidates = self._windows(
                self._candidates(text_pos, passage_pos, normalized), normalized
            )
            for offset in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
                matches = np.vstack(
                    [
                        best_matches,
                        self._aligned(
                            candidates[offset : offset + _ALIGNMENT_BATCH_SIZE],
                            normalized,
                        ),
                    ]
                )
                best_matches, _ = _min_row_per_pair(matches)
        best_matches[:, 1] = self._passage[best_matches[:, 1]]
        best_matches, window_counts = _min_row_per_pair(best_matches)
        text_ids, passage_ids, edits, last_pos = best_matches.T
        columns = {
            "text": text_ids,
            "passage": passage_ids,
            "windows": window_counts,
            "edits": edits,
        }
        return pd.DataFrame({**columns, "end": normalized.offset(last_pos) + 1})

    def _hits(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and passage positions of shared q-grams, in bounded batches overlapping by a full match length."""
        list_ids = self._lists.take(normalized.gram_slots(self._rule.q, self._bits))
        text_pos = np.flatnonzero(list_ids >= 0)
        starts = self._firsts[list_ids[text_pos]]
        counts = self._counts[list_ids[text_pos]]
        for chunk in split_by_size(counts, _HITS_AT_ONCE):
            batch = slice(chunk.start, chunk.stop + self._rule.window + _BAND_STEP)
            yield np.repeat(text_pos[batch], counts[batch]), self._positions[
                concat_ranges(starts[batch], counts[batch])
            ]

    def _candidates(
        self, text_pos: np.ndarray, passage_pos: np.ndarray, normalized: NormalizedTexts
    ) -> np.ndarray:
        """Return (text, window group, first diagonal) rows for the bands with enough shared q-grams."""
        rule = self._rule
        band_stride = len(self._letters.codes) + self._rule.window
        bands, band_offsets = np.divmod(text_pos - passage_pos, _BAND_STEP)
        hit_keys = bands * band_stride + passage_pos
        in_overlap = band_offsets < rule.edits(rule.window)
        hit_keys = np.append(hit_keys, hit_keys[in_overlap] - band_stride)
        text_pos = np.append(text_pos, text_pos[in_overlap])
        order = np.argsort(hit_keys)
        hit_keys = hit_keys[order]
        bands, positions = np.divmod(hit_keys, band_stride)
        last_required_hit = np.arange(len(hit_keys)) + self._needed[positions] - 1
        spans = hit_keys.take(last_required_hit, mode="clip") - hit_keys + rule.q
        dense_hits = np.flatnonzero(
            (last_required_hit < len(hit_keys)) & (spans <= rule.window)
        )
        first_groups = np.searchsorted(
            self._group_end, positions[dense_hits] + spans[dense_hits]
        )
        n_groups = (
            np.searchsorted(self._group_start, positions[dense_hits], "right")
            - first_groups
        )
        regions = np.column_stack(
            [
                normalized.owner(text_pos[order[dense_hits]]),
                first_groups,
                bands[dense_hits],
                n_groups,
            ]
        )
        text_ids, first_groups, bands, n_groups = _distinct_rows(
            regions[n_groups > 0]
        ).T
        text_ids, diagonals = np.repeat(
            [text_ids, bands * _BAND_STEP], n_groups, axis=1
        )
        return _distinct_rows(
            np.column_stack(
                [text_ids, concat_ranges(first_groups, n_groups), diagonals]
            )
        )

    def _windows(
        self, candidates: np.ndarray, normalized: NormalizedTexts
    ) -> np.ndarray:
        """Expand candidate groups into windows, pruning groups whose shared substring already exceeds the edit limit."""
        window_batches = [candidates[:0]]
        for offset in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
            text_ids, groups, diagonals = candidates[
                offset : offset + _ALIGNMENT_BATCH_SIZE
            ].T
            windows = self._group_first[groups]
            sizes = self._group_size[groups]
            starts = self._start[windows]
            widths = self._end[windows] - self._start[windows]
            edits, _ = self._fewest_edits(
                text_ids, starts + sizes - 1, widths - sizes + 1, diagonals, normalized
            )
            sizes = np.where(edits <= self._rule.edits(widths), sizes, 0)
            window_batches.append(
                np.column_stack(
                    [
                        text_ids.repeat(sizes),
                        concat_ranges(windows, sizes),
                        diagonals.repeat(sizes),
                    ]
                )
            )
        return np.vstack(window_batches)

    def _aligned(
        self, candidates: np.ndarray, normalized: NormalizedTexts
    ) -> np.ndarray:
        """Align windows within their bands and return (text, window, edits, last position) rows within the edit limit."""
        text_ids, windows, diagonals = candidates.T
        starts = self._start[windows]
        widths = self._end[windows] - self._start[windows]
        edits, last_pos = self._fewest_edits(
            text_ids, starts, widths, diagonals, normalized
        )
        return np.column_stack([text_ids, windows, edits, last_pos])[
            edits <= self._rule.edits(widths)
        ]

    def _fewest_edits(
        self,
        text_ids: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        diagonals: np.ndarray,
        normalized: NormalizedTexts,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each passage substring and the text position where its alignment ends."""
        band = np.arange(
            _BAND_STEP + self._rule.edits(self._rule.window), dtype=np.int16
        )[:, None]
        text_pos = starts + diagonals + np.arange(widths.max() + len(band))[:, None]
        low = normalized.bounds[text_ids]
        high = normalized.bounds[text_ids + 1] - 1
        text_codes = np.where(
            (low <= text_pos) & (text_pos <= high),
            normalized.codes.take(text_pos, mode="clip"),
            0,
        )
        costs = np.zeros((len(band), len(text_ids)), np.int16)
        for row in range(widths.max()):
            next_costs = costs + (
                text_codes[row : row + len(band)]
                != self._letters.codes.take(starts + row, mode="clip")
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            costs = np.where(
                row < widths, np.minimum.accumulate(next_costs - band) + band, costs
            )
        edits = costs.min(axis=0)
        last_pos = np.clip(
            starts + widths - 1 + diagonals + costs.argmin(axis=0), low, high
        )
        return edits, last_pos


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    return rows[~pd.DataFrame(rows).duplicated().to_numpy()]


def _min_row_per_pair(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first two columns and return each group's lexicographically smallest row and row count."""
    rows = rows[np.lexsort(rows.T[::-1])]
    group_starts = np.flatnonzero(np.diff(rows[:, :2], axis=0, prepend=-1).any(axis=1))
    return rows[group_starts], np.diff(group_starts, append=len(rows))

"""A quality classifier that labels every line good or bad with a conditional random field.

Each line's feature vector includes the features of the previous and next lines. A document's score is the
length-weighted mean of its lines' probabilities of being good. In training, lines inherit their document's label.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillscope.llm.character_classes import CHAR_CLASSES, CharClassCounter
from tillscope.llm.corpus import text_or_empty
from tillscope.llm.crf import LinearChainCRF, fit_crf
from tillscope.llm.texts import (
    TextMetricsFn,
    TextSegments,
    chunk_slices,
    split_lines,
    compute_text_metrics,
    start_offsets,
    split_words,
)

BASE_FEATURES = (
    *CHAR_CLASSES,
    "size",
    "word_length",
    "short_words",
    "reused_words",
    "stutter",
    "full_stop",
    "repeat",
    "exists",
)
SEGMENT_LINES = 64
_N_FEATURES = 3 * len(BASE_FEATURES)
_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = [".", "!", "?", "。", '"', "”"]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 5000, seed: int = 0
) -> LinearChainCRF:
    """Fit the model to ``docs`` (doc_id, text) and their ``labels`` (doc_id, quality: 1 for good, 0 for bad).

    Trains on at most ``sample_size`` labelled documents, sampled using ``seed``. Features for all their lines are
    collected to the driver in segments of ``SEGMENT_LINES``, at 228 bytes per line. Labels with a null quality or
    doc_id are ignored, and conflicting labels resolve to the lowest. With no labels, every non-blank text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    segments = examples.select(
        "draw", col("quality").cast("int"), text_or_empty().alias("text")
    ).mapInArrow(
        _split_into_segments,
        "part bigint, draw bigint, quality int, features array<float>",
    )
    sample = segments.toArrow().sort_by([("part", "ascending"), ("draw", "ascending")])
    lengths = pc.list_value_length(sample["features"]).to_numpy() // _N_FEATURES
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, _N_FEATURES)
        .astype(np.float64)
    )
    return fit_crf(features, lengths, np.repeat(sample["quality"].to_numpy(), lengths))


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1) and ``line_scores`` (one per non-blank line) for each row of ``docs``.

    Scores depend only on the text, which is never truncated. Null, empty and blank texts have no line scores and
    score 0. Duplicate rows get the same score, and other columns are ignored. Requires no shuffle.
    """
    scores = compute_text_metrics(
        lambda: _make_scorer(model), "score double, line_scores array<double>"
    )
    return docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def extract_line_features(lines: TextSegments, counter: CharClassCounter) -> np.ndarray:
    """Return the ``BASE_FEATURES`` of each line and its previous and next lines, zero-padded at text boundaries."""
    features = _compute_base_features(lines, counter)
    same_text = (lines.owners[1:] == lines.owners[:-1])[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * same_text,
        features[1:] * same_text,
    )
    return np.hstack([features, prev_features, next_features])


def _compute_base_features(
    lines: TextSegments, counter: CharClassCounter
) -> np.ndarray:
    """Compute per-line features, scaled to roughly [0, 1] so they can share one regularization penalty.

    The square root transform amplifies small character class fractions.
    """
    texts = pc.ascii_trim_whitespace(lines.distinct).take(lines.ids)
    class_counts = counter.histograms(texts)
    words = split_words(texts)
    line_lengths = class_counts.sum(axis=1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    repeats_previous_word = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(texts, -1), pa.array(_SENTENCE_ENDS, texts.type)
    )
    features = {
        **dict(zip(CHAR_CLASSES, np.sqrt(class_counts.T / line_lengths), strict=True)),
        "size": np.log1p(line_lengths) / 8,
        "word_length": np.log1p(words.per_text(word_lengths) / words.counts) / 3,
        "short_words": words.per_text(word_lengths <= _SHORT_WORD_LENGTH)
        / words.counts,
        "reused_words": words.per_text(words.repeats_earlier()) / words.counts,
        "stutter": words.per_text(repeats_previous_word) / words.counts,
        "full_stop": ends_sentence.to_numpy(zero_copy_only=False),
        "repeat": lines.repeats_earlier(),
        "exists": np.ones(len(texts)),
    }
    return np.column_stack([features[name] for name in BASE_FEATURES]).astype(
        np.float32
    )


def _split_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = CharClassCounter()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        lines = split_lines(chunk["text"])
        segment_ids, offsets = np.divmod(
            np.arange(len(lines.ids)) - start_offsets(lines.counts)[lines.owners],
            SEGMENT_LINES,
        )
        segment_starts = np.flatnonzero(offsets == 0)
        feature_offsets = np.append(segment_starts, len(lines.ids)) * _N_FEATURES
        features = pa.ListArray.from_arrays(
            feature_offsets, extract_line_features(lines, counter).ravel()
        )
        passthrough_cols = {
            name: chunk[name].take(lines.owners[segment_starts])
            for name in ("draw", "quality")
        }
        yield pa.record_batch(
            {
                "part": segment_ids[segment_starts],
                **passthrough_cols,
                "features": features,
            }
        )


def _make_scorer(model: LinearChainCRF) -> TextMetricsFn:
    counter = CharClassCounter()

    def score_texts(texts: pa.Array) -> tuple:
        lines = split_lines(texts)
        line_scores = model.marginals(
            extract_line_features(lines, counter), lines.counts
        )
        lengths = pc.utf8_length(lines.distinct).to_numpy()[lines.ids]
        scores = np.bincount(
            lines.owners, line_scores * lengths, len(texts)
        ) / np.maximum(lines.per_text(lengths), 1)
        return scores, pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lines.counts)), line_scores
        )

    return score_texts

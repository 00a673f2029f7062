"""Quality rules: reject texts that are short or repetitive, or whose make-up is far from that of any language.

A language's reference is counted over the whole corpus: the share of each of its commonest words, and the median
share of each class of characters, which junk can't shift. A text is compared with the references by the
Jensen-Shannon distance, from 0 (equal) to 1.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    percentile,
    sqrt,
    struct,
    try_divide,
)

from tillscope.llm.character_classes import (
    CHAR_CLASSES,
    CharClassCounter,
    ScriptDetector,
    merge_script_dependent_classes,
)
from tillscope.llm.corpus import pack_rows, text_or_empty
from tillscope.llm.texts import (
    TextSegments,
    chunk_slices,
    limit_arrow_batch_size,
    split_lines,
    compute_text_metrics,
    concat_ranges,
    start_offsets,
    count_by_group,
    split_words,
)
from tillscope.operators.ranking import Ranking
from tillscope.sources.scratch import workspace

REPEAT_WINDOW = 8
_COUNTS_SCHEMA = "lang string, item string, per_mille bigint, count bigint"
# The ``per_mille`` of the rows that count scripts.
_SCRIPT_SENTINEL = -1
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's shares of ``CLASSES``, and of its common ``words`` followed by that of all other words.

    A ``major`` language's reference serves texts of any ``lang``, another only those of its own.
    """

    lang: str | None
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray
    script: str
    major: bool


@dataclass(frozen=True)
class QualityRules:
    """The limits that a text must keep.

    The base rules ask for ``min_words``, of which at most ``max_repeat_percent`` lie in repeated windows. A distance
    counts only from its minimum length on. Chance alone moves the histogram of n items by a squared distance in
    proportion to 1/n, so the square of its limit is widened by ``*_noise`` / n.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.25
    char_noise: float = 15.0
    min_chars_compared: int = 100
    max_word_distance: float = 0.3
    word_noise: float = 5.0
    min_words_compared: int = 30

    def base_failed(self) -> Column:
        """Whether a measured text is too short or too repetitive."""
        words = col("n_words")
        return (words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * words
        )

    def diverges(self, words_known: Column) -> Column:
        """Whether a measured text is long enough to be compared, and too far from its nearest reference."""
        chars = col("word_chars")
        words = col("n_words")
        char_limit = sqrt(
            self.max_char_distance**2 + try_divide(lit(self.char_noise), chars)
        )
        word_limit = sqrt(
            self.max_word_distance**2 + try_divide(lit(self.word_noise), words)
        )
        by_chars = (chars >= self.min_chars_compared) & (
            col("char_distance") > char_limit
        )
        by_words = (
            words_known
            & (words >= self.min_words_compared)
            & (col("word_distance") > word_limit)
        )
        return coalesce(by_chars | by_words, lit(False))


def build_language_references(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 500,
    major_share: float = 0.001,
    rules: QualityRules = QualityRules(),
) -> list[LanguageReference]:
    """Count all texts by ``lang``, in which null is a language of its own, and return the references.

    Every language with ``min_words`` gets one, of about a kilobyte. A rare tag may hold little but junk, which must not
    vouch for other junk. So below ``major_share`` of all words a reference serves only its own language, and is left
    out if by the ``rules`` its characters are too far, in any script, from those of all major languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counted = docs.select("lang", text_or_empty().alias("text")).mapInArrow(
        _count_by_language, _COUNTS_SCHEMA
    )
    # Structs compare their null fields as equal, so the null language is joined like any other.
    language = struct("lang").alias("language")
    with workspace(docs.sparkSession) as store:
        counts = store(
            counted.groupBy(language, "item", "per_mille").agg(
                F.sum("count").alias("count")
            )
        )
        words = counts.where(col("per_mille").isNull())
        classes = counts.where(col("per_mille") >= 0)
        scripts = counts.where(col("per_mille") == _SCRIPT_SENTINEL)
        sizes = words.groupBy("language").agg(F.sum("count").alias("n_words"))
        major = col("n_words") >= sizes.agg(F.sum("n_words")).scalar() * major_share
        commonest = Ranking("count", within=["language"], tie_break=["item"]).top_rows(
            words, "place", common_words
        )
        median = percentile("per_mille", 0.5, frequency=col("count"))
        medians = classes.groupBy("language", "item").agg(median.alias("count"))
        languages = sizes.where(col("n_words") >= min_words).withColumn("major", major)
        for name, items in (
            ("words", commonest),
            ("classes", medians),
            ("scripts", scripts),
        ):
            as_map = map_from_entries(collect_list(struct("item", "count"))).alias(name)
            languages = languages.join(
                items.groupBy("language").agg(as_map), "language"
            )
        references = [_build_reference(row) for row in languages.collect()]
    references = _drop_outlier_references(references, rules.max_char_distance)
    return sorted(
        references, key=lambda reference: (reference.lang is None, reference.lang)
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): its counts, its distances, ``base_failed`` and ``kept``.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier one, and ``n_repeat_words`` the words in 8-word windows that occur twice.
    The distances are those to the nearest reference among the major ones and the text's own, so a wrong or null
    ``lang`` does no harm in a major language. A text in a language that has no reference is not judged by its words,
    and its ``char_distance`` is that to the nearest major language of its script; if there is none, to the nearest of
    all, in the classes that don't depend on the script. Null and empty texts have no words and fail the base rules.
    Texts of any length are measured whole, repeated rows are judged alike, and other columns are ignored.
    """
    return _apply_quality_rules(docs, references, rules).drop("row")


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns. Nothing is shuffled."""
    return _apply_quality_rules(docs, references, rules).where("kept").select("row.*")


def jensen_shannon_distance(histograms: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The distance of each row of counts from the distribution ``shares``, with logarithms to base 2."""
    observed = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((observed + shares) / 2) - (_entropy(observed) + _entropy(shares)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _apply_quality_rules(
    docs: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    measures = compute_text_metrics(
        lambda: _QualityMetricsCalculator(references).measure,
        _METRICS_SCHEMA,
        col("lang"),
    ).alias("measures")
    rows = pack_rows(docs, "doc_id", "lang", measures).select(
        "row", "doc_id", "lang", "measures.*"
    )
    words_known = col("lang").isNull() | col("lang").isin(
        [r.lang for r in references if r.lang is not None]
    )
    kept = ~rules.base_failed() & ~rules.diverges(words_known)
    return rows.withColumns({"base_failed": rules.base_failed(), "kept": kept}).drop(
        "lang"
    )


def _build_reference(counts: Row) -> LanguageReference:
    words = counts.words
    common = tuple(sorted(counts.words))
    word_shares = (
        np.array(
            [*(words[word] for word in common), counts.n_words - sum(words.values())]
        )
        / counts.n_words
    )
    medians = np.array([counts.classes[name] for name in CHAR_CLASSES])
    class_shares = medians / max(medians.sum(), 1)
    script = max(sorted(counts.scripts), key=counts.scripts.get)
    return LanguageReference(
        counts.language.lang, class_shares, common, word_shares, script, counts.major
    )


def _drop_outlier_references(
    references: list[LanguageReference], limit: float
) -> list[LanguageReference]:
    major = np.array(
        [merge_script_dependent_classes(r.class_shares) for r in references if r.major]
    )
    if not len(major):
        return references
    return [
        r
        for r in references
        if jensen_shannon_distance(
            major, merge_script_dependent_classes(r.class_shares)
        ).min()
        <= limit
    ]


def _normalize_words(words: TextSegments) -> pa.Array:
    """Each distinct word in lower case without the punctuation around it, or as it is if nothing else is left."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    return pc.if_else(pc.equal(trimmed, ""), words.distinct, trimmed)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts each word, with a null ``per_mille``, and for each class of characters the texts that have that share.

    A script is counted by the words of the texts that are written in it.
    """
    counter = CharClassCounter()
    finder = ScriptDetector()
    for batch in batches:
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        for number, lang in enumerate(languages.dictionary):
            texts = batch["text"].filter(pc.equal(languages.indices, number))
            for rows in chunk_slices(texts):
                words = split_words(texts[rows])
                uses = np.bincount(words.ids, minlength=len(words.distinct))
                used = np.flatnonzero(uses)
                yield _counts(
                    lang,
                    _normalize_words(words).take(used),
                    pa.nulls(len(used), pa.int64()),
                    uses[used],
                )
                classes = counter.histograms(texts[rows])[words.counts > 0]
                shares = (1000 * classes // classes.sum(axis=1, keepdims=True)).ravel()
                yield _counts(
                    lang,
                    pa.array(CHAR_CLASSES * len(classes), texts.type),
                    shares,
                    np.ones_like(shares),
                )
                scripts = pa.array(finder.scripts(texts[rows]), texts.type)
                yield _counts(
                    lang, scripts, np.full(len(scripts), _SCRIPT_SENTINEL), words.counts
                )


def _counts(
    lang: pa.Scalar, items: pa.Array, per_mille: Sequence, counts: np.ndarray
) -> pa.RecordBatch:
    languages = pa.repeat(lang, len(items))
    return pa.record_batch(
        {"lang": languages, "item": items, "per_mille": per_mille, "count": counts}
    )


class _QualityMetricsCalculator:
    """Measures chunks of texts inside a task."""

    def __init__(self, references: Sequence[LanguageReference]):
        self._by_lang = {reference.lang: reference for reference in references}
        self._major = [reference for reference in references if reference.major]
        self._counter = CharClassCounter()
        self._finder = ScriptDetector()

    def measure(self, texts: pa.Array, langs: pa.Array) -> tuple:
        words = split_words(texts)
        lines = split_lines(texts)
        classes = self._counter.histograms(texts)
        return (
            words.counts,
            classes.sum(axis=1) - classes[:, CHAR_CLASSES.index("space")],
            classes[:, CHAR_CLASSES.index("symbol")],
            lines.per_text(lines.repeats_earlier()),
            words.per_text(_in_repeated_window(words)),
            *self._nearest(texts, langs.to_pylist(), words, classes),
        )

    def _nearest(
        self,
        texts: pa.Array,
        langs: list[str | None],
        words: TextSegments,
        classes: np.ndarray,
    ) -> list:
        """The language with the least sum of both distances, and these. All are null for a text without words."""
        forms = _normalize_words(words)
        tags = np.array(langs, object)
        names, (by_chars, by_words) = np.full(len(texts), None, object), np.full(
            (2, len(texts)), np.inf
        )
        minor = [
            r
            for lang in dict.fromkeys(langs)
            if (r := self._by_lang.get(lang)) and not r.major
        ]
        for reference in [*self._major, *minor]:
            rows = (
                np.arange(len(texts))
                if reference.major
                else np.flatnonzero(np.equal(tags, reference.lang))
            )
            in_chars = jensen_shannon_distance(classes[rows], reference.class_shares)
            own = words if reference.major else split_words(texts.take(rows))
            in_words = _word_distance(
                own, forms if reference.major else _normalize_words(own), reference
            )
            nearer = in_chars + in_words < by_chars[rows] + by_words[rows]
            won = rows[nearer]
            names[won], by_chars[won], by_words[won] = (
                reference.lang,
                in_chars[nearer],
                in_words[nearer],
            )
        unknown = np.flatnonzero(
            [lang is not None and lang not in self._by_lang for lang in langs]
        )
        if len(unknown) and self._major:
            by_chars[unknown] = self._script_distance(
                texts.take(unknown), classes[unknown]
            )
        unmeasured = (words.counts == 0) | np.isinf(by_chars)
        return [
            np.where(unmeasured, None, column) for column in (names, by_chars, by_words)
        ]

    def _script_distance(self, texts: pa.Array, classes: np.ndarray) -> np.ndarray:
        scripts = self._finder.scripts(texts)
        merged = merge_script_dependent_classes(classes)
        alike = np.array([scripts == r.script for r in self._major])
        fine = np.array(
            [jensen_shannon_distance(classes, r.class_shares) for r in self._major]
        )
        coarse = np.array(
            [
                jensen_shannon_distance(
                    merged, merge_script_dependent_classes(r.class_shares)
                )
                for r in self._major
            ]
        )
        return np.where(alike.any(axis=0), np.where(alike, fine, np.inf), coarse).min(
            axis=0
        )


def _word_distance(
    words: TextSegments, forms: pa.Array, reference: LanguageReference
) -> np.ndarray:
    others = len(reference.words)
    bins = (
        pc.index_in(forms, pa.array(reference.words, forms.type))
        .fill_null(others)
        .to_numpy()
    )
    histograms = count_by_group(
        words.owners, bins[words.ids], len(words.counts), others + 1
    )
    return jensen_shannon_distance(histograms, reference.word_shares)


def _in_repeated_window(words: TextSegments) -> np.ndarray:
    windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    first_words = concat_ranges(start_offsets(words.counts), windows)
    kinds, _ = pd.factorize(
        words.window_hashes(REPEAT_WINDOW, windows)
        + words.owners[first_words].astype(np.uint64)
    )
    repeated = first_words[np.bincount(kinds)[kinds] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated + offset] = True
    return covered

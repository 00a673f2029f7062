import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, split_words
from tillscope.llm import queries
from tillscope.llm.corpus import Corpus
from tillscope.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tillscope.plans.execution import explain_string

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXTS = [generate_text(seed, 20 + 9 * seed) for seed in range(40)]
# Deliberately degraded text: all uppercase, symbol-heavy, and with stop words removed.
LOW_QUALITY_TEXTS = [
    generate_text(50, 200).upper(),
    generate_text(51, 200).replace(" ", "### "),
    " ".join(word for word in generate_text(52, 400).split() if len(word) > 4),
]


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return len(words), *counts, len(words) < 20 or 100 * num_repeated > 30 * len(words)


@pytest.fixture(scope="module")
def references(documents):
    return build_language_references(
        documents([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *EDGE_CASE_TEXTS])
    )


def test_computes_base_metrics_for_edge_case_and_repetitive_texts(
    documents, references
):
    unique_words = [f"w{i}" for i in range(100)]
    at_limit, above_limit = (
        " ".join(unique_words[: 100 - n] + unique_words[:n]) for n in (15, 16)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x|y\n \nx|y\n \nx|y \nx|y",
        at_limit,
        above_limit,
        generate_text(1, 200_000),
    ] * 2
    actual = evaluate_quality(documents(texts), references).select(*BASE_COLUMNS)
    assert_rows_equal(
        actual,
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in enumerate(texts)],
    )
    assert (
        expected_base_metrics(at_limit)[-1],
        expected_base_metrics(above_limit)[-1],
    ) == (False, True)


def test_jensen_shannon_distance_matches_definition():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0]]), np.array([0.5, 0.5, 0.0])
    )
    assert list(distances) == pytest.approx([0, 1, math.sqrt(0.75 * math.log2(4 / 3))])


def test_drops_low_quality_text_that_passes_base_rules_and_preserves_clean_rows(
    documents, references
):
    docs = documents([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS])
    assert evaluate_quality(docs, references).where("base_failed").isEmpty()
    filtered = drop_low_quality(docs, references)
    assert_rows_equal(filtered, documents(CLEAN_TEXTS))
    plan = explain_string(filtered, "simple")
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_rejects_low_quality_for_any_language_tag_and_skips_distance_check_for_short_texts(
    documents, references
):
    docs = documents(
        [LOW_QUALITY_TEXTS[0]] * 3 + ["SHORT AND LOUD"],
        ids=[1, None, 3, 4],
        langs=["xx", None, "rare", "xx"],
    )
    evaluated = evaluate_quality(docs, references, QualityRules(min_words=1))
    assert_rows_equal(
        evaluated.select("doc_id", "kept"),
        [(1, False), (None, False), (3, False), (4, True)],
    )


def test_evaluates_low_resource_languages_despite_language_skew(documents):
    # Synthetic languages: the same generated text with consonants substituted, or mapped to Cyrillic.
    consonant_map = str.maketrans("thfnd", "kzpml")
    cyrillic_map = {ord("a") + n: ord("а") + n for n in range(26)}
    clean = [(generate_text(100, 20_000), "xx")] * 150
    clean += [
        (generate_text(seed, 200).translate(consonant_map), "tail") for seed in range(9)
    ]
    clean += [
        (generate_text(9, 200).translate(consonant_map), "tiny"),
        (generate_text(10, 200).lower().translate(cyrillic_map), "east"),
    ]
    low_quality = [
        (text, lang) for text in LOW_QUALITY_TEXTS for lang in ("xx", "tail")
    ]
    low_quality += [
        (generate_text(11, 900).upper(), "und"),
        (generate_text(12, 200).translate(cyrillic_map).upper(), "east"),
    ]
    texts, langs = zip(*clean, *low_quality, strict=True)
    docs = documents(texts, langs=langs)
    language_references = build_language_references(docs)
    assert [(reference.lang, reference.major) for reference in language_references] == [
        ("tail", False),
        ("xx", True),
    ]
    assert_rows_equal(
        drop_low_quality(docs, language_references).select("doc_id"),
        [(doc_id,) for doc_id in range(len(clean))],
    )


def test_references_contain_most_frequent_words_for_languages_with_enough_data(
    documents,
):
    docs = documents(
        ["Der, der und x " * 200, "the the of " * 200, "rare"],
        langs=["de", None, "tiny"],
    )
    actual = [
        (r.lang, r.words, list(r.word_shares))
        for r in build_language_references(docs, common_words=2)
    ]
    assert_rows_equal(
        actual,
        [
            ("de", ("der", "und"), [0.5, 0.25, 0.25]),
            (None, ("of", "the"), [1 / 3, 2 / 3, 0.0]),
        ],
    )


def test_handles_empty_input_and_falls_back_to_base_rules_without_references(documents):
    assert build_language_references(documents([])) == []
    assert evaluate_quality(documents([]), []).collect() == []
    assert_rows_equal(
        evaluate_quality(documents([LOW_QUALITY_TEXTS[0], None]), []).select("kept"),
        [(True,), (False,)],
    )


def test_quality_rules_query_matches_expected_metrics_and_labels(spark, medium_folder):
    corpus = Corpus(spark, medium_folder)
    evaluated = queries.quality_rules(spark, medium_folder)
    assert_rows_equal(
        evaluated.select(*BASE_COLUMNS),
        [
            (row.doc_id, *expected_base_metrics(row.text))
            for row in corpus.documents.collect()
        ],
    )
    pass_rates = (
        evaluated.join(corpus.labels, "doc_id")
        .where("NOT base_failed")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, run_duckdb_sql, to_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, TABLES, generate_text, add_typos
from tillscope.llm import qgram_search, queries
from tillscope.llm.corpus import BENCHMARK_SCHEMA
from tillscope.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tillscope.llm.qgram_search import MatchRule, PassageIndex

BENCHMARK_ITEM = generate_text(77, 40)


def letters(text: str) -> np.ndarray:
    return np.array(
        [ord(character.lower()) for character in text if character.isalnum()]
    )


def min_substring_edit_distance(window: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between the window and any substring of the text, using the full DP matrix."""
    columns = np.arange(len(text) + 1)
    costs = np.zeros_like(columns)
    for code_point in window:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text != code_point), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - columns) + columns
    return int(costs.min())


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
def test_qgram_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng, rule = random.Random(4), MatchRule()
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([3, 8, 10, 14, 20, 30])
    ] + ["", "ab" * 50]
    texts = []
    for text_id in range(150):
        passage = add_typos(
            rng.choice(items)[rng.randrange(12) :], rng.randrange(14), rng
        )
        texts.append(
            generate_text(100 + text_id, rng.randrange(3) * 4)
            + passage
            + generate_text(900 + text_id, rng.randrange(2))
        )
    texts += [items[4][:70], items[4][70:]]
    expected = []
    for passage, item in enumerate(map(letters, items)):
        width = min(len(item), rule.window)
        starts = range(len(item) - width + 1) if width >= rule.min_letters else ()
        for text_id, text in enumerate(map(letters, texts)):
            distances = [
                min_substring_edit_distance(item[start : start + width], text)
                for start in starts
            ]
            if matches := [
                distance for distance in distances if distance <= rule.edits(width)
            ]:
                expected.append((text_id, passage, len(matches), min(matches)))
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    assert len(expected) > 40
    assert_rows_equal(matches.drop(columns="end").itertuples(index=False), expected)


def test_finds_excerpt_with_five_edits_at_any_offset():
    item = "".join(map(chr, letters(BENCHMARK_ITEM)))
    # Synthetic excerpts, each with five letters replaced by a digit.
    excerpts = [item[start : start + 64] for start in range(len(item) - 63)]
    texts = [
        "".join("7" if i % 12 == 8 else letter for i, letter in enumerate(excerpt))
        for excerpt in excerpts
    ]
    matches = PassageIndex(pa.array([BENCHMARK_ITEM]), MatchRule()).search(
        pa.array(texts)
    )
    assert list(matches.text) == list(range(len(texts)))


def test_finds_leaks_despite_case_punctuation_typos_and_truncation_across_block_sizes(
    documents, table
):
    clean_text = generate_text(1, 60_000)
    reformatted_item = "!! ".join(BENCHMARK_ITEM.upper().split())
    texts = [
        clean_text,
        f"{clean_text} {BENCHMARK_ITEM}",
        reformatted_item,
        BENCHMARK_ITEM[40:150],
        add_typos(BENCHMARK_ITEM, 6, random.Random(1)),
    ]
    benchmark = table(
        BENCHMARK_SCHEMA,
        [(7, BENCHMARK_ITEM), (8, generate_text(78, 40)), (9, generate_text(79, 40))],
    )
    leaks = find_leaks(documents(texts), benchmark)
    assert_rows_equal(find_leaks(documents(texts), benchmark, block_chars=200), leaks)
    actual = leaks.orderBy("doc_id").collect()
    assert [(row.doc_id, row.item_id) for row in actual] == [
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 7),
    ]
    assert [row.coverage == 1 for row in actual[:3]] == [True, True, False]
    assert len(letters(texts[1][len(clean_text) : actual[0].end])) == MatchRule().window


def test_handles_edge_case_documents_and_benchmark_items(documents, table, cluttered):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, generate_text(5, 30)),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    benchmark = cluttered(table(BENCHMARK_SCHEMA, items))
    edge_case_ids = list(range(len(EDGE_CASE_TEXTS)))
    docs = documents(
        [*EDGE_CASE_TEXTS, BENCHMARK_ITEM, BENCHMARK_ITEM, generate_text(5, 30)],
        ids=[*edge_case_ids, 50, 50, None],
    )
    report = contamination_report(docs, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows_equal(
        report,
        [
            *((doc_id, False, 0) for doc_id in edge_case_ids),
            (50, True, 1),
            (50, True, 1),
            (None, True, 1),
        ],
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), documents(EDGE_CASE_TEXTS))


def test_handles_empty_input(documents, table):
    assert (
        contamination_report(
            documents([]), table(BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents([BENCHMARK_ITEM]), table(BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )


def test_contamination_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_folder
):
    reference_sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text))) FROM documents d"
    flags = queries.benchmark_contamination(spark, medium_folder).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(
        flags, to_tuples(run_duckdb_sql(reference_sql, medium_folder, TABLES))
    )


def test_rejects_match_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(edit_percent=20)

import itertools
import random
import string

import pytest

from tests.compare import assert_rows_equal, assert_tables_equal, run_duckdb_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, TABLES, generate_text, split_words
from tillscope.llm import near_duplicates, queries
from tillscope.llm.components import connected_components
from tillscope.llm.minhash import SimilarityConfig
from tillscope.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillscope.sources.scratch import materialize
from tillscope.sql_text import load_sql

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [split_words(text and text.translate(_ASCII_LOWER)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if left and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def perturb_words(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_match_brute_force_for_variants_chains_and_shared_passages(
    documents, large_input
):
    rng = random.Random(3)
    texts = [
        perturb_words(generate_text(seed % 4, 150), rng.randrange(7), rng)
        for seed in range(240)
    ]
    for _ in range(40):
        texts.append(perturb_words(texts[-1], 3, rng))
    texts += [
        f"{generate_text(9, 90)} {generate_text(100 + n, rng.randrange(8, 40))}"
        for n in range(80)
    ]
    texts += [generate_text(seed, 60) for seed in range(500, 540)]
    rng.shuffle(texts)
    assert_rows_equal(
        cluster_near_duplicates(documents(texts), block_values=3000),
        brute_force_duplicate_clusters(texts),
    )


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(documents):
    words = [f"w{i}" for i in range(104)]
    long_text = generate_text(1, 60_000)
    at_threshold = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "É b",
        "é b",
        *at_threshold,
        long_text,
        long_text + " end",
        long_text[:200_000],
    ]
    expected = brute_force_duplicate_clusters(texts)
    assert [row[3] for row in expected[-9:]] == [
        False,
        True,
        True,
        True,
        False,
        True,
        True,
        False,
        True,
    ]
    assert_rows_equal(cluster_near_duplicates(documents(texts)), expected)


def test_resolves_large_near_duplicate_cluster_without_block_search(
    documents, monkeypatch
):
    rng = random.Random(1)
    texts = [perturb_words(generate_text(1, 300), 1, rng) for _ in range(1500)]
    monkeypatch.setattr(near_duplicates, "spanning_links", lambda *_: 1 / 0)
    assert cluster_near_duplicates(documents(texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]


def test_separates_template_pages_and_low_similarity_variants_without_block_search(
    documents, monkeypatch
):
    indices = range(1, 150)
    words = generate_text(3, 200).split()
    pages = [
        f"{generate_text(num_shared, num_shared)} {generate_text(1000 * num_shared + n, 40)}"
        for num_shared in (90, 160)
        for n in indices
    ]
    variants = [
        " ".join(
            f"v{n}w{i}" if i % 25 == n % 15 + 5 else w for i, w in enumerate(words)
        )
        for n in indices
    ]
    monkeypatch.setattr(near_duplicates, "spanning_links", lambda *_: 1 / 0)
    texts = [*pages, *variants]
    assert_rows_equal(
        cluster_near_duplicates(documents(texts), block_values=100),
        brute_force_duplicate_clusters(texts),
    )


def test_finds_all_duplicates_among_template_pages_near_threshold(documents):
    def build_page(template_id: int, num_shared: int, num_unique: int) -> str:
        return " ".join(
            [
                *(f"t{template_id}w{i}" for i in range(num_shared + 4)),
                *(next(unique_words) for _ in range(num_unique)),
            ]
        )

    rng = random.Random(5)
    unique_words = (f"own{i}" for i in itertools.count())
    texts = [
        build_page(0, 90, num_unique) for num_unique in (14, 16, 17, 17, 18, 30, 31)
    ] + [build_page(1, 90, num_unique) for num_unique in (15, 15, 16)]
    texts += [
        build_page(2 + n % 12, rng.randrange(80, 100), rng.randrange(10, 26))
        for n in range(200)
    ]
    expected = brute_force_duplicate_clusters(texts)
    assert [row[2] for row in expected[:10]] == [0, 0, 2, 3, 4, 5, 6, 7, 7, 9]
    assert_rows_equal(
        cluster_near_duplicates(documents(texts), block_values=150), expected
    )


def test_deduplication_preserves_columns_and_removes_duplicate_rows(documents):
    docs = documents(
        ["a b", "a b", "A  b", "a b", None, None], ids=[1, 1, 2, None, 3, 4]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated, documents(["a b", "a b", None, None], ids=[1, None, 3, 4])
    )


def test_handles_empty_input(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_near_duplicates_query_matches_reference_sql(spark, medium_folder):
    expected = run_duckdb_sql(load_sql("near_duplicates"), medium_folder, TABLES)
    assert_tables_equal(
        queries.near_duplicates(spark, medium_folder).toArrow(), expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(table):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1500)]
        + [(7000, 7000)]
    )
    expected = [(n, 0) for n in range(301)] + [
        (n, 1000) for n in (*range(1000, 1500), 2000)
    ]
    assert_rows_equal(
        connected_components(table("a bigint, b bigint", edges), materialize), expected
    )


def test_rejects_minhash_signature_too_short_for_threshold():
    with pytest.raises(ValueError, match="reliably"):
        SimilarityConfig(percent=10, coordinates=16)

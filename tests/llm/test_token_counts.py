import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS
from tillscope.llm import queries
from tillscope.llm.corpus import Corpus
from tillscope.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u200b\u0301\u0338'’!<|>0123ßİΣς中😀\x00\ufffd",
    *[
        "e",
        "The",
        "'s",
        "'LL",
        "qzx",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "\u1112\u1161",
    ],
]


def tokenizer_path(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(
    texts: list[str | None], name: str = queries.TOKENIZER
) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_edge_case_strings(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 14)) for i in range(8000)]
    _, counts = TokenCounter(
        tokenizer.to_str(), find_single_token_strings(tokenizer)
    ).measure(pa.array(texts))
    assert list(counts) == reference_token_counts(texts, name)


@pytest.mark.parametrize(
    ("change", "text"),
    [
        (
            lambda tokenizer: tokenizer.add_special_tokens(["end of turn"]),
            "the end of turn",
        ),
        (lambda tokenizer: tokenizer.add_tokens(["\u00e91"]), "cafe\u03011"),
        (
            lambda tokenizer: setattr(
                tokenizer, "normalizer", normalizers.BertNormalizer()
            ),
            "th\x0be",
        ),
    ],
    ids=[
        "added token with blanks",
        "added token that appears once normalised",
        "white space that joins words",
    ],
)
def test_counts_match_reference_tokenizer_when_per_word_counting_is_unsafe(
    change, text
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    change(tokenizer)
    _, counts = TokenCounter(
        tokenizer.to_str(), find_single_token_strings(tokenizer)
    ).measure(pa.array([text]))
    assert list(counts) == [len(tokenizer.encode(text, add_special_tokens=False))]


def test_single_token_strings_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    with pytest.raises(ValueError, match="BPE"):
        find_single_token_strings(Tokenizer(models.WordLevel(vocabulary, "a")))


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(documents):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    expected = zip(
        ids,
        [len((text or "").encode()) for text in texts],
        reference_token_counts(texts),
        strict=True,
    )
    assert_rows_equal(count_tokens(documents(texts, ids), tokenizer_path()), expected)
    assert count_tokens(documents([]), tokenizer_path()).collect() == []


def test_token_counts_query_matches_reference_tokenizer(spark, medium_folder):
    docs = Corpus(spark, medium_folder).documents.collect()
    counts = zip(docs, reference_token_counts([row.text for row in docs]), strict=True)
    expected = [
        (row.doc_id, len(row.text.encode()), count, count > 2048)
        for row, count in counts
    ]
    assert_rows_equal(queries.token_counts(spark, medium_folder), expected)

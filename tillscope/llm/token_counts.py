"""Exact token counts for a BPE tokenizer, without merging the pre-tokens that are tokens already.

Being in the vocabulary doesn't make a string one token, since the merges may take it apart differently. So every
entry is encoded once beforehand, and only those that come out whole are counted by a lookup.
"""

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from tillscope.llm.texts import compute_text_metrics, split_words

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_bytes`` in UTF-8 and ``n_tokens`` under a ``tokenizers`` JSON file.

    The count is that of the library, with nothing added, cut or padded; a special token's string in a text is that
    token. Null and empty texts have no bytes or tokens, texts of any length are counted whole, repeated rows are
    counted alike, and other columns are ignored. The file is read here and travels with the tasks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    whole = find_single_token_strings(tokenizer)
    counts = compute_text_metrics(
        lambda: TokenCounter(definition, whole).measure,
        "n_bytes bigint, n_tokens bigint",
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's strings that the merges turn into one token when they are a pre-token on their own."""
    model = tokenizer.model
    if not isinstance(model, models.BPE) or model.dropout:
        raise ValueError("Token counts need a BPE tokenizer without dropout")
    entries = tokenizer.get_vocab(with_added_tokens=False)
    pieces = {entry.removesuffix(model.end_of_word_suffix or "") for entry in entries}
    return frozenset(piece for piece in pieces if len(model.tokenize(piece)) == 1)


class TokenCounter:
    """Counts tokens inside a task, with the tokenizer's own normaliser, pre-tokenizer and merges.

    If every kind of white space parts words and is dropped, and no added token holds any, a text's count is the sum
    of its words', which are remembered.
    """

    def __init__(self, definition: str, whole: frozenset[str]):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._whole = whole
        self._merge = tokenizer.model.tokenize
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, ())]
        )
        added = [
            self._normalize(token.content) if token.normalized else token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._has_added = re.compile("|".join(map(re.escape, added)) or "(?!)").search
        self._count_short = lru_cache(_MAX_CACHED_WORDS)(self._count)
        self._by_words = all(
            self._parts_words(space) and space not in "".join(added)
            for space in string.whitespace
        )

    def measure(self, texts: pa.Array) -> tuple:
        """The bytes and the tokens of each text."""
        if not self._by_words:
            return pc.binary_length(texts), [
                self._count(text) for text in texts.to_pylist()
            ]
        words = split_words(texts)
        counts = [
            (
                self._count_short(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._count(word)
            )
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        return pc.binary_length(texts), words.per_text(np.array(counts)[words.ids])

    def _parts_words(self, space: str) -> bool:
        return [
            piece
            for piece, _ in self._split(self._normalize(f"{space}a{space}b{space}"))
        ] == ["a", "b"]

    def _count(self, text: str) -> int:
        normalized = self._normalize(text)
        if self._has_added(text) or self._has_added(normalized):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        return sum(
            [
                1 if piece in self._whole else len(self._merge(piece))
                for piece, _ in self._split(normalized)
            ]
        )

"""Synthetic test text and plain Python reference implementations of operator logic."""

import random
import re

from tillscope.llm.corpus import WORD_PATTERN

TABLES = ("documents", "pages", "benchmark", "labels")
_SYLLABLES = [
    "ba",
    "ker",
    "mo",
    "lin",
    "tu",
    "sta",
    "re",
    "pol",
    "vi",
    "dan",
    "gé",
    "fu",
    "sho",
    "wen",
    "zi",
    "qua",
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "a"]
# Null, empty, whitespace-only, a single word, unusual separators, non-BMP characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "a\u00a0b\u2003c\x1cd\x85e\x00f",
    "𝒳 😀\nİß ΟΔΟΣ\r\n",
    "x" * 300_000,
]


def generate_text(seed: int, num_words: int, words_per_line: int = 25) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    lines = (
        " ".join(generate_word() for _ in range(min(words_per_line, remaining)))
        for remaining in range(num_words, 0, -words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def add_typos(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abé𝒳"
) -> str:
    """Corrupt the text with random edits, each inserting, deleting or substituting one character."""
    for _ in range(num_edits):
        position, (inserted, deleted) = rng.randrange(len(text) + 1), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * inserted
            + text[position + deleted :]
        )
    return text


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")

"""Character classes whose frequencies distinguish prose from all-caps text, tables, markup and noise."""

import unicodedata

import numpy as np
import pyarrow as pa

from tillscope.llm.texts import CharacterMap, count_by_group

# Classes are defined by explicit characters, which take precedence, or by Unicode category prefix.
_CHARS_BY_CLASS = {
    "space": " \t\n\v\f\r",
    "vowel": "aeiou",
    "pause": ".,;:",
    "exclamation": "!?",
    "symbol": "#*$%&|<>",
}
_UNICODE_CATEGORIES_BY_CLASS = {
    "lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "caseless": ("L", "M"),
    "digit": ("N",),
    "sign": ("P", "S"),
}
CHAR_CLASSES = (*_CHARS_BY_CLASS, *_UNICODE_CATEGORIES_BY_CLASS, "other")
# Vowels, spacing and punctuation vary between scripts, but the totals of these merged classes vary little.
_SCRIPT_NEUTRAL_CLASS_MAP = {
    "space": "lower",
    "vowel": "lower",
    "caseless": "lower",
    "sign": "pause",
}


class CharClassCounter:
    """Counts the characters in each text by class."""

    def __init__(self):
        self._classes = CharacterMap(_get_class_index)

    def histograms(self, texts: pa.Array) -> np.ndarray:
        """Return a count matrix with one row per text and one column per entry in ``CHAR_CLASSES``."""
        class_ids, lengths = self._classes.apply(texts)
        return count_by_group(
            np.repeat(np.arange(len(texts)), lengths),
            class_ids,
            len(texts),
            len(CHAR_CLASSES),
        )


class ScriptDetector:
    """Detects a text's dominant script from the first word of each letter's Unicode name."""

    def __init__(self):
        self._numbers = {"": 0}
        self._scripts = CharacterMap(self._number_of)

    def scripts(self, texts: pa.Array) -> np.ndarray:
        """Return the dominant script of each text, or an empty string if it has no letters."""
        script_ids, lengths = self._scripts.apply(texts)
        counts = count_by_group(
            np.repeat(np.arange(len(texts)), lengths),
            script_ids,
            len(texts),
            len(self._numbers),
        )
        counts[:, 0] = 0
        names = np.array(list(self._numbers), object)
        order = names.argsort()
        return names[order][counts[:, order].argmax(axis=1)]

    def _number_of(self, character: str) -> int:
        script = (
            unicodedata.name(character, "").partition(" ")[0]
            if character.isalpha()
            else ""
        )
        return self._numbers.setdefault(script, len(self._numbers))


def merge_script_dependent_classes(histograms: np.ndarray) -> np.ndarray:
    """Merge the script-dependent classes in counts or proportions over ``CHAR_CLASSES``."""
    return (
        histograms
        @ np.eye(len(CHAR_CLASSES), dtype=np.int64)[
            [
                CHAR_CLASSES.index(_SCRIPT_NEUTRAL_CLASS_MAP.get(name, name))
                for name in CHAR_CLASSES
            ]
        ]
    )


def _get_class_index(character: str) -> int:
    category = unicodedata.category(character)
    explicit_matches = [
        name for name, chars in _CHARS_BY_CLASS.items() if character in chars
    ]
    category_matches = [
        name
        for name, prefixes in _UNICODE_CATEGORIES_BY_CLASS.items()
        if category.startswith(prefixes)
    ]
    return CHAR_CLASSES.index([*explicit_matches, *category_matches, "other"][0])

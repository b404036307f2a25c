"""Count the characters in each text by category."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starlens.llm.texts import code_points


class CharacterCounts(NamedTuple):
    """Per-text counts for each character category. Uncased letters count as lowercase."""

    lower: np.ndarray
    upper: np.ndarray
    digit: np.ndarray
    stop: np.ndarray
    exclamation: np.ndarray
    pause: np.ndarray
    symbol: np.ndarray
    line_break: np.ndarray
    space: np.ndarray

    @property
    def visible(self) -> np.ndarray:
        return sum(self) - self.line_break - self.space


_PUNCTUATION_BY_KIND = {
    "stop": ".。…",
    "exclamation": "!?¡¿！？",
    "pause": ",;:'\"()-–—‘’“”«»、，",
    "line_break": "\n",
}


def count_characters(texts: pa.Array) -> CharacterCounts:
    codes, offsets = code_points(texts)
    fields = CharacterCounts._fields
    categories = np.bincount(codes)
    distinct_codes = np.flatnonzero(categories)
    categories[distinct_codes] = [
        fields.index(_classify_character(chr(c))) for c in distinct_codes
    ]
    bins = (
        np.repeat(np.arange(len(texts)) * len(fields), np.diff(offsets))
        + categories[codes]
    )
    counts = np.bincount(bins, minlength=len(texts) * len(fields))
    return CharacterCounts(*counts.reshape(-1, len(fields)).T)


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return `counts / totals`, treating 0 / 0 as 0."""
    return counts / np.maximum(totals, 1)


def _classify_character(character: str) -> str:
    for category, punctuation in _PUNCTUATION_BY_KIND.items():
        if character in punctuation:
            return category
    if character.isspace():
        return "space"
    if unicodedata.category(character)[0] in "LM":
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "symbol"

"""Tokenize texts into sequences of word hashes, ignoring case and punctuation."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import KarpRabin, get_string_buffers, sizes_to_offsets

_WORDS_PER_BATCH = 16_384
# Inclusive code point ranges of the Unicode blocks for Han ideographs.
_IDEOGRAPH_RANGES = ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
# Character classes. Adjacent characters belong to the same word only if both are _JOINS.
_SEPARATES, _STANDS_ALONE, _JOINS = range(3)


class Words(NamedTuple):
    """The words in a batch of texts. Positions are code point offsets from the batch start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray
    char_offsets: np.ndarray


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a character, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the offsets that delimit each text."""
    utf32_bytes = str(get_string_buffers(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class WordSplitter:
    """Tokenizes text into alphanumeric runs.

    Each Han ideograph is its own word, because ideographs are not delimited by spaces.
    """

    def __init__(self) -> None:
        char_classes = np.where(
            np.char.isalnum(all_characters()), _JOINS, _SEPARATES
        ).astype(np.uint8)
        for first, last in _IDEOGRAPH_RANGES:
            block = char_classes[first : last + 1]
            block[block == _JOINS] = _STANDS_ALONE
        self._kinds = char_classes
        self._hasher = KarpRabin()

    def split(self, texts: pa.Array) -> Words:
        """Lowercase and tokenize non-null texts, returning word hashes and positions."""
        codes, char_offsets = code_points(pc.utf8_lower(texts))
        char_classes = self._kinds[codes]
        in_word = char_classes != _SEPARATES
        is_joinable = char_classes == _JOINS
        continues_word = np.zeros(len(codes) + 1, bool)
        continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
        continues_word[char_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = np.empty(len(starts), np.uint64)
        for first_word in range(0, len(starts), _WORDS_PER_BATCH):
            batch = slice(first_word, first_word + _WORDS_PER_BATCH)
            start, end = starts[first_word], ends[batch][-1]
            hashes[batch] = self._hasher.stretches(
                codes[start:end], starts[batch] - start, ends[batch] - start
            )
        return Words(
            hashes, starts, ends, np.searchsorted(starts, char_offsets), char_offsets
        )

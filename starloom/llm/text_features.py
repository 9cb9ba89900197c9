"""Document features for classification: hashed words, hashed metadata and text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import list_offsets, offsets_to_segment_ids, run_offsets
from starloom.llm.words import Words, WordSplitter, all_characters, code_points

WORD_BUCKETS = 2**12
METADATA_BUCKETS = 2**8
NUM_BUCKETS = WORD_BUCKETS + METADATA_BUCKETS
NUM_STATISTICS = 13

_NUM_CHARACTER_CLASSES = 7
# Sort keys pack the text index into the high bits and a truncated word hash into the low bits.
_HASH_BITS = 40


class Features(NamedTuple):
    """Sparse hashed features in CSR layout, plus one dense row of ``statistics`` per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    statistics: np.ndarray


class Featuriser:
    """Encodes a full, untruncated text as at most ``NUM_BUCKETS + NUM_STATISTICS`` features."""

    def __init__(self) -> None:
        self._splitter = WordSplitter()
        characters = all_characters()
        class_masks = [
            np.char.isupper(characters),
            np.char.isalpha(characters),
            np.char.isdigit(characters),
            characters == "\n",
            np.char.isspace(characters),
            (characters == ".") | (characters == ","),
        ]
        self._classes = np.select(
            class_masks, list(range(len(class_masks))), len(class_masks)
        ).astype(np.uint8)

    def describe(self, texts: pa.Array, metadata: pa.Array) -> Features:
        """Extract features from non-null texts, given one list of metadata hashes per text."""
        words = self._splitter.split(texts)
        text_ids = offsets_to_segment_ids(words.word_offsets)
        word_buckets = (words.hashes >> 32).astype(np.int64) % WORD_BUCKETS
        metadata_buckets = (
            WORD_BUCKETS + metadata.flatten().to_numpy() % METADATA_BUCKETS
        )
        metadata_keys = (
            offsets_to_segment_ids(list_offsets(metadata)) * NUM_BUCKETS
            + metadata_buckets
        )
        keys, counts = _count_by_key(
            np.concatenate([text_ids * NUM_BUCKETS + word_buckets, metadata_keys])
        )
        row_ids, buckets = np.divmod(keys, NUM_BUCKETS)
        # Taking the square root of term frequencies L2-normalizes each text's word features.
        term_frequencies = counts / np.maximum(np.diff(words.word_offsets), 1)[row_ids]
        values = np.where(buckets < WORD_BUCKETS, np.sqrt(term_frequencies), 1).astype(
            np.float32
        )
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        columns = [self._character_shares(texts), *_word_statistics(words, text_ids)]
        statistics = np.column_stack(columns)
        return Features(buckets.astype(np.int16), values, offsets, statistics)

    def _character_shares(self, texts: pa.Array) -> np.ndarray:
        codes, offsets = code_points(texts)
        classes_per_text = np.split(self._classes[codes], offsets[1:-1])
        counts = np.array(
            [
                np.bincount(classes, minlength=_NUM_CHARACTER_CLASSES)
                for classes in classes_per_text
            ]
        )
        return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _word_statistics(words: Words, text_ids: np.ndarray) -> list[np.ndarray]:
    """Compute per-text features for word count, mean word length, and word and trigram repeats."""
    word_counts = np.diff(words.word_offsets)
    divisor = np.maximum(word_counts, 1)

    def count_repeats(
        hashes: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _count_by_key(
            row_ids << _HASH_BITS | (hashes >> 64 - _HASH_BITS).astype(np.int64)
        )
        return keys >> _HASH_BITS, counts - 1.0

    def mean_per_word(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(word_counts)) / divisor

    row_ids, repeat_counts = count_repeats(words.hashes, text_ids)
    is_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = words.hashes[:-2] + 3 * words.hashes[1:-1] + 9 * words.hashes[2:]
    return [
        np.log1p(word_counts),
        1 / np.sqrt(divisor),
        np.log1p(mean_per_word(text_ids, words.ends - words.starts)),
        mean_per_word(row_ids, repeat_counts),
        np.sqrt(mean_per_word(row_ids, repeat_counts**2) / divisor),
        mean_per_word(
            *count_repeats(trigram_hashes[is_same_text], text_ids[2:][is_same_text])
        ),
    ]

"""Batched byte-level BPE that encodes each distinct word only once.

A space after a non-whitespace character is a *split boundary*: no pre-token crosses it, and the two
sides are tokenized independently. In this module, a word is the segment between two boundaries.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    list_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# The pre-tokenization regex of byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_ENDS_WORD = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)
# Merging by rank is faster for typical words, but quadratic in word length.
_LONG_WORD_BYTES = 1000


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition and the bytes of its non-special tokens, ordered by id."""

    definition: str
    tokens: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE ``tokenizers`` file, by default from ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_ranked_byte_bpe(config):
            raise ValueError(
                f"{file} is not a plain byte-level BPE with ids in merge order"
            )
        # The file stores printable bytes as is and maps the rest to code points from U+0100.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        ordinary_tokens = sorted(ids, key=ids.get)[: 256 + len(merges)]
        return cls(
            definition,
            [
                token.translate(unicode_to_byte).encode("latin-1")
                for token in ordinary_tokens
            ],
        )


def _is_ranked_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


class _PreTokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words, with the token ids of each distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    distinct: pa.Array
    ids: np.ndarray
    id_offsets: np.ndarray


class Encoder:
    """BPE encoder that matches ``tokenizers`` when special tokens are treated as plain text."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self._by_rank = tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._definition = vocabulary.definition
        self._by_merges = None
        data, offsets = get_string_buffers(pa.array(vocabulary.tokens))
        is_char_start = data & 0xC0 != 0x80
        self._token_bytes = np.diff(offsets)
        self._token_chars = np.add.reduceat(is_char_start, offsets[:-1], dtype=np.int32)
        self._starts_inside = ~is_char_start[offsets[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        pre_tokenized = self._split(texts)
        data, offsets = get_string_buffers(
            to_binary_array(pre_tokenized.ids, pre_tokenized.id_offsets).take(
                pre_tokenized.words
            )
        )
        return data.view(np.uint32), offsets[pre_tokenized.word_offsets] // 4

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of (code point count, token count) per word, and per-text offsets."""
        pre_tokenized = self._split(texts)
        char_counts = pc.utf8_length(
            pre_tokenized.distinct.view(pa.string())
        ).to_numpy()
        sizes = np.column_stack(
            [char_counts, np.diff(pre_tokenized.id_offsets)]
        ).astype(np.int32)
        return sizes.take(pre_tokenized.words, axis=0), pre_tokenized.word_offsets

    def mask(self, ids: np.ndarray, offsets: np.ndarray, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap any code point span of their text."""
        char_offsets = sizes_to_offsets(self._token_chars[ids])
        text_indices = offsets_to_segment_ids(list_offsets(spans))
        flat_spans = spans.flatten()
        text_starts = char_offsets[offsets[text_indices]]
        text_ends = char_offsets[offsets[text_indices + 1]]
        starts, ends = (
            text_starts
            + np.clip(
                pc.struct_field(flat_spans, field).fill_null(0).to_numpy(),
                0,
                text_ends - text_starts,
            )
            for field in ("start", "end")
        )
        starts, ends = starts[starts < ends], ends[starts < ends]
        deltas = np.zeros(len(ids) + 1, np.int32)
        np.add.at(deltas, np.searchsorted(char_offsets[1:], starts, "right"), 1)
        np.add.at(
            deltas,
            np.searchsorted(char_offsets[:-1] - self._starts_inside[ids], ends),
            -1,
        )
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def _split(self, texts: pa.Array) -> _PreTokenizedTexts:
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_split_boundary(data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary)
        word_offsets = np.searchsorted(boundaries, offsets)
        return _PreTokenizedTexts(
            words.indices.to_numpy(), word_offsets, words.dictionary, *encoded
        )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words, using one call per run of words separated by split boundaries."""
        data, offsets = get_string_buffers(words)
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        inner_offsets = offsets[1:-1]
        is_run_boundary = np.ones(len(offsets), bool)
        is_run_boundary[1:-1] = (
            ~_is_split_boundary(data[inner_offsets - 1], data[inner_offsets])
            | is_long[1:]
            | is_long[:-1]
        )
        run_boundaries = np.flatnonzero(is_run_boundary)
        encoded_runs = [np.zeros(0, np.uint32)]
        for start, stop in zip(run_boundaries, run_boundaries[1:]):
            text = str(data[offsets[start] : offsets[stop]], "utf-8")
            encode = (
                self._encode_long if is_long[start] else self._by_rank.encode_to_numpy
            )
            encoded_runs.append(encode(text))
        ids = np.concatenate(encoded_runs)
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_long(self, word: str) -> np.ndarray:
        if self._by_merges is None:
            self._by_merges = Tokenizer.from_str(self._definition)
            self._by_merges.encode_special_tokens = True
        return np.array(
            self._by_merges.encode(word, add_special_tokens=False).ids, np.uint32
        )


def _is_split_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return (next_bytes == ord(" ")) & _ENDS_WORD[prev_bytes]

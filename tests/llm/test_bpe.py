"""Tests that encoding each distinct word once gives the same token IDs as encoding whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.bpe import Vocabulary

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "梅",
    "7",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]) | st.text(max_size=3)).map(
    "".join
)
SPAN = st.fixed_dictionaries({"start": st.integers(-2, 30), "end": st.integers(-2, 30)})
SPAN_LISTS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@given(st.lists(TEXTS))
def test_token_ids_match_reference_tokenizer(encoder, tokenize, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [tokenize(text).ids for text in texts]


@pytest.mark.parametrize("unit", ["a", " ", "\n", "é梅"])
def test_very_long_word_matches_reference_tokenizer(encoder, tokenize, unit):
    text = f"before {unit * 200_000} after"
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenize(text).ids


@given(st.lists(st.tuples(TEXTS, st.none() | st.lists(SPAN, max_size=3)), min_size=1))
def test_mask_marks_tokens_overlapping_spans(encoder, tokenize, rows):
    texts, spans = zip(*rows)
    mask = encoder.mask(*encoder.encode(pa.array(texts)), pa.array(spans, SPAN_LISTS))
    assert mask.tolist() == [
        any(
            max(start, span["start"]) < min(end, span["end"])
            for span in row_spans or ()
        )
        for text, row_spans in rows
        for start, end in tokenize(text).offsets
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

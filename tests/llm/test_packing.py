"""Tests that sequence packing preserves all tokens, respects capacity limits and keeps padding low."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from starloom.llm.queries import chat_samples, packed_pieces
from tests.compare import get_physical_plan
from tests.llm.samples import documents, make_edge_case_documents, read_rows

LIMITS = st.integers(1, 12)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def sequences_of(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert [p.offset for p in sequence] == [
            0,
            *accumulate(p.length for p in sequence[:-1]),
        ]
    return list(sequences.values())


@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=30), min_size=1),
    st.builds(SequenceCapacity, LIMITS, LIMITS, LIMITS, st.none() | st.integers(0, 3)),
)
def test_packs_each_token_exactly_once_within_capacity(examples, capacity):
    offsets = sizes_to_offsets(np.array(list(map(len, examples))))
    mask = np.concatenate(examples)
    sequences = list(fill_sequences(offsets, mask, capacity))
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    assert [token for piece in pieces for token in range(*piece)] == list(
        range(len(mask))
    )
    assert set(offsets[:-1]) <= {start for start, _ in pieces}
    for sequence in sequences:
        assert 0 < len(sequence) <= capacity.segments
        assert sum(end - start for start, end in sequence) <= capacity.tokens
        assert (
            sum(mask[start:end].sum() for start, end in sequence)
            <= capacity.loss_tokens
        )
    for example, example_span in zip(examples, zip(offsets, offsets[1:])):
        fits = len(example) <= capacity.tokens and sum(example) <= capacity.loss_tokens
        assert example_span in pieces or not fits or capacity.max_padding is not None


def test_dot_product_heuristic_pairs_complementary_examples():
    # Packing by length alone would pair the two longest examples, leaving the others one sequence each.
    demands = [(50, 2), (50, 2), (45, 38), (45, 38)]
    mask = np.concatenate(
        [np.arange(n_tokens) < n_loss_tokens for n_tokens, n_loss_tokens in demands]
    )
    sequences = fill_sequences(
        sizes_to_offsets(np.array(demands)[:, 0]), mask, SequenceCapacity(100, 8, 40)
    )
    assert [[end - start for start, end in pieces] for pieces in sequences] == [
        [45, 50],
        [45, 50],
    ]


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, tokenize):
    rows = make_edge_case_documents()
    docs_df = documents(spark, rows)
    pieces_df = pack_examples(
        docs_df, vocabulary, SequenceCapacity(256, 4, 256), pool_bytes=999
    )
    actual = Counter()
    for sequence in assemble_sequences(pieces_df).collect():
        token_ids = iter(decode_token_ids(sequence.ids))
        assert len(sequence.segments) <= 4
        assert len(sequence.ids) // 4 == sum(sequence.loss_mask) <= 256
        for doc_id, start, length in sequence.segments:
            actual.update(
                (doc_id, position, next(token_ids))
                for position in range(start, start + length)
            )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*tokenize(text).ids, 0])
    )


def test_preserves_chat_loss_masks_under_loss_token_limit(
    spark, vocabulary, sample_dir
):
    sample_id = F.xxhash64("conv_id", "perspective")
    samples_df = chat_samples(spark, sample_dir).withColumn("doc_id", sample_id)
    pieces = pack_examples(
        samples_df, vocabulary, SequenceCapacity(4096, 3, 1500), "loss_spans"
    ).collect()
    for piece_group in sequences_of(pieces):
        assert (
            len(piece_group) <= 3
            and sum(piece.loss_tokens for piece in piece_group) <= 1500
        )
    for sample in samples_df.collect():
        piece_group = sorted(piece for piece in pieces if piece.doc_id == sample.doc_id)
        assert decode_token_ids(b"".join(piece.ids for piece in piece_group)) == [
            *sample.input_ids,
            0,
        ]
        assert list(b"".join(piece.loss_mask for piece in piece_group)) == [
            *sample.loss_mask,
            0,
        ]


def test_packed_pieces_packs_sample_corpus_densely_without_shuffle(
    spark, corpus_dir, tokenize
):
    packed_df = packed_pieces(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(packed_df)
    tokens_by_doc = {
        row[0]: [*tokenize(row[1]).ids, 0] for row in read_rows(corpus_dir, "documents")
    }
    pieces = sorted(packed_df.collect())
    doc_offsets = Counter()
    for doc_id, start, length, checksum, total_tokens, *_ in pieces:
        assert (start, total_tokens) == (
            doc_offsets[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences_of(pieces)
    ]
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.99 * 1024

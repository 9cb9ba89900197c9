"""Tests for suffix array substring deduplication against a brute-force sliding window count."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.queries import repeated_passages
from starloom.llm.repeats import remove_repeated_substrings
from starloom.llm.suffixes import PaddedStrings
from tests.compare import assert_rows
from tests.llm.samples import documents, make_edge_case_documents, prose, read_rows


def brute_force_repeats(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    hashes = [
        [hash(t[start : start + length]) for start in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for window_hashes in hashes for window_hash in window_hashes
    )
    for row, text, window_hashes in zip(rows, texts, hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(window_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield row[0], len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, length))


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes), min_size=1)
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    lengths = np.array([len(string) for string in strings])
    matrix = PaddedStrings(
        np.frombuffer(b"".join(strings), np.uint8),
        sizes_to_offsets(lengths)[:-1],
        lengths,
    )
    order = matrix.order()
    assert [strings[index] for index in order] == sorted(strings)
    for a, b, lcp_length in zip(order, order[1:], matrix.shared(order[:-1], order[1:])):
        is_match, run = next(
            groupby(map(int.__eq__, strings[a], strings[b])), (False, ())
        )
        assert lcp_length == is_match * len(list(run))


def test_handles_passages_near_length_threshold_and_edge_cases(spark):
    rng = Random(2)
    rows = make_edge_case_documents()
    for size in (399, 400, 401, 655, 656, 1000):
        passage = "".join(rng.choices("abcdefgh", k=size))
        rows += [
            (size, f"{prose(rng, 99)}{delimiter}{passage}{delimiter}{prose(rng, 9)}")
            for delimiter in "12"
        ]
    short_passage = prose(rng, 50)
    rows += [
        (1, short_passage),
        (2, short_passage),
        (3, short_passage + short_passage[::-1]),
        (4, "ha " * 134),
        (5, "ho " * 135),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [2, 9, 40])
def test_finds_all_repeats_across_bucket_boundaries(spark, length):
    rng = Random(length)
    patterns = [
        "".join(rng.choices("a\x00é", k=rng.randint(1, length))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(patterns, k=rng.randint(0, 7))) for _ in range(120)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "qr", "ab" * 99])), length, bucket_suffixes=60
    )


def test_handles_frequent_passage_spanning_multiple_buckets(cluster_like):
    rng = Random(3)
    passage = prose(rng, 55)[:330]
    fillers = [prose(rng, 30) for _ in range(200)]
    texts = [rng.choice(fillers) + passage + rng.choice(fillers) for _ in range(150)]
    texts += [prose(rng, 90)] * 80
    assert_matches_brute_force(
        cluster_like, list(enumerate(texts)), 400, bucket_suffixes=70
    )


def test_repeated_passages_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_rows(sample_dir, "documents"), 400
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(repeated_passages(spark, sample_dir), expected)

"""Tests for greedy string tiling and order-independent benchmark contamination detection."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import decontamination
from starloom.llm.arrays import KarpRabin
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.queries import benchmark_leaks
from starloom.llm.tiling import greedy_tiles
from tests.compare import assert_rows
from tests.llm.samples import (
    documents,
    make_corpus_df,
    make_edge_case_documents,
    prose,
    read_rows,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(p, t):
        pairs = zip([*pattern[p:], "end"], [*text[t:], "stop"])
        return p, t, next(length for length, (a, b) in enumerate(pairs) if a != b)

    while True:
        matches = (
            match_at(p, t) for p in range(len(pattern)) for t in range(len(text))
        )
        p, t, length = max(matches, key=lambda tile: tile[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = ["end"] * length, [
            "stop"
        ] * length


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_karp_rabin_tiling_matches_reference(pattern, text, min_match):
    arrays = (np.array(tokens, np.uint64) for tokens in (pattern, text))
    assert greedy_tiles(*arrays, min_match, KarpRabin()) == reference_greedy_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_seeding_and_filtering_have_no_false_negatives(
    cluster_like, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", filter_words)
    rng = Random(7)
    items = [
        list("abcab") * rng.randint(0, 1) + rng.choices("abcde", k=9) for _ in range(15)
    ]
    texts = [rng.choices("abcdef", k=rng.randint(0, 60)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, text, 3)) / len(item)
            for item in items
        ]
        n_items = sum(coverage >= 0.6 for coverage in coverages)
        top_match = (
            (coverages.index(max(coverages)), max(coverages)) if n_items else (None, 0)
        )
        expected.append((doc_id, n_items, *top_match))
    assert 5 < sum(row[1] > 0 for row in expected) < 55

    docs_df = documents(cluster_like, enumerate(map(" ".join, texts)))
    benchmark_df = make_corpus_df(
        cluster_like, "benchmark", enumerate(map(" ".join, items))
    )
    result_df = find_contamination(docs_df, benchmark_df, min_match=3, min_coverage=0.6)
    assert_rows(result_df.select("doc_id", "n_items", "item_id", "coverage"), expected)


def test_flags_reordered_passages_but_not_edge_case_documents(spark):
    rng = Random(8)
    first, second, third, filler = (prose(rng, 8) for _ in range(4))
    item = (4, f"{first}. {second}, {third}?")
    benchmark_df = make_corpus_df(
        spark, "benchmark", [item, item, (None, None), (5, ""), (6, "one")]
    )
    reordered_text = f"梅 {third.upper()}\n{filler} ({first}) {filler} - {second}"
    clean_rows = [(2, f"{first} {filler} {first} {first}"), *make_edge_case_documents()]
    docs_df = documents(spark, [(1, reordered_text), *clean_rows])

    results = find_contamination(docs_df, benchmark_df).collect()
    assert len(results) == 1 + len(clean_rows)
    (contaminated_row,) = [row for row in results if row.contaminated]
    assert contaminated_row[:5] == (1, True, 1, 4, 1.0)
    assert [reordered_text[start:end] for start, end in contaminated_row.tiles] == [
        third.upper(),
        first,
        second,
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_handles_document_containing_entire_benchmark(spark):
    rng = Random(9)
    items = [
        (item_id, f"Which of the following is true of {prose(rng, 33)}")
        for item_id in range(5000)
    ]
    benchmark_text = "\n".join(text for _, text in items)
    docs_df = documents(
        spark, [(1, benchmark_text), (1, benchmark_text), (2, items[7][1])]
    )
    result_df = find_contamination(docs_df, make_corpus_df(spark, "benchmark", items))
    assert_rows(
        result_df.select("doc_id", "n_items", "item_id"),
        [(1, 5000, 0)] * 2 + [(2, 1, 7)],
    )


def test_detects_chinese_and_japanese_items_without_spaces(spark):
    # The questions are synthetic test data.
    story = "小明有12个苹果他给了妹妹五个"
    question = "请问他现在还剩下几个苹果"
    japanese = "りんごが三つあります全部でいくらですか"
    benchmark_df = make_corpus_df(
        spark, "benchmark", [(1, f"{story}，{question}？"), (2, japanese)]
    )
    texts = [
        f"作业{question}因为{story}答案",
        f"問題{japanese}答え",
        "妹妹现在有几个苹果请问小明",
    ]
    results = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    tiles = {
        row.doc_id: [texts[row.doc_id][slice(*tile)] for tile in row.tiles]
        for row in results
    }
    assert tiles == {0: [question, story], 1: [japanese], 2: []}


def test_benchmark_leaks_flags_contaminated_sample_documents(spark, corpus_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(text) for _, text in read_rows(corpus_dir, "benchmark")]
    texts = {
        row[0]: normalize_text(row[1]) for row in read_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated"), expected
    )

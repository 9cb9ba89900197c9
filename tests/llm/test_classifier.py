"""Tests for the factorisation machine's numerical correctness and held-out accuracy."""

from __future__ import annotations

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.classifier import score_quality, train_quality_model
from starloom.llm.factorisation import FactorisationMachine, SparseRows
from starloom.llm.queries import quality_scores
from tests.compare import values
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    write_corpus,
)


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 9, (3, 9)))
    )
    sizes = np.array([1, 4, 9, 2])
    features = np.concatenate([rng.permutation(9)[:size] for size in sizes])
    return model, SparseRows(
        features, rng.normal(size=len(features)), sizes_to_offsets(sizes)
    )


def test_log_odds_match_naive_pairwise_sum(machine_and_rows):
    model, rows = machine_and_rows
    for row_index, actual in enumerate(model.log_odds(rows)[0]):
        entries = list(zip(*rows.take(np.array([row_index]))[:2]))
        linear_term = sum(model.weights[i] * x for i, x in entries)
        factors = model.factors.T
        pairwise_term = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert actual == pytest.approx(model.bias[0] + linear_term + pairwise_term)


def test_gradients_match_finite_differences(machine_and_rows):
    model, rows = machine_and_rows
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * model.log_odds(rows)[0]).mean()

    for param, grad in zip(model, model.gradients(rows, labels)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_learns_interaction_between_words_and_metadata(spark):
    rng = Random(11)
    rows = [
        (
            doc_id,
            f"{prose(rng, 3)} {rng.choice(['north', 'south'])}",
            rng.choice(["en", None]),
        )
        for doc_id in range(1500)
    ]
    true_labels = {
        doc_id: int(("north" in text) == (lang is None)) for doc_id, text, lang in rows
    }
    labels = spark.createDataFrame(
        list(true_labels.items())[:1200], "doc_id BIGINT, label INT"
    )
    docs = documents(spark, rows)
    model = train_quality_model(docs, labels, ["lang"], max_examples=1000)
    scores = score_quality(docs.filter("doc_id >= 1200"), model, ["doc_id"]).collect()
    assert (
        np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])
        > 0.95
    )


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    docs = documents(spark, make_edge_case_documents())
    label_rows = [
        (900, 1),
        (900, 0),
        (901, 1),
        (800, 0),
        (801, None),
        (None, 1),
        (77, 1),
        (-5, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, label INT")
    scores = score_quality(
        docs, train_quality_model(docs, labels, steps=50), ["text"]
    ).collect()
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({(text or "", score) for text, score in scores}) == len(
        {t or "" for t, _ in scores}
    )
    untrained_model = train_quality_model(docs, labels.limit(0))
    assert set(values(score_quality(docs, untrained_model, ["doc_id"]), "score")) == {
        0.5
    }


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, tmp_path):
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(corpus_dir, "labels")
    }
    scores = sorted(quality_scores(spark, corpus_dir).collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scores
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        hits = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(hits) > 0.9

    flipped = true_labels | {
        row.doc_id: 1 - true_labels[row.doc_id] for row in held_out_rows
    }
    text_only_docs = [row[:2] for row in read_rows(corpus_dir, "documents")]
    modified_dir = write_corpus(
        tmp_path, documents=text_only_docs[::-1], labels=flipped.items()
    )
    assert sorted(quality_scores(spark, modified_dir).collect()) == scores

"""Tests for text quality metrics and Bayesian host-level filtering."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.queries import rule_verdicts
from starloom.llm.rules import (
    apply_quality_rules,
    estimate_beta_prior,
    compute_text_metrics,
)
from starloom.statements import build_statement
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.samples import documents, make_edge_case_documents, prose, write_corpus


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "a a a",
        "a a a a",
        "x y z é#<\n \n \nx y z\nx y z\nx y z\r",
        "a b\x0bc",
    ]
    metrics_df = compute_text_metrics(
        documents(spark, enumerate(texts)), F.col("source")
    ).drop("host")
    assert_rows(
        metrics_df,
        [
            (0, 0, 0, 0, 0, 0, 0),
            (1, 3, 3, 0, 1, 0, 0),
            (2, 4, 4, 0, 1, 0, 4),
            (3, 13, 15, 2, 4, 1, 12),
            (4, 2, 4, 0, 1, 0, 0),
        ],
    )
    assert "Python" not in get_physical_plan(
        metrics_df
    ) and "InArrow" not in get_physical_plan(metrics_df)


def test_rule_verdicts_matches_reference_sql(spark, cluster_like, corpus_dir, tmp_path):
    rng = Random(9)
    rows = [
        (*row, None, rng.choice(["a", "b", None])) for row in make_edge_case_documents()
    ]
    edge_case_dir = write_corpus(tmp_path, documents=rows)
    for session, source_dir in ((spark, corpus_dir), (cluster_like, edge_case_dir)):
        result_df = rule_verdicts(session, source_dir)
        assert assert_matches_sql(
            result_df, build_statement("rule_verdicts"), source_dir
        )


def test_estimate_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, 5000))
    host_stats = pa.table({"documents": doc_counts, "failures": failures})
    assert estimate_beta_prior(spark.createDataFrame(host_stats)) == pytest.approx(
        (2, 8), rel=0.1
    )


def test_drops_spam_host_but_keeps_valid_pages_from_small_host(cluster_like):
    rng = Random(10)
    page_counts = {f"site{n}": (18, 2) for n in range(30)} | {
        "spam": (10, 290),
        "small": (1, 2),
    }
    page_counts[None] = (1, 30)
    rows = [
        (0, text, None, host)
        for host, (n_passing, n_failing) in page_counts.items()
        for text in [prose(rng, 60)] * n_passing + ["buy now"] * n_failing
    ]
    result_df = apply_quality_rules(documents(cluster_like, rows), F.col("source"))
    expected = [
        (host, n_passing)
        for host, (n_passing, _) in page_counts.items()
        if host != "spam"
    ]
    assert_rows(result_df.filter("kept").groupBy("host").count(), expected)
    assert result_df.count() == len(rows)

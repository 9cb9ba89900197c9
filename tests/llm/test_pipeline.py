"""Tests for the corpus pipeline stages and jobs, including edge-case and empty inputs."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm.__main__ import main
from starloom.llm.corpus import stored
from starloom.llm.queries import JOBS
from starloom.sources.scratch import get_checkpoint_dir
from tests.compare import values
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    write_corpus,
)


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_pipeline_removes_low_quality_text_duplicates_contamination_and_secrets(
    spark, vocabulary, tmp_path
):
    rng = Random(15)
    clean_docs = {doc_id: prose(rng, rng.randint(60, 900)) for doc_id in range(150)}
    # The low-quality documents and the secret token are synthetic test data.
    low_quality_docs = {
        doc_id: prose(rng, 80).upper().replace(" ", "!!$ ")
        for doc_id in range(200, 240)
    }
    benchmark_item = prose(rng, 30)
    secret_template = prose(rng, 400) + ' token = "{}" end'
    injected_docs = {
        300: clean_docs[3],
        301: clean_docs[4].replace(" ", "  ", 3).capitalize(),
        302: f"{prose(rng, 200)} {benchmark_item} {prose(rng, 50)}",
        303: secret_template.format("3fa9c1d07be24658a0c9e1f7b3d5264890acbe17"),
    }
    source_dir = write_corpus(
        tmp_path,
        documents=(clean_docs | low_quality_docs | injected_docs).items(),
        labels=[
            (doc_id, int(doc_id in clean_docs))
            for doc_id in clean_docs | low_quality_docs
            if doc_id % 2
        ],
        benchmark=[(1, benchmark_item)],
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    texts = {}
    existing_checkpoints = set(checkpoint_dir.rglob("_SUCCESS"))
    for piece in sorted(corpus_pipeline.run(spark, source_dir).collect()):
        text_bytes = b"".join(
            vocabulary.tokens[token_id] for token_id in np.frombuffer(piece.ids, "<u4")
        )
        texts[piece.doc_id] = texts.get(piece.doc_id, b"") + text_bytes
    expected = clean_docs | {303: secret_template.format("[SECRET]")}
    assert texts == {
        doc_id: text.encode() + vocabulary.tokens[0]
        for doc_id, text in expected.items()
    }
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_checkpoints) == 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, stage):
    rows = make_edge_case_documents()
    result_df = stored(
        stage(spark, documents(spark, rows), write_corpus(tmp_path)), name
    )
    assert (
        result_df.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
    )
    # Deduplication drops three extra texts with no words and one repeated row.
    n_duplicates = 4 if stage is corpus_pipeline.keep_one_of_near_copies else 0
    output_rows = [row[:2] for row in result_df.collect()]
    assert len(output_rows) == len(rows) - n_duplicates and set(output_rows) <= set(
        rows
    )


def test_quality_classifier_matches_sample_labels(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    retained_ids = set(
        values(
            corpus_pipeline.keep_good_documents(spark, docs_df, corpus_dir), "doc_id"
        )
    )
    is_correct = [
        (doc_id in retained_ids) == quality
        for doc_id, quality, _ in read_rows(corpus_dir, "labels")
    ]
    assert np.mean(is_correct) > 0.99


def test_cli_writes_job_output(spark, tmp_path):
    source_dir = write_corpus(tmp_path, pages=[(1, None, "<p>Hello")])
    main(["page_texts", source_dir, str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).collect() == [
        (1, None, "Hello", 5)
    ]

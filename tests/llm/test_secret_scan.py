"""Tests for secret detection, false positive filtering and redaction. All credentials are fake."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.__main__ import main
from starloom.llm.secret_examples import generate_synthetic_findings
from starloom.llm.secret_scan import REDACTION, scan_secrets, train_secret_forest
from tests.compare import assert_rows, get_physical_plan
from tests.llm.samples import documents, make_edge_case_documents, write_corpus

# These and all values below are synthetic test data.
HEX = "3fa9c1d07be24658a0c9e1f7b3d5264890acbe17"
NOISE = "q7ZtX2mK9vLp4RwB8nYc3HdJ6sFg1TaE5uVo"
SECRETS = [
    ('so the token = "{}" was set', HEX),
    ('TOKEN = "{}"!!', HEX.upper()),
    ("log in with {} and wait", "AKIA" + NOISE[:16].upper()),
    ("é梅 use {}.", "ghp_" + NOISE),
    ("export API_KEY={}\n", NOISE),
    ("Authorization: Bearer {}", f"eyJ{NOISE}.eyJ{NOISE[::-1]}.{NOISE}"),
    ("db_password: '{}'", "Winter2291!"),
    ("db_password: {}\nport: 5432", "Winter2291!"),
    ("password = {}", "x8Kq2LmZ7p"),
    ("database_password: {}", "Winter2291!"),
    ("PASSWORD        =\t{}", "x8Kq2LmZ7p"),
    ("use pwd:{}, then wait", "x8K&q2;LmZ7p"),
    ("auth: postgres://admin:{}@db.invalid/shop", "x8Kq2LmZ7p"),
    ("postgres://admin:{}@db.invalid/shop", "x8Kq2LmZ7p"),
    (
        "{}\n",
        f"-----BEGIN RSA PRIVATE KEY-----\n{NOISE * 9}\n-----END RSA PRIVATE KEY-----",
    ),
    ("{}\n", f"-----BEGIN PRIVATE KEY-----\n{NOISE * 900}\n-----END PRIVATE KEY-----"),
    (
        "{}\nand the rest is lost",
        f"-----BEGIN EC PRIVATE KEY-----\n{NOISE}\n{NOISE[::-1]}",
    ),
    ('"pem": "{}...', f"-----BEGIN PRIVATE KEY-----\\n{NOISE}\\n{NOISE[::-1]}"),
    (
        "{}",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n{NOISE}\n-----END PGP PRIVATE KEY BLOCK-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX} last week",
    "request_id=123e4567-e89b-42d3-a456-556642440000",
    'api_key = "your_api_key_here"',
    "class AbstractConnectionFactoryManager extends",
    "see /usr/local/share/applications for more",
    "the internationalisation of it, order 4485123498761234 and",
    f'token = "{REDACTION}"',
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def scan(spark, forest, rows):
    return scan_secrets(documents(spark, rows), forest, F.col("source"))


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    holdout_df = generate_synthetic_findings(spark, per_kind=700).exceptAll(
        generate_synthetic_findings(spark)
    )
    accuracy = holdout_df.selectExpr(
        f"avg(int(({forest.score()} >= 0.5) = is_secret))"
    ).first()[0]
    assert accuracy > 0.97


def test_redacts_secret_assignments_in_full_text(spark, forest):
    holdout_df = generate_synthetic_findings(spark, per_kind=700).exceptAll(
        generate_synthetic_findings(spark)
    )
    texts_df = holdout_df.filter("is_secret AND before RLIKE '[:=] ?$'").selectExpr(
        "path", "before", "after", "concat(before, candidate, after) AS text"
    )
    is_redacted = F.col("redacted") == F.concat("before", F.lit(REDACTION), "after")
    scanned_df = scan_secrets(texts_df, forest, F.col("path"))
    assert scanned_df.agg(F.avg(is_redacted.cast("int"))).first()[0] > 0.97


def test_does_not_redact_words_or_code_after_credential_keywords(spark, forest):
    texts = ["password: required", "token: string", "The key: Patience.", "key = value"]
    texts += [
        "token = get_token()",
        "password = self.password",
        "key = items[0]",
        "auth: false",
    ]
    result_df = scan(spark, forest, enumerate(texts)).select("doc_id", "redacted")
    assert_rows(result_df, list(enumerate(texts)))


def test_secrets_are_located_and_redacted(spark, forest):
    rows = [
        (doc_id, template.format(secret))
        for doc_id, (template, secret) in enumerate(SECRETS)
    ]
    for row in scan(spark, forest, rows).collect():
        template, secret = SECRETS[row.doc_id]
        assert [row.text[f.start : f.end] for f in row.findings if f.is_secret] == [
            secret
        ]
        assert row.redacted == template.format(REDACTION)


def test_non_secrets_are_candidates_but_not_redacted(spark, forest):
    for row in scan(spark, forest, enumerate(NON_SECRETS)).collect():
        assert row.findings and row.redacted == row.text


def test_weak_password_classification_depends_on_path(spark, forest):
    paths = ("deploy/.env", "tests/test_db.py")
    rows = [(1, 'password = "Window77!"', None, path) for path in paths]
    result_df = scan(spark, forest, rows).selectExpr("source", "findings[0].is_secret")
    assert_rows(result_df, [("deploy/.env", True), ("tests/test_db.py", False)])


def test_handles_edge_cases_and_document_with_many_secrets(spark, forest):
    assert_rows(
        scan(spark, forest, make_edge_case_documents()).select("doc_id", "redacted"),
        make_edge_case_documents(),
    )
    (row,) = scan(spark, forest, [(1, f'é token = "{HEX}"\n' * 5000)]).collect()
    assert [row.text[finding.start : finding.end] for finding in row.findings] == [
        HEX
    ] * 5000
    assert HEX not in row.redacted


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], True), ([None], True), ([False], False)]
)
def test_single_custom_label_overrides_default_prediction(spark, labels, verdict):
    schema = (
        "path STRING, before STRING, candidate STRING, after STRING, is_secret BOOLEAN"
    )
    labels_df = spark.createDataFrame(
        [(None, None, HEX, None, label) for label in labels], schema
    )
    result_df = scan(spark, train_secret_forest(labels_df), [(1, f'token = "{HEX}"')])
    assert_rows(result_df.selectExpr("findings[0].is_secret"), [(verdict,)])


def test_training_on_reviewed_findings_suppresses_new_false_positives(
    spark, forest, tmp_path
):
    non_secret = "log in with hf_" + NOISE
    secret = f'token = "{HEX}"'
    rows = [
        (1, non_secret, None, "fixtures/login.txt"),
        (2, secret, None, "deploy/.env"),
    ]
    assert all(row.findings[0].is_secret for row in scan(spark, forest, rows).collect())
    reviewed_dir = str(tmp_path / "reviewed")
    output_dir = str(tmp_path / "scanned")
    spark.range(1500).selectExpr(
        "false AS is_secret",
        "concat('hf_', left(translate(base64(unhex(sha2(string(id), 256))), '+/', 'aB'), 36))"
        " AS candidate",
        "'fixtures/login.txt' AS path",
        "'log in with ' AS before",
        "'' AS after",
    ).write.parquet(reviewed_dir)
    source_dir = write_corpus(tmp_path, documents=rows)
    main(["secret_findings", source_dir, output_dir, "--reviewed", reviewed_dir])
    assert_rows(
        spark.read.parquet(output_dir).select("doc_id", "n_secrets"), [(1, 0), (2, 1)]
    )


def test_does_not_redact_repeated_pem_headers_without_keys(spark, forest):
    text = (
        "-----BEGIN PRIVATE KEY----- is how one starts. " * 20_000 + "a - b " * 200_000
    )
    (row,) = scan(spark, forest, [(1, text)]).collect()
    assert row.redacted == text


def test_redacts_sample_corpus_without_shuffle_or_python_udfs(
    spark, forest, corpus_dir
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    scanned_df = scan_secrets(docs_df, forest, F.col("source"))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned_df))
    rows = scanned_df.collect()
    assert any(REDACTION in row.redacted for row in rows)
    assert all(
        row.redacted == re.sub(r"(?i)[0-9a-f]{40}", REDACTION, row.text) for row in rows
    )

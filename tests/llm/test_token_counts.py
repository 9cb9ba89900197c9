"""After any edits, the count tree matches the token count from re-encoding the full text."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from starloom.llm.queries import token_counts
from starloom.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from tests.compare import assert_rows
from tests.llm.samples import documents, make_edge_case_documents, prose, write_corpus
from tests.llm.test_bpe import PIECES


def random_edits(rng, text):
    offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
    spans = [
        (start, rng.choice([start, end]))
        for start, end in zip(offsets[::2], offsets[1::2])
    ]
    return [
        (*span, "".join(rng.choices(PIECES, k=rng.choice([0, 1, 3, 400]))))
        for span in spans
    ]


def test_counts_stay_exact_across_edit_batches(spark, vocabulary, tokenize):
    rng, rows, expected_texts = Random(12), [], {}
    for doc_id in range(400):
        original = text = "".join(rng.choices(PIECES, k=rng.choice([0, 5, 900])))
        edit_batches = []
        for _ in range(3):
            edit_batches.append(random_edits(rng, text))
            for start, end, replacement in reversed(edit_batches[-1]):
                text = text[:start] + replacement + text[end:]
        rows.append((doc_id, original, edit_batches))
        expected_texts[doc_id] = text
    docs_df = spark.createDataFrame(
        rows, f"doc_id BIGINT, text STRING, series ARRAY<{EDITS_TYPE}>"
    )
    counts_df = count_tokens(docs_df.coalesce(2), vocabulary)
    for step in range(3):
        counts_df = apply_edits(counts_df, F.col("series")[step], vocabulary)
    for row in counts_df.collect():
        assert row.text == expected_texts[row.doc_id]
        assert row.n_tokens == len(tokenize(row.text)) and row.count_tree.chars[
            1
        ] == len(row.text)
        for sums in row.count_tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_counts_edge_case_documents_and_reencodes_incrementally(
    spark, vocabulary, tokenize
):
    rows = make_edge_case_documents()
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(tokenize(text))) for doc_id, text in rows],
    )
    edited_df = apply_edits(
        counts_df, F.expr("array(struct(5000, 5003, ' new'))"), vocabulary
    )
    for row in edited_df.select(
        "doc_id", "text", "n_tokens", "n_recounted_chars"
    ).collect():
        assert " new" in row.text and row.n_tokens == len(tokenize(row.text))
        assert row.doc_id != -5 or 0 < row.n_recounted_chars < 400


def test_handles_unsorted_overlapping_and_invalid_edits(spark, vocabulary):
    cases = [
        ([(4, 5, "B"), (0, 1, "A")], "AbcdBf"),
        ([(1, 4, "X"), (2, 3, "Y"), (3, 5, "Z")], "aXYZf"),
        ([(2, None, "1"), (2, 2, "0"), (-3, 1, None)], "b10cdef"),
        ([(None, 3, "no"), None, (50, 2, "!")], "abcdef!"),
        ([(0, 99, "")], ""),
        ([], "abcdef"),
        (None, "abcdef"),
    ]
    rows = [("abcdef", *case) for case in cases] + [(None, None, None)]
    docs_df = spark.createDataFrame(
        rows, f"text STRING, edits {EDITS_TYPE}, expected STRING"
    ).coalesce(1)
    edited_rows = apply_edits(
        count_tokens(docs_df, vocabulary), F.col("edits"), vocabulary
    ).collect()
    assert [row.text for row in edited_rows] == [row.expected for row in edited_rows]


def test_query_counts_tokens_before_and_after_redaction(spark, tokenize, tmp_path):
    # The secret token below is fake.
    text = prose(Random(13), 300) + ' token = "{}" and more'
    before = text.format("3fa9c1d07be24658a0c9e1f7b3d5264890acbe17")
    after = text.format("[SECRET]")
    actual_df = token_counts(
        spark, write_corpus(tmp_path, documents=[(1, before), (2, None)])
    )
    expected = [(1, len(tokenize(before)), 1, len(tokenize(after))), (2, 0, 0, 0)]
    assert_rows(actual_df.drop("n_recounted_chars"), expected)

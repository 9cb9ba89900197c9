"""Jobs that run each operator with its production settings on the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import Vocabulary
from starloom.llm.chat import add_token_masks, render_per_speaker
from starloom.llm.classifier import score_quality, train_quality_model
from starloom.llm.corpus import read_table, sanitize_text
from starloom.llm.decontamination import find_contamination
from starloom.llm.extraction import extract_main_text
from starloom.llm.packing import SequenceCapacity, pack_examples
from starloom.llm.repeats import remove_repeated_substrings
from starloom.llm.rules import apply_quality_rules
from starloom.llm.secret_examples import generate_synthetic_findings
from starloom.llm.secret_scan import REDACTION, scan_secrets, train_secret_forest
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.token_counts import apply_edits, count_tokens

MIN_QUALITY = 0.5
# Every document token contributes to the loss, and a document may be split to fill a sequence.
DOCUMENT_SEQUENCE_CAPACITY = SequenceCapacity(
    tokens=1024, segments=128, loss_tokens=1024, max_padding=8
)


def is_held_out() -> Column:
    """Return whether a document is in the classifier's test split (one third of the documents)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_documents(
    docs: DataFrame, labels: DataFrame, keep_columns: list[str]
) -> DataFrame:
    """Train on ``labels.quality``, excluding the held-out split, and score all documents.

    The metadata features are the text's size class and encoding. Source and language are
    deliberately excluded so that no text is penalized for its origin.
    """
    n_bytes = F.octet_length(sanitize_text())
    metadata = {
        "size_class": F.floor(F.log2(n_bytes + 1)),
        "is_ascii": n_bytes == F.length(sanitize_text()),
    }
    enriched_docs = docs.withColumns(metadata)
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(
        enriched_docs,
        train_quality_model(enriched_docs, train_labels, list(metadata)),
        keep_columns,
    )


def scan_documents(docs: DataFrame, reviewed: str | None = None) -> DataFrame:
    """Scan documents for secrets, using the ``source`` column as the path.

    The forest is trained on synthetic findings plus the optional Parquet table at ``reviewed``.
    """
    findings = generate_synthetic_findings(docs.sparkSession)
    if reviewed:
        findings = findings.union(
            docs.sparkSession.read.parquet(reviewed).select(findings.columns)
        )
    return scan_secrets(docs, train_secret_forest(findings), F.col("source"))


def secret_findings(
    spark: SparkSession, source_dir: str, reviewed: str | None = None
) -> DataFrame:
    """Return each document's candidate secrets, their classifications, and the redacted text."""
    return scan_documents(
        read_table(spark, source_dir, "documents"), reviewed
    ).selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        "bigint(size(filter(findings, finding -> finding.is_secret))) AS n_secrets",
        "findings",
        "redacted AS text",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, source_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = read_table(spark, source_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    articles = extract_main_text(read_table(spark, source_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report if and where each document contains at least half a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def chat_samples(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Render each conversation from each speaker's perspective, with token ids and a loss mask."""
    samples = render_per_speaker(read_table(spark, source_dir, "conversations"))
    return add_token_masks(samples, Vocabulary.load(tokenizer))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return score_documents(docs, labels, ["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    results = apply_quality_rules(
        read_table(spark, source_dir, "documents"), F.col("source")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = [
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return results.select("doc_id", *metric_columns, *result_columns)


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each segment's position."""
    docs = read_table(spark, source_dir, "documents")
    return pack_examples(
        docs, Vocabulary.load(tokenizer), DOCUMENT_SEQUENCE_CAPACITY
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after redacting secrets."""
    vocabulary = Vocabulary.load(tokenizer)
    redactions = F.transform(
        F.filter("findings", lambda finding: finding["is_secret"]),
        lambda secret: F.struct(secret["start"], secret["end"], F.lit(REDACTION)),
    )
    scanned = scan_documents(read_table(spark, source_dir, "documents"))
    with_counts = count_tokens(
        scanned.select("doc_id", "text", redactions.alias("edits")), vocabulary
    )
    with_counts = with_counts.withColumn("before", F.col("n_tokens"))
    edited = apply_edits(with_counts, F.col("edits"), vocabulary)
    return edited.selectExpr(
        "doc_id",
        "before AS n_tokens",
        "bigint(size(edits)) AS n_edits",
        "n_tokens AS n_tokens_edited",
        "n_recounted_chars",
    )


JOBS = (
    page_texts,
    rule_verdicts,
    quality_scores,
    near_duplicates,
    repeated_passages,
    benchmark_leaks,
    secret_findings,
    token_counts,
    chat_samples,
    packed_pieces,
)

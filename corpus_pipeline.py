"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output, with columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``. All are nullable, extra columns are dropped, and empty input produces
empty output. ``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import Vocabulary
from starloom.llm.corpus import freeing_shuffles, read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.packing import pack_examples
from starloom.llm.queries import (
    DOCUMENT_SEQUENCE_CAPACITY,
    MIN_QUALITY,
    score_documents,
    scan_documents,
)
from starloom.llm.simhash import drop_near_duplicates
from starloom.sources.scratch import iteration_store, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all documents if none is labeled."""
    scored = score_documents(
        docs.select(COLUMNS), read_table(spark, sf_dir, "labels"), COLUMNS
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each cluster's lowest id. Wordless texts share a cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep rows with null text."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows without secrets are unchanged."""
    has_secret = F.array_contains("findings.is_secret", True)
    n_chars = F.when(has_secret, F.length("redacted")).otherwise(F.col("n_chars"))
    scanned = scan_documents(docs.select(COLUMNS))
    return scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars}).select(
        COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return chunks with token ids and positions."""
    chunks = pack_examples(docs, Vocabulary.load(), DOCUMENT_SEQUENCE_CAPACITY)
    return chunks.drop("loss_tokens", "loss_mask").withColumn(
        "ids_crc32", F.crc32("ids")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Scratch space is freed after each stage, so the shared directory holds at most two copies of
    the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = iteration_store(spark, "stage")
    for _, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                docs = checkpoint(result)
    return docs

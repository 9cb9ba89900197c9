"""Table schemas and shared helpers for text corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import get_plan_size_bytes
from starloom.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, digest: BIGINT>"
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

_MIN_BYTES_PER_TASK = 2**20
_FILE_SPLIT_BYTES = 128 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``TABLE.parquet``, repartitioning a single file too small to split to use idle cores."""
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    size_bytes = get_plan_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if (
        num_partitions > 1
        and size_bytes < _FILE_SPLIT_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, df.columns[0])
    return df


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def row_key() -> Column:
    """Build the join key for results. Its text hash distinguishes null or duplicate ids."""
    # Cast to the exact type it has once materialized, so joins can reuse partitioning on this key.
    return (
        F.struct(doc_id(), F.xxhash64(text_bytes())).cast(ROW_KEY_TYPE).alias("row_key")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)

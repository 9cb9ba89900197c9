"""Small test corpora. All words, pages and chat turns here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import SCHEMAS
from starloom.plans.schemas import column_types

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS Ä",
    "\x00\x00",
    "梅 \U0001f332 é\n\n",
]
# Names that the operators use for their internal columns and variables.
CONFLICTING_COLUMN_NAMES = """
    row_key fingerprint score kept label metadata host words spans findings redacted scan n_tokens
    count_tree edited tokens part size speaker wrapper start i x path whole _route __route
""".split()

_ARROW_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}
_SYLLABLES = "an ba ce di er fo gu he in jo ka lé mi no or pa re si tü ve".split()


def prose(rng: Random, num_words: int) -> str:
    """Generate text from random synthetic words, with very few repeated n-grams."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types(schema).items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_corpus_df(
    spark: SparkSession, table: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame for a corpus table, with extra columns to expose name collisions."""
    df = spark.createDataFrame(make_arrow_table(SCHEMAS[table], rows)).repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) tuples."""
    return make_corpus_df(spark, "documents", rows, num_partitions)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null and shared IDs, and duplicates."""
    rng = Random(1)
    duplicate_row = (900, prose(rng, 120))
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        duplicate_row,
        duplicate_row,
        (901, prose(rng, 70)),
        (901, prose(rng, 80)),
        (None, prose(rng, 90)),
        (None, None),
        (-5, prose(rng, 200_000)),
        (2**40, "z" * 70_000),
    ]


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet; tables that are not provided are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, ())),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def read_rows(source_dir: str, table: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    records = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]

"""Operators that conform DataFrames to a table's declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import timestamp_ntz_literal
from starloom.functions.text import quoted

LOAD_TIMESTAMP = "dwh_create_date"
REJECT_REASON_COLUMN = "fault"


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string, with all columns nullable."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)


def build_cast_expressions(schema: str, lacking: Collection[str] = ()) -> list[str]:
    """Build a SQL cast for each column in ``schema``; columns in ``lacking`` become typed nulls."""
    return [
        f"CAST({'NULL' if field.name in lacking else quoted(field.name)}"
        f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in StructType.fromDDL(schema)
    ]


def conform_schema(
    df: DataFrame,
    schema: str,
    extra_cols: Iterable[str] = (),
    optional: Collection[str] = (),
) -> DataFrame:
    """Select the schema's columns, in order and cast to their types, followed by ``extra_cols``.

    A missing column is an error unless it is ``optional``, in which case it is filled with nulls.
    """
    missing_cols = set(optional) - set(df.columns) if optional else ()
    return df.selectExpr(
        *build_cast_expressions(schema, missing_cols), *map(quoted, extra_cols)
    )


def flag_overlong_text(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Add a ``fault`` naming the first column over its maximum length, or null if there is none."""

    def check_length(col: str) -> Column:
        limit = max_lengths[col]
        return F.when(F.length(col) > limit, f"{col} is longer than {limit} characters")

    violations = [check_length(col) for col in df.columns if col in max_lengths]
    return df.withColumn(
        REJECT_REASON_COLUMN, F.coalesce(*violations, F.lit(None).cast("string"))
    )


def add_load_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the same load timestamp to every row."""
    return df.withColumn(LOAD_TIMESTAMP, timestamp_ntz_literal(as_of))

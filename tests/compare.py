"""Helpers for inspecting DataFrames and comparing them with DuckDB query results."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.statements import build_statement

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for file in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def run_statement(name: str, source_dir: str | Path) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    with connect(source_dir) as connection:
        return connection.execute(build_statement(name)).fetchall()


def rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def values(df: DataFrame, col: str) -> list:
    """Collect one column's values in row order."""
    return [row[0] for row in df.select(col).collect()]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert rows(df) == Counter(expected)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9)
    return found == expected


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> int:
    """Assert that the DataFrame matches the query's schema and rows, and return the row count."""
    with connect(source_dir) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        columns = connection.execute("DESCRIBE expected").fetchall()
        expected = Counter(connection.execute("FROM expected").fetchall())
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    actual = rows(df)
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(extra) == len(
        missing
    ), f"{source_dir}: has {extra[:3]}, lacks {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{source_dir}: has {actual_row}, lacks {expected_row}"
    return actual.total()

"""Register tables as Spark SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.text import quoted, string_literal
from starloom.operators.conform import build_cast_expressions
from starloom.sources.layers import Layer, Snapshot


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_view(
    spark: SparkSession,
    namespace: str,
    name: str,
    schema: str,
    purpose: str,
    query: str,
) -> None:
    """Create or replace a catalog view with the column comments from ``schema``."""
    columns = [
        quoted(field.name) + _comment_clause(field.metadata.get("comment", ""))
        for field in StructType.fromDDL(schema)
    ]
    view_spec = f"{quoted(namespace)}.{quoted(name)} ({', '.join(columns)})"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_spec}{_comment_clause(purpose)} AS {query}"
    )


def _comment_clause(comment: str) -> str:
    return f" COMMENT {string_literal(comment)}" if comment else ""


def _build_scan_sql(snapshot: Snapshot, name: str) -> str:
    """Build a query that reads all parts of a table in a single scan."""
    table = snapshot.tables[name]
    layer_path = snapshot.layer.path
    if not table.parts:
        null_exprs = build_cast_expressions(
            table.schema, lacking=StructType.fromDDL(table.schema).names
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    path_glob = f"{layer_path}/{{{','.join(table.parts)}}}"
    options = {"basePath": f"{layer_path}/{name}"} if table.partition_by else {}
    # Files written before a column was added do not contain it.
    options["mergeSchema"] = str(bool(table.added_columns))
    if missing_columns := set(table.added_columns):
        missing_columns -= set(
            snapshot.spark.read.options(**options).parquet(path_glob).columns
        )
    options_sql = ", ".join(
        f"{key} = {string_literal(value)}" for key, value in options.items()
    )
    select_list = ", ".join(build_cast_expressions(table.schema, missing_columns))
    return f"SELECT {select_list} FROM parquet.{quoted(path_glob)} WITH ({options_sql})"


def register_layer(layer: Layer) -> None:
    """Register the layer's current tables as ``layer.table`` views, e.g. ``gold.fact_sales``.

    These are catalog views, so they are visible to other applications on the same metastore. They
    are pinned to this snapshot until the layer is registered again.
    """
    snapshot = layer.snapshot()
    for name, table in snapshot.tables.items():
        scan_sql = _build_scan_sql(snapshot, name)
        create_view(
            layer.spark, layer.name, name, table.schema, table.purpose, scan_sql
        )

"""Star schema views, persisted in the warehouse and kept in sync with its silver layer.

Assigning surrogate keys sorts the whole dimension, which is too costly to repeat per query. The
dimensions are therefore materialized alongside the view SQL and rebuilt when a source table
changes. The fact is never materialized: its view joins silver sales to the two dimension views.
"""

from __future__ import annotations

from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import fits_broadcast
from starloom.plans.descriptions import TABLE_DESCRIPTIONS, get_commented_schema
from starloom.plans.schemas import FACT_SALES, SALES, SILVER_SCHEMAS, column_names
from starloom.plans.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    SALES_COLUMN_MAPPING,
    Dimension,
)
from starloom.session import get_parent_session, run_concurrently
from starloom.sources.catalog import create_view, register_layer
from starloom.sources.layers import Update, Warehouse
from starloom.sources.scratch import scratch_scope

_VIEWS_METADATA_KEY = "views"

# All sessions in an application share one catalog, so a name resolves to one warehouse at a time.
_catalog_lock = RLock()


def _broadcast_flag_name(dimension: Dimension) -> str:
    """Return the metadata key that records whether a dimension's latest keys can be broadcast."""
    return f"few_keys:{dimension.table}"


def _build_view_definitions(update: Update) -> list[dict[str, str]]:
    broadcast_tables = ", ".join(
        dim.table for dim in DIMENSIONS if update.notes.get(_broadcast_flag_name(dim))
    )
    hint = f"/*+ BROADCAST({broadcast_tables}) */ " if broadcast_tables else ""
    projection = ", ".join(
        f"{source} AS {name}" for source, name in SALES_COLUMN_MAPPING.items()
    )
    joins = [
        f"LEFT JOIN gold.{dim.table} USING ({dim.natural_key})" for dim in DIMENSIONS
    ]
    queries = {dim.table: f"SELECT * FROM published.{dim.table}" for dim in DIMENSIONS}
    queries[FACT_SALES] = (
        f"SELECT {hint}{', '.join(FACT_COLUMNS)} FROM (SELECT {projection} FROM silver.{SALES})"
        f" {' '.join(joins)}"
    )
    return [
        {
            "name": name,
            "schema": get_commented_schema(name),
            "purpose": TABLE_DESCRIPTIONS[name],
            "query": query,
        }
        for name, query in queries.items()
    ]


def _refresh_stale_keys(update: Update, warehouse: Warehouse) -> None:
    silver = warehouse.silver.snapshot()

    def read_silver(table: str) -> DataFrame:
        return silver.read(table).select(*column_names(SILVER_SCHEMAS[table]))

    def refresh_dimension(dimension: Dimension) -> None:
        metadata_key = f"sources:{dimension.table}"
        revisions = list(map(silver.revision, dimension.sources))
        if update.notes.get(metadata_key) != revisions:
            members_df = dimension.members(read_silver)
            with scratch_scope(update.spark):
                update.replace(dimension.table, dimension.keyed(members_df))
            keys_df = update.read(dimension.table)[
                [dimension.natural_key, dimension.surrogate_key]
            ]
            update.notes[_broadcast_flag_name(dimension)] = fits_broadcast(keys_df)
            update.notes[metadata_key] = revisions

    run_concurrently(
        warehouse.spark,
        [partial(refresh_dimension, dimension) for dimension in DIMENSIONS],
    )
    update.notes[_VIEWS_METADATA_KEY] = _build_view_definitions(update)


def publish_star_views(warehouse: Warehouse) -> None:
    """Create or replace the three gold views. The warehouse must already have its silver tables."""
    with warehouse.published.update() as update:
        _refresh_stale_keys(update, warehouse)


def refresh_gold_views(warehouse: Warehouse) -> None:
    """Refresh any published gold views to reflect committed changes to the silver layer."""
    if _VIEWS_METADATA_KEY in warehouse.published.snapshot().notes:
        attach_warehouse(warehouse.spark, warehouse.path)


def attach_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Register a warehouse's tables and views in the catalog under names like ``gold.fact_sales``.

    Published views take precedence over stored gold tables with the same names, and are also
    available under their unqualified names.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.published.update() as update:
        if _VIEWS_METADATA_KEY in update.notes:
            _refresh_stale_keys(update, warehouse)
    with _catalog_lock:
        for layer in warehouse.layers:
            register_layer(layer)
        for view in update.notes.get(_VIEWS_METADATA_KEY, []):
            create_view(spark, "gold", **view)
            temp_view_sql = f"CREATE OR REPLACE TEMP VIEW {view['name']} AS TABLE gold.{view['name']}"
            for session in {spark, get_parent_session(spark)}:
                session.sql(temp_view_sql)


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, *queries: str
) -> list[DataFrame]:
    """Attach a warehouse and run SQL queries on it. Results are pinned to the current snapshot."""
    with _catalog_lock:
        attach_warehouse(spark, warehouse_dir)
        return [spark.sql(query) for query in queries]

"""Update the star schema incrementally, since a full rebuild would change its surrogate keys."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.customers import merge_customer_changes
from starloom.incremental.feeds import open_feeds
from starloom.incremental.sales import upsert_sales_orders
from starloom.operators.dimensions import upsert_dimension
from starloom.operators.frames import union_by_name
from starloom.operators.joins import semi_join_keys, without_keys
from starloom.operators.versions import latest_per_key
from starloom.plans.cleansing import cleanse_products
from starloom.plans.gold import (
    append_facts,
    create_fact,
    build_fact_rows,
    store_dimension,
    store_missing_dimensions,
)
from starloom.plans.schemas import (
    CATEGORIES,
    FACT_SALES,
    NEXT_PRODUCTS,
    PRODUCTS,
    SALES,
)
from starloom.plans.star import (
    CUSTOMER,
    DIMENSIONS,
    FACT_COLUMNS,
    PRODUCT,
    SALES_COLUMN_MAPPING,
    Dimension,
    TableProvider,
)
from starloom.sources.layers import Layer, Update, side_table_name
from starloom.sources.scratch import staged

FACT_EXTRACTS = side_table_name(FACT_SALES, "extracts")


def _new_keys_table(dimension: Dimension) -> str:
    """Return the side table name for natural keys inserted since the last fact table update."""
    return side_table_name(dimension.table, "newcomers")


def _retired_keys_table(dimension: Dimension) -> str:
    """Return the side table name for retired surrogate keys, which must not be reused."""
    return side_table_name(dimension.table, "dropped")


def bootstrap_star_schema(gold: Layer, get_cleansed: TableProvider) -> None:
    """Create missing star schema tables for incremental loads, leaving existing ones unchanged."""
    with gold.update() as update:
        store_missing_dimensions(update, get_cleansed)
        if FACT_SALES not in update:
            create_fact(update)
            append_facts(update, get_cleansed(SALES))


def merge_dimension(update: Update, dimension: Dimension, members: DataFrame) -> None:
    """Merge a full snapshot of members, without surrogate keys, into a stored dimension.

    Members are deduplicated by natural key, keeping the last one in ``dimension.key_order``.
    """
    table = dimension.table
    surrogate_key = dimension.surrogate_key
    natural_key = dimension.natural_key
    key_order = dimension.key_order
    incoming = latest_per_key(
        members.dropna(subset=[natural_key]), [natural_key], key_order
    )
    retired_keys = update.read(
        _retired_keys_table(dimension), if_missing=f"{surrogate_key} BIGINT"
    )
    max_retired_key = retired_keys.agg(F.max(surrogate_key)).first()[0] or 0
    existing = update.read(table).drop("status")
    update.overwrite(
        table,
        upsert_dimension(
            existing, incoming, surrogate_key, natural_key, key_order, max_retired_key
        ),
    )
    inserted = update.read(table).filter("status = 'inserted'")
    update.append(_new_keys_table(dimension), inserted.select(natural_key))


def _drop_superseded(update: Update, dimension: Dimension) -> DataFrame | None:
    """Delete superseded rows kept only for fact references, and return their keys, if any."""
    members = update.read(dimension.table)
    if "status" not in members.columns or members.filter("status IS NULL").isEmpty():
        return None
    superseded_keys = members.filter("status IS NULL").select(dimension.surrogate_key)
    update.upsert(dimension.table, members.limit(0), superseded_keys)
    update.append(_retired_keys_table(dimension), superseded_keys)
    return superseded_keys


def merge_facts(update: Update, sales: DataFrame) -> None:
    """Synchronize the fact table with the cleansed ``sales`` and the current dimensions.

    Surrogate keys are looked up again for orders that come from a new extract or reference a
    dimension member added since the last update. Where a merge has deduplicated a natural key, the
    superseded dimension rows are deleted along with the duplicate fact rows that reference them.
    All other fact rows are unchanged.
    """
    applied_extracts = update.read(
        FACT_EXTRACTS, if_missing="extracted_at TIMESTAMP_NTZ"
    )
    lines = union_by_name([sales, applied_extracts.limit(0)]).withColumnsRenamed(
        SALES_COLUMN_MAPPING
    )
    new_lines = without_keys(
        lines.filter(F.isnotnull("extracted_at")), applied_extracts
    )
    new_key_tables = [
        table for table in map(_new_keys_table, DIMENSIONS) if update.row_count(table)
    ]
    affected_lines = union_by_name(
        [
            new_lines,
            *(semi_join_keys(lines, update.read(table)) for table in new_key_tables),
        ]
    )
    superseded_keys = [_drop_superseded(update, dimension) for dimension in DIMENSIONS]
    with staged(
        update.spark, affected_lines.select("order_number").distinct()
    ) as orders:
        rebuilt_facts = build_fact_rows(
            update, semi_join_keys(sales, orders.toDF("sls_ord_num"))
        )
        with staged(update.spark, rebuilt_facts) as rows:
            update.upsert(
                FACT_SALES, rows, orders, *[k for k in superseded_keys if k is not None]
            )
    update.append(FACT_EXTRACTS, new_lines.select("extracted_at").distinct())
    for table in new_key_tables:
        update.drop(table)


def _bootstrap_and_merge_dimension(
    gold: Layer,
    dimension: Dimension,
    get_baseline: TableProvider,
    get_updated: TableProvider,
) -> DataFrame:
    """Bootstrap the dimension from ``get_baseline`` if missing, then merge from ``get_updated``."""
    with gold.update() as update:
        if dimension.table not in update:
            store_dimension(update, dimension, get_baseline)
    with gold.update() as update:
        merge_dimension(update, dimension, dimension.members(get_updated))
    return update.read(dimension.table).filter(F.isnotnull("status"))


def merge_product_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the next extract into the product dimension, preserving surrogate keys.

    Returns one row per product number, with the merge outcome in ``status``.
    """
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir)
    incoming = {
        PRODUCTS: cleanse_products(dataset.raw(NEXT_PRODUCTS)),
        CATEGORIES: replace(dataset, silver=warehouse.silver.snapshot()).cleansed(
            CATEGORIES
        ),
    }
    return _bootstrap_and_merge_dimension(
        warehouse.gold, PRODUCT, dataset.cleansed, incoming.get
    )


def merge_customer_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Propagate the change feed to the customer dimension, preserving surrogate keys.

    Returns one row per customer, with the merge outcome in ``status``. Deleted customers are
    soft-deleted (marked as retired) because fact rows may still reference them.
    """
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir, as_of)
    merge_customer_changes(spark, source_dir, warehouse.path, as_of)
    updated = replace(dataset, silver=warehouse.silver.snapshot())
    return _bootstrap_and_merge_dimension(
        warehouse.gold, CUSTOMER, dataset.cleansed, updated.cleansed
    )


def upsert_fact_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the nightly extracts into the fact table, using keys from the stored dimensions.

    Existing dimensions are not rebuilt. Surrogate keys are backfilled for late-arriving customers
    and products, so dimension merges may run before or after any earlier run of this job.
    """
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir, as_of)
    bootstrap_star_schema(warehouse.gold, dataset.cleansed)
    sales = upsert_sales_orders(spark, source_dir, warehouse.path, as_of)
    with warehouse.gold.update() as update:
        merge_facts(update, sales)
    return update.read(FACT_SALES).select(*FACT_COLUMNS)

"""Apply the CRM change data capture (CDC) feed, handling late, out-of-order and duplicate rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.feeds import open_feeds
from starloom.operators.conform import add_load_timestamp, get_schema_ddl
from starloom.operators.joins import anti_join_existing, semi_join_keys
from starloom.operators.versions import latest_per_key
from starloom.plans.cleansing import cleanse_customer_values
from starloom.plans.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    SILVER_SCHEMAS,
    column_names,
)
from starloom.plans.silver import store_cleansed_if_missing
from starloom.plans.views import refresh_gold_views
from starloom.session import run_concurrently
from starloom.sources.layers import Update, quarantine_table_name, side_table_name
from starloom.sources.scratch import staged

INSERT, UPDATE, DELETE = "I", "U", "D"
# Sort key that orders changes from oldest to newest.
CHANGE_ORDER = ["changed_at", "change_id"]

CUSTOMER_COLUMNS = column_names(SILVER_SCHEMAS[CUSTOMERS])
# Latest change per customer. Kept as a tombstone after a delete so older changes cannot undo it.
LAST_CHANGES = side_table_name(CUSTOMERS, "last_changes")


def is_valid_change() -> Column:
    """Return whether a change has a non-null customer id and a known operation."""
    return F.isnotnull("cst_id") & F.col("change_op").isin(
        INSERT, UPDATE, DELETE
    ).eqNullSafe(True)


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return F.col("change_op") == DELETE


def change_log_table(table: str) -> str:
    """Return the name of the side table that logs the changes applied to ``table``."""
    return side_table_name(table, "changes")


def filter_new_changes(update: Update, log_table: str, changes: DataFrame) -> DataFrame:
    """Return the deduplicated changes that are not yet in ``log_table``."""
    logged_changes = update.read(log_table, if_missing=get_schema_ddl(changes))
    return anti_join_existing(changes, logged_changes.select("change_id")).distinct()


def merge_changes(update: Update, changes: DataFrame, as_of: datetime) -> None:
    """Upsert or delete each cleansed customer according to their latest change.

    Invalid changes are quarantined. Changes older than the last applied change are ignored.
    """
    valid_changes = changes.filter(is_valid_change())
    latest = latest_per_key(valid_changes, ["cst_id"], CHANGE_ORDER)
    change_positions = latest.select("cst_id", *CHANGE_ORDER)
    applied = update.read(LAST_CHANGES, if_missing=get_schema_ddl(change_positions))
    applied = semi_join_keys(applied, valid_changes.select("cst_id").distinct())
    applied = applied.select("cst_id", F.struct(*CHANGE_ORDER).alias("merged"))
    is_newer = F.isnull("merged") | (F.struct(*CHANGE_ORDER) > F.col("merged"))
    quarantine_table = quarantine_table_name(CUSTOMERS)
    invalid_changes = filter_new_changes(
        update, quarantine_table, changes.filter(~is_valid_change())
    )

    with staged(
        update.spark, latest.join(applied, "cst_id", "left").filter(is_newer)
    ) as pending:
        affected_ids = pending.select("cst_id")
        upserts = cleanse_customer_values(pending.filter(~is_delete()))
        rows = upserts.select(
            *CUSTOMER_COLUMNS, F.col("change_id").alias("last_change_id")
        )
        writes = [
            lambda: update.upsert(
                CUSTOMERS, add_load_timestamp(rows, as_of), affected_ids
            ),
            lambda: update.upsert(
                LAST_CHANGES, pending.select(*change_positions.columns), affected_ids
            ),
            lambda: update.append(quarantine_table, invalid_changes),
        ]
        run_concurrently(update.spark, writes)


def merge_customer_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge the change feed into the cleansed customer table and return the updated table.

    ``last_change_id`` identifies the change that produced a row; it is null for full extract rows.
    """
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir, as_of)
    store_cleansed_if_missing(warehouse, CUSTOMERS, dataset)
    with warehouse.silver.update() as update:
        merge_changes(update, dataset.raw(CUSTOMER_CHANGES), dataset.as_of)
    refresh_gold_views(warehouse)
    return update.read(CUSTOMERS).select(*CUSTOMER_COLUMNS, "last_change_id")

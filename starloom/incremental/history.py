"""SCD Type 2 customer history and point-in-time joins from sales to customer versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.incremental.customers import (
    INSERT,
    change_log_table,
    is_delete,
    is_valid_change,
    filter_new_changes,
)
from starloom.incremental.feeds import open_feeds
from starloom.incremental.sales import upsert_sales_orders
from starloom.operators.conform import get_schema_ddl
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup_join, semi_join_keys
from starloom.operators.versions import as_of_join, build_scd2_history, latest_per_key
from starloom.plans.cleansing import CUSTOMER_STATE, cleanse_customer_values
from starloom.plans.schemas import CUSTOMER_CHANGES, CUSTOMERS
from starloom.session import run_concurrently
from starloom.sources.layers import Update, Warehouse
from starloom.sources.scratch import materialize, staged

HISTORY = "customer_history"


def initialize_history(update: Update, customers: DataFrame) -> None:
    """Initialize the history with one version per cleansed customer, with unbounded validity."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    versions = customers.select("cst_id", F.lit(1).alias("version_no"), *CUSTOMER_STATE)
    validity_columns = {
        "valid_from": null_ts,
        "valid_to": null_ts,
        "is_current": F.lit(True),
    }
    update.replace(HISTORY, versions.withColumns(validity_columns))


def merge_into_history(update: Update, changes: DataFrame) -> None:
    """Merge new changes into the history of the affected customers.

    A late-arriving change can split an existing version or make a previous no-op take effect, so
    these customers' versions are rebuilt from their initial state and full change log.
    """
    log_table = change_log_table(HISTORY)
    valid_changes = cleanse_customer_values(changes.filter(is_valid_change())).drop(
        "cst_create_date"
    )
    with staged(
        update.spark, filter_new_changes(update, log_table, valid_changes)
    ) as new_changes:
        affected_ids = new_changes.select("cst_id").distinct()
        baseline = update.read(HISTORY).filter("valid_from IS NULL")
        baseline = baseline.select(
            "cst_id", *CUSTOMER_STATE, F.lit(INSERT).alias("change_op")
        )
        prior_events = union_by_name(
            [update.read(log_table, if_missing=get_schema_ddl(new_changes)), baseline]
        )
        events = new_changes.unionByName(semi_join_keys(prior_events, affected_ids))
        events = latest_per_key(events, ["cst_id", "changed_at"], ["change_id"])
        versions = build_scd2_history(
            events, "cst_id", "changed_at", CUSTOMER_STATE, is_delete()
        )
        update.upsert(HISTORY, versions, affected_ids)
        update.append(log_table, new_changes)


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add the customer's ``version_no`` as of the end of each line's order date, or null if none.

    Versions are resolved once per customer and date. The lookup table omits dates on which
    version 1 applies, so sales lines are only shuffled if many entries remain.
    """
    versions = history.selectExpr(
        "cst_id AS sls_cust_id",
        "version_no",
        "coalesce(date(valid_from), DATE '0001-01-01') AS first_day",
        "date(valid_to) AS closing_day",
    )
    daily_versions = latest_per_key(
        versions, ["sls_cust_id", "first_day"], ["version_no"]
    )
    join_keys = ["sls_cust_id", "sls_order_dt"]
    joined = as_of_join(
        sales.select(*join_keys).dropna().distinct(),
        daily_versions,
        *join_keys,
        "first_day",
    )
    # A delete closes a version without opening another. 0 is the sentinel for no version.
    version_sql = (
        "coalesce(if(closing_day <= sls_order_dt, NULL, version_no), 0) AS version_no"
    )
    lookup = materialize(
        joined.selectExpr(*join_keys, version_sql).filter("version_no != 1"), "versions"
    )
    has_join_keys = F.isnotnull("sls_cust_id") & F.isnotnull("sls_order_dt")
    version = F.when(has_join_keys, F.expr("nullif(coalesce(version_no, 1), 0)"))
    return lookup_join(sales, lookup, join_keys).select(
        *sales.columns, version.alias("version_no")
    )


def customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 customer history, with a validity period per version."""
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir)
    with warehouse.history.update() as update:
        if HISTORY not in update:
            initialize_history(update, dataset.cleansed(CUSTOMERS))
    with warehouse.history.update() as update:
        merge_into_history(update, dataset.raw(CUSTOMER_CHANGES))
    return update.read(HISTORY)


def sales_by_customer_version(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the sales and customer feeds, then join sales to customer versions by order date.

    ``sls_cust_id`` and the added ``version_no`` form a foreign key to ``customer_history``.
    """
    warehouse_path = Warehouse(spark, warehouse_dir).path
    jobs = (upsert_sales_orders, customer_history)
    loads = [partial(job, spark, source_dir, warehouse_path) for job in jobs]
    return with_customer_version(*run_concurrently(spark, loads))

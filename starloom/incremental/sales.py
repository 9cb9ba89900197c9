"""Incremental load of nightly sales extracts, each of which contains all lines of its orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.incremental.feeds import open_feeds
from starloom.operators.conform import add_load_timestamp
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_aware_join, semi_join_keys, without_keys
from starloom.plans.cleansing import cleanse_sales
from starloom.plans.schemas import SALES, SALES_DELTA, SILVER_SCHEMAS, column_names
from starloom.plans.silver import store_cleansed_if_missing
from starloom.plans.views import refresh_gold_views
from starloom.session import run_concurrently
from starloom.sources.layers import Update, Warehouse, side_table_name
from starloom.sources.scratch import staged

APPLIED_EXTRACTS = side_table_name(SALES, "extracts")
UNNUMBERED_LINES = side_table_name(SALES, "unnumbered")
MONTHLY_TOTALS = side_table_name(SALES, "monthly_totals")
RESTATED_TOTALS = side_table_name(SALES, "restated_totals")
# Adjustments to the monthly totals from extracts applied since the last refresh.
PENDING_ADJUSTMENTS = side_table_name(SALES, "pending_moves")

_ORDER_KEYS = ["sls_ord_num"]
_GROUP_KEYS = ["order_month", "sls_prd_key"]


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the line count (``lines``) and amount (``sales``) by order month and product."""
    return (
        sales.dropna(subset=["sls_order_dt"])
        .groupBy(month_start("sls_order_dt").alias("order_month"), "sls_prd_key")
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("sales"))
    )


def _compute_net_totals(
    totals: DataFrame, deductions: DataFrame | None = None
) -> DataFrame:
    """Sum ``totals`` minus ``deductions`` per group, omitting groups that net to zero."""
    if deductions is not None:
        totals = totals.union(deductions.selectExpr(*_GROUP_KEYS, "-lines", "-sales"))
    sums = [F.sum(measure).alias(measure) for measure in ("lines", "sales")]
    return totals.groupBy(*_GROUP_KEYS).agg(*sums).filter("lines != 0 OR sales != 0")


def _restate_totals(update: Update, adjustments: DataFrame) -> None:
    """Apply ``adjustments`` to the monthly totals and record the old and new values."""
    with staged(
        update.spark,
        _compute_net_totals(adjustments).toDF(*_GROUP_KEYS, "more_lines", "more_sales"),
    ) as deltas:
        affected_totals = semi_join_keys(
            update.read(MONTHLY_TOTALS), deltas.select(*_GROUP_KEYS)
        )
        joined = skew_aware_join(
            deltas, affected_totals, _GROUP_KEYS, "left", nulls_equal=True
        )
        restatements = joined.fillna(0, ["lines", "sales"]).selectExpr(
            *_GROUP_KEYS,
            "lines AS old_lines",
            "sales AS old_sales",
            "lines + more_lines AS new_lines",
            "sales + more_sales AS new_sales",
        )
        update.replace(RESTATED_TOTALS, restatements)
    restated = update.read(RESTATED_TOTALS)
    totals = restated.selectExpr(
        *_GROUP_KEYS, "new_lines AS lines", "new_sales AS sales"
    )
    update.upsert(
        MONTHLY_TOTALS, totals.filter("lines > 0"), restated.select(*_GROUP_KEYS)
    )


def _get_latest_order_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each order's lines from its latest extract, unless the existing lines are newer."""
    version_keys = [*_ORDER_KEYS, "extracted_at"]
    sources = [incoming]
    if "extracted_at" in existing.columns:
        sources.append(
            semi_join_keys(existing, incoming.select(*_ORDER_KEYS).distinct())
        )
    versions = union_by_name(
        source.select(*version_keys) for source in sources
    ).dropna()
    latest = versions.groupBy(*_ORDER_KEYS).agg(
        F.max("extracted_at").alias("extracted_at")
    )
    return skew_aware_join(incoming, latest, version_keys, "left_semi")


def apply_extracts(update: Update, delta: DataFrame, as_of: datetime) -> None:
    """Upsert new and amended orders from extracts that have not been applied yet.

    Lines without an order number are quarantined. Adjustments to the monthly totals are recorded
    in the same update, so the next refresh is correct whichever job applied the extracts.
    """
    existing = update.read(SALES)
    applied_extracts = update.read(
        APPLIED_EXTRACTS, if_missing="extracted_at TIMESTAMP_NTZ"
    )
    incoming = without_keys(delta, applied_extracts.select("extracted_at"))
    new_extracts = incoming.groupBy("extracted_at").agg(
        F.count("*").alias("line_count")
    )
    with staged(
        update.spark, cleanse_sales(_get_latest_order_lines(incoming, existing))
    ) as lines:
        orders = lines.select(*_ORDER_KEYS).distinct()
        adjustments = _compute_net_totals(
            monthly_totals(lines), monthly_totals(semi_join_keys(existing, orders))
        )
        writes = [
            lambda: update.upsert(SALES, add_load_timestamp(lines, as_of), orders),
            lambda: update.append(
                UNNUMBERED_LINES, incoming.filter("sls_ord_num IS NULL")
            ),
            lambda: update.append(APPLIED_EXTRACTS, new_extracts),
            lambda: update.append(PENDING_ADJUSTMENTS, adjustments),
        ]
        run_concurrently(update.spark, writes)


def upsert_sales_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the nightly extracts into the cleansed sales table and return all lines.

    ``extracted_at`` identifies a line's source extract; it is null for lines from the full load.
    """
    dataset, warehouse = open_feeds(spark, source_dir, warehouse_dir, as_of)
    store_cleansed_if_missing(warehouse, SALES, dataset)
    with warehouse.silver.update() as update:
        apply_extracts(update, dataset.raw(SALES_DELTA), dataset.as_of)
    refresh_gold_views(warehouse)
    return update.read(SALES).select(
        *column_names(SILVER_SCHEMAS[SALES]), "extracted_at"
    )


def refresh_monthly_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply the nightly extracts and return the restated monthly product totals.

    Old values come from the previous refresh or the full load. If no extract has changed a total
    since then, the previous report is returned.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    upsert_sales_orders(spark, source_dir, warehouse.path, as_of)
    with warehouse.silver.update() as update:
        adjustments = update.read(PENDING_ADJUSTMENTS)
        if MONTHLY_TOTALS not in update:
            update.replace(
                MONTHLY_TOTALS,
                _compute_net_totals(monthly_totals(update.read(SALES)), adjustments),
            )
        if update.row_count(PENDING_ADJUSTMENTS) or RESTATED_TOTALS not in update:
            _restate_totals(update, adjustments)
            update.drop(PENDING_ADJUSTMENTS)
    return update.read(RESTATED_TOTALS)

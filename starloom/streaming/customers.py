"""Streaming jobs that maintain per-customer state from sales and change events.

Events can be arbitrarily late, so state never expires. It is stored in warehouse tables rather
than on the executors, and each micro-batch rewrites only the affected customers' files. Each
``start_`` function accepts streams from any source; the corresponding ``stream_`` job replays
stored tables through it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import total
from starloom.incremental.customers import (
    CHANGE_ORDER,
    CUSTOMER_COLUMNS,
    INSERT,
    change_log_table,
    is_delete,
    is_valid_change,
    filter_new_changes,
)
from starloom.operators.conform import conform_schema
from starloom.operators.frames import union_by_name
from starloom.operators.intervals import merge_periods
from starloom.operators.joins import anti_join_existing, semi_join_keys
from starloom.operators.windows import hour_slices, later, add_running_aggregates
from starloom.plans.cleansing import cleanse_customer_values, cleanse_sales
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEED_SCHEMAS,
    SALES,
    SALES_DELTA,
    SILVER_SCHEMAS,
)
from starloom.sources.layers import Update, Warehouse
from starloom.sources.scratch import staged
from starloom.streaming.replay import Replay
from starloom.streaming.sinks import TableSink

CUSTOMER_STATES = "customer_states"
STATE_SCHEMA = (
    f"{SILVER_SCHEMAS[CUSTOMERS]}, is_deleted BOOLEAN, last_change_id BIGINT,"
    " last_changed_at TIMESTAMP_NTZ, change_count BIGINT"
)

BUYING_SESSIONS = "buying_spells"
SESSION_SCHEMA = "sls_cust_id BIGINT, first_date DATE, last_date DATE, line_count BIGINT, sales_amount BIGINT"
SESSION_GAP_DAYS = 30

LATE_CUSTOMERS = "late_customers"
MATCH_SCHEMA = (
    "extracted_at TIMESTAMP_NTZ, sls_cust_id BIGINT, line_count BIGINT, change_id BIGINT,"
    " registered_at TIMESTAMP_NTZ"
)
# Maximum time before or after an extract within which a registration can match its sales.
REGISTRATION_MATCH_WINDOW = timedelta(hours=168)


def start_customer_states(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each changed customer's latest state and change count; deletes leave a tombstone."""
    log_table = change_log_table(CUSTOMER_STATES)
    value_cols = CUSTOMER_COLUMNS[1:]
    latest = F.max(
        F.struct("last_changed_at", "last_change_id", "is_deleted", *value_cols)
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        with staged(
            update.spark, filter_new_changes(update, log_table, batch_df)
        ) as new_changes:
            affected_keys = new_changes.select("cst_id").distinct()
            incoming = cleanse_customer_values(new_changes).select(
                "cst_id",
                *[F.when(~is_delete(), F.col(col)).alias(col) for col in value_cols],
                is_delete().alias("is_deleted"),
                *[F.col(col).alias(f"last_{col}") for col in CHANGE_ORDER],
                F.lit(1).alias("change_count"),
            )
            states = (
                incoming.unionByName(
                    semi_join_keys(update.read(CUSTOMER_STATES), affected_keys)
                )
                .groupBy("cst_id")
                .agg(
                    latest.alias("latest"), F.sum("change_count").alias("change_count")
                )
                .select("cst_id", "latest.*", "change_count")
            )
            update.upsert(CUSTOMER_STATES, states, affected_keys)
            update.append(log_table, new_changes.select("change_id"))

    valid_df = changes.filter(is_valid_change())
    return TableSink(warehouse.silver, CUSTOMER_STATES, STATE_SCHEMA).start(
        valid_df, process_batch, interval
    )


def stream_customer_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the CRM change feed and return the latest state of every customer in it."""
    dataset = Dataset.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(
        warehouse.silver, CUSTOMER_STATES, [dataset.raw(CUSTOMER_CHANGES)], restart
    )
    changes = replay.rows(dataset.raw(CUSTOMER_CHANGES), FEED_SCHEMAS[CUSTOMER_CHANGES])
    replay.run(lambda: start_customer_states(changes, warehouse))
    return warehouse.silver.read(CUSTOMER_STATES)


def start_buying_sessions(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's purchases. A late sales line may extend a session or merge two."""
    sum_cols = ["line_count", "sales_amount"]
    # Dates in the same bucket are never far enough apart to exceed the session gap.
    date_bucket = F.floor(F.unix_date("sls_order_dt") / (SESSION_GAP_DAYS + 1)).alias(
        "stretch"
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        bucket_totals = batch_df.groupBy("sls_cust_id", date_bucket).agg(
            F.min("sls_order_dt").alias("first_date"),
            F.max("sls_order_dt").alias("last_date"),
            F.count("*").alias("line_count"),
            total("sls_sales").alias("sales_amount"),
        )
        with staged(update.spark, bucket_totals.drop("stretch")) as new_periods:
            affected_keys = new_periods.select("sls_cust_id").distinct()
            periods = new_periods.unionByName(
                semi_join_keys(update.read(BUYING_SESSIONS), affected_keys)
            )
            sessions = merge_periods(
                periods,
                "sls_cust_id",
                "first_date",
                "last_date",
                SESSION_GAP_DAYS,
                sum_cols,
            )
            update.upsert(BUYING_SESSIONS, sessions, affected_keys)

    purchases = cleanse_sales(sales).select("sls_cust_id", "sls_order_dt", "sls_sales")
    purchases = purchases.dropna(subset=["sls_cust_id", "sls_order_dt"])
    return TableSink(warehouse.gold, BUYING_SESSIONS, SESSION_SCHEMA).start(
        purchases, process_batch, interval
    )


def stream_buying_spells(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the sales lines into buying sessions, split on gaps of more than 30 days."""
    dataset = Dataset.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay = Replay(warehouse.gold, BUYING_SESSIONS, [dataset.raw(SALES)], restart)
    sales = replay.rows(dataset.raw(SALES), BRONZE_SCHEMAS[SALES])
    replay.run(lambda: start_buying_sessions(sales, warehouse))
    return warehouse.gold.read(BUYING_SESSIONS)


def _with_registration(purchases: DataFrame, registrations: DataFrame) -> DataFrame:
    """Match each purchase to its customer's earliest registration in the extract's match window.

    This is a forward as-of join that avoids pairing every purchase with every registration. Both
    are unioned into one timeline with each purchase placed at the start of its match window, so
    the next registration is the only candidate.
    """
    extracted_at = F.col("extracted_at")
    timeline = union_by_name(
        [
            purchases.withColumn("moment", extracted_at - REGISTRATION_MATCH_WINDOW),
            registrations.withColumn("moment", F.col("changed_at")),
        ]
    )
    next_registration = later(
        F.min, F.when(F.isnotnull("change_id"), F.struct(*CHANGE_ORDER))
    )
    order_cols = ["moment", "change_id"]
    with_next = add_running_aggregates(
        timeline,
        ["sls_cust_id"],
        order_cols,
        hour_slices("moment"),
        next=next_registration,
    )
    match = F.when(
        F.col("next.changed_at") <= extracted_at + REGISTRATION_MATCH_WINDOW,
        F.col("next"),
    )
    match_cols = {"change_id": match["change_id"], "registered_at": match["changed_at"]}
    return conform_schema(
        with_next.filter(extracted_at.isNotNull()).withColumns(match_cols), MATCH_SCHEMA
    )


def start_late_customers(
    delta: DataFrame,
    changes: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Match sales for IDs missing from ``customers`` to their registration in the change feed.

    Either side may arrive first: sales stay unmatched until their registration arrives, and a
    late-arriving registration with an earlier event time replaces the current match.
    """
    log_table = change_log_table(LATE_CUSTOMERS)
    purchase_cols = ["extracted_at", "sls_cust_id"]
    registration_cols = ["sls_cust_id", *CHANGE_ORDER]
    known_keys = customers.selectExpr("cst_id AS sls_cust_id")

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        # Among a customer's registrations with the same timestamp, only the first can match.
        event_counts = batch_df.groupBy(*purchase_cols, "changed_at").agg(
            F.count("*").alias("line_count"), F.min("change_id").alias("change_id")
        )
        with staged(
            update.spark, anti_join_existing(event_counts, known_keys)
        ) as new_events:
            affected_keys = new_events.select("sls_cust_id").distinct()
            update.append(log_table, new_events.select(*registration_cols).dropna())
            existing = semi_join_keys(update.read(LATE_CUSTOMERS), affected_keys)
            purchases = (
                union_by_name([new_events.dropna(subset=purchase_cols), existing])
                .groupBy(*purchase_cols)
                .agg(F.sum("line_count").alias("line_count"))
            )
            matches = _with_registration(
                purchases, semi_join_keys(update.read(log_table), affected_keys)
            )
            update.upsert(LATE_CUSTOMERS, matches, affected_keys)

    inserts = changes.filter(F.col("change_op") == INSERT).withColumnRenamed(
        "cst_id", "sls_cust_id"
    )
    events = union_by_name(
        [delta.select(*purchase_cols), inserts.select(*registration_cols)]
    )
    events = events.dropna(subset=["sls_cust_id"])
    return TableSink(warehouse.silver, LATE_CUSTOMERS, MATCH_SCHEMA).start(
        events, process_batch, interval
    )


def stream_match_late_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Replay the extracts and change feed, matching new customers' sales to registrations."""
    dataset = Dataset.open(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = [
        dataset.raw(table) for table in (SALES_DELTA, CUSTOMER_CHANGES, CUSTOMERS)
    ]
    replay = Replay(warehouse.silver, LATE_CUSTOMERS, sources, restart)
    delta = replay.rows(dataset.raw(SALES_DELTA), FEED_SCHEMAS[SALES_DELTA])
    changes = replay.rows(dataset.raw(CUSTOMER_CHANGES), FEED_SCHEMAS[CUSTOMER_CHANGES])
    replay.run(
        lambda: start_late_customers(delta, changes, dataset.raw(CUSTOMERS), warehouse)
    )
    return warehouse.silver.read(LATE_CUSTOMERS)

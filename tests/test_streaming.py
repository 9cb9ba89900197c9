"""Tests that streams handle late data and recover from failures without losing or duplicating rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import count
from shutil import copytree, ignore_patterns

import pytest

from starloom.incremental.sales import upsert_sales_orders
from starloom.incremental.star import upsert_fact_sales
from starloom.plans.gold import load_gold
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEED_SCHEMAS,
    SALES,
    SALES_DELTA,
)
from starloom.plans.silver import silver_sales
from starloom.sources.extracts import read_line_stream
from starloom.sources.layers import Update, Warehouse, quarantine_table_name
from starloom.streaming import customers, sales
from starloom.streaming.replay import ReplayConflictError, read_parquet_stream
from tests.compare import assert_rows, values
from tests.tables import make_sales_row, write_extracts, write_tables

NOON = datetime(2025, 1, 15, 12)


class StreamInputFolder:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._path = str(folder)
        self._schema = schema
        self.stream = read_parquet_stream(spark, self._path, schema)

    def drop(self, *records):
        df = self._spark.createDataFrame(list(records), self._schema)
        df.coalesce(1).write.parquet(self._path, mode="append")


def change(change_id, operation, changed_at, customer_id=1, name=None):
    return (
        change_id,
        operation,
        changed_at,
        customer_id,
        None,
        name,
        None,
        None,
        None,
        None,
    )


def test_replay_requires_restart_when_source_has_new_rows(spark, warehouse, tmp_path):
    original_dir, extended_dir = (
        write_tables(tmp_path / str(n), crm_sales_details=[make_sales_row()] * n)
        for n in (1, 2)
    )
    assert values(
        sales.stream_daily_sales(spark, original_dir, warehouse.path), "line_count"
    ) == [1]
    with pytest.raises(ReplayConflictError, match="other source rows"):
        sales.stream_daily_sales(spark, extended_dir, warehouse.path)
    replayed_df = sales.stream_daily_sales(
        spark, extended_dir, warehouse.path, restart=True
    )
    assert values(replayed_df, "line_count") == [2]


def test_restarted_quality_monitor_does_not_duplicate_findings(
    spark, warehouse, tmp_path
):
    source_dir = write_tables(
        tmp_path / "source", crm_sales_delta=[(NOON, *make_sales_row())]
    )
    for _ in range(2):
        sales.stream_quality_monitor(spark, source_dir, warehouse.path, restart=True)
    assert warehouse.quality.read(sales.EXTRACT_FINDINGS).count() == 1


def test_late_sales_line_merges_two_buying_sessions(spark, warehouse, tmp_path):
    sales_input = StreamInputFolder(spark, tmp_path / "sales", BRONZE_SCHEMAS[SALES])

    def ingest_and_read_sessions(*lines):
        sales_input.drop(*lines)
        customers.start_buying_sessions(
            sales_input.stream, warehouse
        ).awaitTermination()
        return warehouse.gold.read(customers.BUYING_SESSIONS)

    assert (
        ingest_and_read_sessions(
            make_sales_row(day=20240101), make_sales_row(day=20240301)
        ).count()
        == 2
    )
    merged_df = ingest_and_read_sessions(make_sales_row(day=20240131))
    assert_rows(merged_df, [(1, date(2024, 1, 1), date(2024, 3, 1), 3, 150)])


def test_dropping_table_resets_checkpoint_and_missing_checkpoint_raises(
    spark, warehouse, tmp_path
):
    sales_input = StreamInputFolder(spark, tmp_path / "sales", BRONZE_SCHEMAS[SALES])
    sales_input.drop(make_sales_row())
    for _ in range(2):
        with warehouse.gold.update() as update:
            update.drop(customers.BUYING_SESSIONS)
        customers.start_buying_sessions(
            sales_input.stream, warehouse
        ).awaitTermination()
        assert values(warehouse.gold.read(customers.BUYING_SESSIONS), "line_count") == [
            1
        ]

    copy_path = copytree(
        warehouse.path, tmp_path / "copy", ignore=ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="progress of buying_spells"):
        customers.start_buying_sessions(
            sales_input.stream, Warehouse(spark, str(copy_path))
        )


def test_out_of_order_update_does_not_restore_deleted_customer(
    spark, warehouse, tmp_path
):
    changes_input = StreamInputFolder(
        spark, tmp_path / "changes", FEED_SCHEMAS[CUSTOMER_CHANGES]
    )
    query = customers.start_customer_states(
        changes_input.stream, warehouse, interval="100 milliseconds"
    )
    try:
        changes_input.drop(change(1, "D", NOON))
        query.processAllAvailable()
        changes_input.drop(
            change(1, "D", NOON), change(2, "U", NOON - timedelta(days=400), name="Ana")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    states_df = warehouse.silver.read(customers.CUSTOMER_STATES)
    assert_rows(states_df, [(1, *[None] * 6, True, 1, NOON, 2)])


def test_registration_within_window_matches_regardless_of_arrival_time(
    spark, warehouse, tmp_path
):
    delta_input = StreamInputFolder(
        spark, tmp_path / "delta", FEED_SCHEMAS[SALES_DELTA]
    )
    changes_input = StreamInputFolder(
        spark, tmp_path / "changes", FEED_SCHEMAS[CUSTOMER_CHANGES]
    )
    empty_customers_df = spark.createDataFrame([], BRONZE_SCHEMAS[CUSTOMERS])
    window = customers.REGISTRATION_MATCH_WINDOW
    epsilon = timedelta(microseconds=1)

    def ingest_and_read_matches(*registrations):
        changes_input.drop(*registrations)
        query = customers.start_late_customers(
            delta_input.stream, changes_input.stream, empty_customers_df, warehouse
        )
        query.awaitTermination()
        return values(warehouse.silver.read(customers.LATE_CUSTOMERS), "change_id")

    delta_input.drop((NOON, *make_sales_row()))
    outside_window = [
        change(1, "I", NOON - window - epsilon),
        change(2, "I", NOON + window + epsilon),
    ]
    assert ingest_and_read_matches(*outside_window, change(3, "U", NOON)) == [None]
    assert ingest_and_read_matches(change(4, "I", NOON + window)) == [4]
    assert ingest_and_read_matches(
        change(6, "I", NOON - window), change(5, "I", NOON - window)
    ) == [5]


def test_file_stream_appends_to_sales_table_after_upsert(spark, warehouse, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        crm_sales_details=[make_sales_row(f"SO{order}") for order in range(20)],
        crm_sales_delta=[
            (NOON, *make_sales_row("SO1", quantity=7)),
            (NOON, *make_sales_row(None)),
        ],
    )
    upsert_sales_orders(spark, source_dir, warehouse.path)
    line_stream = read_line_stream(
        spark, f"{write_extracts(tmp_path / 'extracts')}/{SALES}"
    )
    sales.start_sales_files(line_stream, warehouse).awaitTermination()

    order_df = warehouse.silver.read(SALES).filter("sls_ord_num = 'SO1'")
    assert_rows(order_df.select("sls_quantity", "extracted_at"), [(7, NOON), (2, None)])
    assert values(warehouse.silver.read(quarantine_table_name(SALES)), "line_text") == [
        "SO3,cut off\r"
    ]

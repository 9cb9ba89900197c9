"""Tests for full layer loads: output tables, audit records and failure recovery."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from starloom.jobs import discover_jobs
from starloom.plans import cleansing
from starloom.plans.dataset import Dataset
from starloom.plans.gold import build_gold, fact_sales, load_gold
from starloom.plans.loads import read_audit
from starloom.plans.refresh import build_warehouse
from starloom.plans.schemas import (
    CUSTOMERS,
    FACT_SALES,
    GOLD_SCHEMAS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.plans.silver import build_silver, recreate_customer_table
from starloom.quality.rules import GOLD_CHECKS, SILVER_CHECKS
from starloom.sources.layers import Warehouse, quarantine_table_name
from starloom.statements import build_statement
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan, values
from tests.tables import make_sales_row, write_extracts, write_tables

MONDAY = datetime(2026, 3, 2, 4)
TUESDAY = datetime(2026, 3, 3, 4)


def with_failing_sales(reader):
    def read_table(table):
        error_col = F.raise_error("the disk is gone").cast("string")
        return (
            reader(table).withColumn("sls_ord_num", error_col)
            if table == SALES
            else reader(table)
        )

    return read_table


def get_load_statuses(warehouse, layer, run_no):
    run_df = read_audit(warehouse).filter(
        (F.col("layer") == layer) & (F.col("run_no") == run_no)
    )
    return dict(run_df.select("table_name", "status").collect())


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    """Return a warehouse with the edge-case tables loaded into bronze, silver and gold."""
    dataset = Dataset.open(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    with warehouse.bronze.update() as update:
        for table in SILVER_SCHEMAS:
            update.replace(table, dataset.raw(table))
    build_silver(warehouse, dataset.raw, dataset.as_of)
    build_gold(warehouse, dataset.cleansed, dataset.as_of)
    return warehouse


def test_year_filter_uses_partition_pruning(stored):
    filtered_df = stored.gold.read(FACT_SALES).filter("order_year = 2023")
    assert "PartitionFilters: [isnotnull(order_year" in get_physical_plan(filtered_df)


def test_refresh_replaces_all_tables_and_skips_downstream_on_failure(
    spark, warehouse, tmp_path
):
    extracts_dir = write_extracts(tmp_path / "extracts")
    warehouse.gold.full_refresh("left_over", spark.range(1))
    dataset = build_warehouse(spark, extracts_dir, warehouse.path, MONDAY)

    day = date(2024, 1, 5)
    facts = [
        ("SO1", 1, 1, day, day, day, 2, 25, 50),
        ("SO2", None, 1, None, day, day, 1, 9, 9),
    ]
    assert_rows(dataset.star.fact, facts)
    assert_rows(
        dataset.star.sales("gender", "country").distinct(), [("Female", "Germany")]
    )
    assert set(dataset.gold.tables) == set(GOLD_SCHEMAS)
    assert values(dataset.bronze.read(quarantine_table_name(SALES)), "line_text") == [
        "SO3,cut off\r"
    ]
    assert values(dataset.silver.read(CUSTOMERS), "dwh_create_date") == [MONDAY]
    assert Dataset.open(spark, warehouse.path).as_of == MONDAY

    findings = warehouse.quality.snapshot()
    assert findings.has_all(
        check.findings_table for check in SILVER_CHECKS + GOLD_CHECKS
    )
    assert_rows(findings.read("fact_sales_fact_references"), facts[1:])
    audit_rows = read_audit(warehouse).collect()
    assert len(audit_rows) == 7 + 7 + 4 + 3
    assert all(row.status == "loaded" and row.seconds > 0 for row in audit_rows)

    with pytest.raises(SparkRuntimeException, match="cut off"):
        build_warehouse(spark, extracts_dir, warehouse.path, TUESDAY, strict=True)
    assert get_load_statuses(warehouse, "bronze", 2)[SALES] == "failed"
    assert get_load_statuses(warehouse, "silver", 2) == {}
    assert warehouse.bronze.read(SALES).count() == 2
    assert_rows(fact_sales(spark, warehouse.path), facts)


def test_failed_refresh_resumes_without_rereading_extracts(
    spark, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AnalysisException):
        patch.setattr(cleansing, "SALES_DATES", ["no_such_column"])
        build_warehouse(
            spark, write_extracts(tmp_path / "extracts"), warehouse.path, MONDAY
        )
    assert not warehouse.gold.snapshot().tables

    dataset = build_warehouse(
        spark, str(tmp_path / "nowhere"), warehouse.path, TUESDAY, resume=True
    )
    assert dataset.as_of == MONDAY and dataset.star.fact.count() == 2
    assert get_load_statuses(warehouse, "bronze", 2) == {}
    assert get_load_statuses(warehouse, "silver", 2)[CUSTOMERS] == "kept"


def test_resumed_load_skips_completed_tables(spark, warehouse, odd_dir):
    read_raw = Dataset.open(spark, odd_dir).raw
    with pytest.raises(SparkRuntimeException, match="the disk is gone"):
        build_silver(warehouse, with_failing_sales(read_raw), MONDAY, at_once=1)
    partial_snapshot = warehouse.silver.snapshot()
    assert set(partial_snapshot.tables) == {CUSTOMERS, PRODUCTS}
    errors_df = read_audit(warehouse).filter("error LIKE '%the disk is gone%'")
    assert_rows(
        errors_df.select("table_name", "status"), [(SALES, "failed"), (None, "failed")]
    )

    build_silver(Warehouse(spark, warehouse.path), read_raw, TUESDAY, resume=True)
    final_snapshot = warehouse.silver.snapshot()
    assert partial_snapshot.tables.items() <= final_snapshot.tables.items()
    skipped_tables = {
        table
        for table, status in get_load_statuses(warehouse, "silver", 2).items()
        if status == "kept"
    }
    assert skipped_tables == {CUSTOMERS, PRODUCTS}
    sales_df = final_snapshot.read(SALES)
    assert_rows(sales_df.select("dwh_create_date").distinct(), [(MONDAY,)])
    assert_matches_sql(
        sales_df.drop("dwh_create_date"), build_statement("silver_sales"), odd_dir
    )


def test_star_schema_is_replaced_atomically(spark, warehouse, odd_dir, tmp_path):
    load_gold(spark, odd_dir, warehouse.path)
    tables_before = warehouse.gold.snapshot().tables
    new_dataset = Dataset.open(
        spark, write_tables(tmp_path / "other", crm_sales_details=[make_sales_row()])
    )

    with pytest.raises(SparkRuntimeException):
        build_gold(warehouse, with_failing_sales(new_dataset.cleansed), MONDAY)
    assert warehouse.gold.snapshot().tables == tables_before
    assert set(get_load_statuses(warehouse, "gold", 2).values()) == {
        "discarded",
        "failed",
    }

    summary_df = load_gold(spark, new_dataset.source_dir, warehouse.path)
    assert_rows(
        summary_df.select("order_year", "row_count"), [(None, 0), (None, 0), (2024, 1)]
    )


def test_rows_violating_recreated_table_schema_are_quarantined(
    spark, warehouse, odd_dir
):
    warehouse.silver.full_refresh("people", spark.range(5))
    valid_df = recreate_customer_table(spark, odd_dir, warehouse.path, table="people")
    rejected_df = warehouse.silver.read(quarantine_table_name("people"))
    assert set(values(rejected_df, "cst_lastname")) == {"x" * 51}
    assert (
        valid_df.count() + rejected_df.count()
        == Dataset.open(spark, odd_dir).raw(CUSTOMERS).count()
    )

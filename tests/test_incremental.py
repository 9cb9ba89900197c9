"""Feeds produce the same tables whether loaded at once, in batches, out of order or twice."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starloom.incremental import history, nightly, sales, star
from starloom.plans.dataset import Dataset
from starloom.plans.gold import load_gold
from starloom.plans.refresh import build_warehouse
from starloom.plans.schemas import (
    CUSTOMER_CHANGES,
    FACT_SALES,
    NEXT_PRODUCTS,
    SALES,
    SALES_DELTA,
)
from starloom.plans.silver import load_silver
from starloom.sources import layers
from starloom.sources.layers import Update
from starloom.statements import build_statement
from tests.compare import assert_matches_sql, assert_rows, rows, values
from tests.tables import (
    generate_edge_case_tables,
    make_sales_row,
    write_extracts,
    write_table,
    write_tables,
)

EXTRACT_TIME = datetime(2025, 1, 2)


@pytest.fixture(scope="module")
def later_part_dir(tmp_path_factory):
    """Write the edge-case tables with only the newer half of the customer and sales feeds."""
    tables = generate_edge_case_tables()
    cutoff = datetime(2025, 1, 12)
    tables[CUSTOMER_CHANGES] = [
        row for row in tables[CUSTOMER_CHANGES] if row[2] > cutoff
    ]
    tables[SALES_DELTA] = [row for row in tables[SALES_DELTA] if row[0] > cutoff]
    return write_tables(tmp_path_factory.mktemp("later"), **tables)


def test_totals_reflect_changed_order_date_without_double_counting(
    spark, warehouse, tmp_path
):
    source_dir = write_tables(
        tmp_path / "source",
        crm_sales_details=[
            make_sales_row("SO1", day=20240105),
            make_sales_row("SO2", day=20240205),
        ],
        crm_sales_delta=[
            (EXTRACT_TIME, *make_sales_row("SO1", day=20240206, quantity=1)),
            (EXTRACT_TIME, *make_sales_row(None)),
        ],
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    restated_df = sales.refresh_monthly_totals(spark, source_dir, warehouse.path)
    assert_rows(
        restated_df, [(january, "P-1", 1, 50, 0, 0), (february, "P-1", 1, 50, 2, 75)]
    )

    sales.refresh_monthly_totals(spark, source_dir, warehouse.path)
    silver = warehouse.silver.snapshot()
    assert_rows(silver.read(sales.MONTHLY_TOTALS), [(february, "P-1", 2, 75)])
    assert_rows(
        silver.read(sales.UNNUMBERED_LINES), [(EXTRACT_TIME, *make_sales_row(None))]
    )
    assert_rows(silver.read(sales.APPLIED_EXTRACTS), [(EXTRACT_TIME, 2)])


def test_totals_are_restated_when_another_job_applied_extracts(
    spark, warehouse, odd_dir
):
    sales.upsert_sales_orders(spark, odd_dir, warehouse.path)
    for _ in range(2):
        restated_df = sales.refresh_monthly_totals(spark, odd_dir, warehouse.path)
        assert assert_matches_sql(
            restated_df, build_statement("refresh_monthly_totals"), odd_dir
        )


def test_upsert_rewrites_only_affected_files(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "PART_ROWS", 10)
    sales_rows = [make_sales_row(f"SO{order:03}") for order in range(100)]
    full_load_dir = write_tables(tmp_path / "a", crm_sales_details=sales_rows)
    star.upsert_fact_sales(spark, full_load_dir, warehouse.path)
    tables = ((warehouse.silver, SALES), (warehouse.gold, FACT_SALES))
    files_before = [set(layer.snapshot().files(name)) for layer, name in tables]
    incremental_dir = write_tables(
        tmp_path / "b",
        crm_sales_delta=[(EXTRACT_TIME, *make_sales_row("SO042", quantity=7))],
    )
    assert star.upsert_fact_sales(spark, incremental_dir, warehouse.path).count() == 100
    for (layer, name), files in zip(tables, files_before):
        assert len(files) == 10 and len(files - set(layer.snapshot().files(name))) == 1


def test_feeds_load_separately_without_reusing_surrogate_keys(
    spark, warehouse, tmp_path
):
    # The product with a null product number gets the highest surrogate key, and the first merge drops it.
    products = [
        (1, "AA-AA-P-1", "Tent", 5, "M", None, None),
        (2, None, "Odd", 5, "M", EXTRACT_TIME, None),
    ]
    full_load_dir = write_tables(tmp_path / "full", crm_prd_info=products)
    load_silver(spark, full_load_dir, warehouse.path)
    load_gold(spark, full_load_dir, warehouse.path)
    feeds = {
        SALES_DELTA: [
            (EXTRACT_TIME, *make_sales_row("SO2", "P-0", customer=3, day=20250101))
        ],
        CUSTOMER_CHANGES: [
            (1, "I", EXTRACT_TIME, 3, "KD3", "Bo", "Ek", "S", "M", EXTRACT_TIME)
        ],
        NEXT_PRODUCTS: [(3, "AA-AA-P-0", "Tarp", 5, "M", None, None)],
    }
    max_keys = []
    for feed, records in feeds.items():
        write_table(tmp_path / feed, feed, records)
        report_df = nightly.update_warehouse(
            spark, str(tmp_path / feed), warehouse.path
        )
        max_keys += report_df.select("max_customer_key", "max_product_key").collect()
    assert max_keys == [(None, None), (1, None), (1, 3)]


def test_repeated_merge_assigns_no_new_surrogate_keys(spark, warehouse, odd_dir):
    first_df = star.merge_product_dimension(spark, odd_dir, warehouse.path)
    second_df = star.merge_product_dimension(spark, odd_dir, warehouse.path)
    assert not first_df.filter("status = 'inserted'").isEmpty()
    assert rows(second_df.drop("status")) == rows(first_df.drop("status"))
    assert_rows(second_df.select("status").distinct(), [("unchanged",), ("retired",)])


def test_feed_only_load_updates_existing_star_schema(spark, warehouse, tmp_path):
    build_warehouse(
        spark, write_extracts(tmp_path / "extracts"), warehouse.path, EXTRACT_TIME
    )
    feeds_dir = tmp_path / "feeds"
    write_table(
        feeds_dir,
        CUSTOMER_CHANGES,
        [(1, "I", EXTRACT_TIME, 3, "KD3", "Bo", "Ek", "S", "M", EXTRACT_TIME)],
    )
    write_table(
        feeds_dir, NEXT_PRODUCTS, [(3, "AA-AA-P-0", "Tarp", 5, "M", None, None)]
    )
    write_table(
        feeds_dir,
        SALES_DELTA,
        [(EXTRACT_TIME, *make_sales_row("SO2", "P-0", customer=3, day=20250101))],
    )
    star.merge_customer_dimension(spark, str(feeds_dir), warehouse.path)
    star.merge_product_dimension(spark, str(feeds_dir), warehouse.path)
    star.upsert_fact_sales(spark, str(feeds_dir), warehouse.path)

    columns = ["order_number", "customer_key", "first_name", "product_key", "category"]
    assert_rows(
        Dataset.open(spark, warehouse.path).star.sales(*columns),
        [("SO1", 1, "Ana", 1, "Tents"), ("SO2", 2, "Bo", 2, "Tents")],
    )
    versions_df = history.customer_history(spark, str(feeds_dir), warehouse.path)
    assert_rows(
        versions_df.select("cst_id", "valid_from"), [(7, None), (3, EXTRACT_TIME)]
    )

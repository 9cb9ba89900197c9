"""Tests that loads and checks avoid rescanning large tables and clean up intermediate data."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom.operators.joins import measure_rows
from starloom.plans import gold
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import FACT_SALES, SALES
from starloom.plans.star import CUSTOMER
from starloom.quality.rules import SALES_LINE_CHECKS, find_invalid_sales
from starloom.session import clone_session
from starloom.sources.layers import Warehouse
from starloom.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.compare import get_physical_plan, rows


def is_on_disk(df):
    return any(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables_even_on_error(spark):
    unscoped_df = materialize(spark.range(3), "before")
    with pytest.raises(ValueError), scratch_scope(spark):
        outer_df = materialize(spark.range(3), "outer")
        with scratch_scope(spark):
            inner_df = materialize(outer_df, "inner")
        assert is_on_disk(outer_df) and not is_on_disk(inner_df)
        raise ValueError
    assert not is_on_disk(outer_df)
    assert materialize(unscoped_df, "after").count() == 3


def test_store_dimension_cleans_up_sorted_scratch_files(spark, sample_dir, warehouse):
    scratch_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(scratch_dir.rglob("sorted-*"))
    with warehouse.gold.update() as update:
        gold.store_dimension(update, CUSTOMER, Dataset.open(spark, sample_dir).cleansed)
    assert set(scratch_dir.rglob("sorted-*")) == paths_before
    assert warehouse.gold.read(CUSTOMER.table).count() > 0


def test_large_dimension_stats_are_recomputed_only_after_change(
    cluster_like, sample_dir, tmp_path, monkeypatch
):
    measured_keys = []

    def measure_rows_spy(keys_df, on):
        measured_keys.extend(on)
        return measure_rows(keys_df, on)

    monkeypatch.setattr(gold, "measure_rows", measure_rows_spy)
    dataset = Dataset.open(cluster_like, sample_dir)
    warehouse = Warehouse(cluster_like, str(tmp_path))
    gold.build_gold(warehouse, dataset.cleansed, dataset.as_of)
    fact_count = warehouse.gold.read(FACT_SALES).count()
    with warehouse.gold.update() as update:
        gold.append_facts(update, dataset.cleansed(SALES))
    assert measured_keys == ["product_number", "customer_id"]
    with warehouse.gold.update() as update:
        gold.store_dimension(update, CUSTOMER, dataset.cleansed)
        gold.append_facts(update, dataset.cleansed(SALES))
    assert measured_keys[2:] == ["customer_id"]
    assert warehouse.gold.read(FACT_SALES).count() == 3 * fact_count


@pytest.mark.parametrize("check", SALES_LINE_CHECKS, ids=lambda check: check.name)
def test_invalid_sales_include_all_line_check_violations(spark, odd_dir, check):
    dataset = Dataset.open(spark, odd_dir)
    violations = rows(check.find(dataset))
    assert violations and violations == rows(
        check.find(dataset.with_cleansed(SALES, find_invalid_sales(dataset)))
    )


def test_invalid_sales_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    generated_code = get_physical_plan(
        find_invalid_sales(Dataset.open(spark, sample_dir)), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000

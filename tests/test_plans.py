"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from starloom.jobs import discover_jobs
from starloom.operators import graphs, versions
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starloom.plans.star import FLAT_COLUMNS
from starloom.session import clone_session
from starloom.statements import build_statement
from tests.compare import assert_matches_sql, get_physical_plan


def get_job_plan(name, spark, source_dir):
    return get_physical_plan(discover_jobs()[name](spark, source_dir))


@pytest.mark.parametrize("table", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES])
def test_row_wise_cleansing_does_not_shuffle(spark, sample_dir, table):
    assert "Exchange" not in get_physical_plan(
        Dataset.open(spark, sample_dir).cleansed(table)
    )


def test_superseded_customer_records_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(Dataset.open(spark, sample_dir).cleansed(CUSTOMERS))
    _, plan_before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in plan_before_shuffle
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan_before_shuffle


def test_check_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_job_plan("check_due_dates", spark, sample_dir)
    assert "LessThan(sls_due_dt,19000101)" in plan
    assert "ReadSchema: struct<sls_ord_num:string,sls_due_dt:int>" in plan


def test_small_dimensions_are_broadcast_without_shuffling_fact_table(spark, sample_dir):
    plan = get_job_plan("fact_sales", spark, sample_dir)
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange", plan)


def test_large_dimensions_are_never_broadcast(cluster_like, sample_dir):
    assert "Broadcast" not in get_job_plan("fact_sales", cluster_like, sample_dir)


@pytest.mark.parametrize("name", ["sales_moving_totals", "product_yearly_growth"])
def test_windows_run_on_aggregates_and_share_one_shuffle(spark, sample_dir, name):
    plan = get_job_plan(name, spark, sample_dir)
    assert plan.count("Exchange") == 2
    assert "Window" not in plan.split("Exchange", 1)[1]


@pytest.mark.parametrize(
    "name",
    ["check_extract_files", "check_sales_date_order", "cleansing_impact", "fact_sales"],
)
def test_codegen_stays_below_jit_method_size_limit(spark, sample_dir, name):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    generated_code = get_physical_plan(
        discover_jobs()[name](session, sample_dir), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_page_rank_shuffles_only_scores_and_splits_high_degree_nodes(
    cluster_like, odd_dir, monkeypatch
):
    propagate_scores, plan_lines = graphs.pass_on, []

    def propagate_spy(*args):
        contribs_df = propagate_scores(*args)
        if not plan_lines:
            contribs_df.collect()
            plan_lines.extend(get_physical_plan(contribs_df).splitlines())
        return contribs_df

    monkeypatch.setattr(graphs, "pass_on", propagate_spy)
    monkeypatch.setattr(graphs, "ARCS_PER_SLICE", 2)
    ranks_df = discover_jobs()["product_copurchase_rank"](cluster_like, odd_dir)
    assert_matches_sql(ranks_df, build_statement("product_copurchase_rank"), odd_dir)
    edge_side_plan = re.search(
        "(?s)SortMergeJoin(.*?)InMemoryTableScan", "\n".join(plan_lines)
    )[1]
    assert "Exchange" not in edge_side_plan and "Sort" not in edge_side_plan


def test_wider_dimension_is_joined_after_last_sales_shuffle(cluster_like, odd_dir):
    flat_df = Dataset.open(cluster_like, odd_dir).star.sales(*FLAT_COLUMNS)
    shuffle_inputs = re.findall(
        r"Exchange\nInput.*order_number.*", get_physical_plan(flat_df, "formatted")
    )
    assert shuffle_inputs and not any(
        "product_name" in columns for columns in shuffle_inputs
    )


def test_versions_are_broadcast_when_measured_size_is_small(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(versions, "VERSIONS_PER_PAGE", 1)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    margins_df = discover_jobs()["margin_at_order_date"](session, odd_dir)
    assert get_physical_plan(margins_df).count(
        "BroadcastHashJoin"
    ) == 2 and "SortMergeJoin" not in get_physical_plan(margins_df)
    assert assert_matches_sql(
        margins_df, build_statement("margin_at_order_date"), odd_dir
    )

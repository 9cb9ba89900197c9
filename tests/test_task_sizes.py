"""Tests that larger inputs increase task count rather than task size, without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import session
from starloom.jobs import discover_jobs
from starloom.operators.joins import lookup_join
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.session import clone_session, get_sized_session
from starloom.sources import layers
from tests.compare import get_physical_plan, rows


@pytest.fixture
def caller(spark, monkeypatch):
    """Return a session with two shuffle partitions, with TASK_BYTES lowered so a few KB count as large."""
    monkeypatch.setattr(session, "TASK_BYTES", 4096)
    return clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


def shuffle_partitions(df):
    exchange = get_physical_plan(df.repartition(df.columns[0])).split(
        "hashpartitioning("
    )[1]
    return int(exchange.split(")")[0].split(",")[-1])


def test_shuffle_partitions_scale_with_input_without_changing_caller_config(
    caller, odd_dir
):
    original_conf = caller.conf.getAll
    small_df, large_df = (
        get_sized_session(caller, size).range(1) for size in (2**16, 2**20)
    )
    assert shuffle_partitions(large_df) == 16 * shuffle_partitions(small_df)
    assert shuffle_partitions(Dataset.open(caller, odd_dir).raw(SALES)) > 2
    assert get_sized_session(caller, 4096) is caller
    assert caller.conf.getAll == original_conf


def test_view_of_large_table_is_visible_in_caller_session(caller, odd_dir):
    published_df = discover_jobs()["product_versions_view"](caller, odd_dir)
    assert rows(caller.table("product_versions")) == rows(published_df)


def test_skewed_join_key_is_split_when_it_exceeds_task_size(caller, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 2**16)
    caller.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    caller.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    sized_session = get_sized_session(caller, 2**20)
    sales_df = sized_session.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS customer", "xxhash64(id) AS amount"
    )
    countries_df = sized_session.range(60_000).selectExpr(
        "id AS customer", "id % 9 AS country"
    )
    by_partition = lookup_join(sales_df, countries_df, ["customer"]).groupBy(
        F.spark_partition_id()
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.max("amount"), F.max("country")
    ).collect()
    assert sum(partition.rows for partition in partition_stats) == 60_000
    assert max(partition.rows for partition in partition_stats) < 10_000

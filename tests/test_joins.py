"""Joins return the same rows under every strategy and spread skewed keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.session import clone_session
from tests.compare import assert_rows, get_physical_plan, rows

LEFT = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
RIGHT_ROWS = [(1, 10), (2, None), (None, 30), (4, 40), *((1, n) for n in range(50))]


def join_inputs(spark):
    return (
        spark.createDataFrame(LEFT, "key INT, tag STRING"),
        spark.createDataFrame(RIGHT_ROWS, "key BIGINT, value INT"),
    )


@pytest.mark.parametrize(
    ("limits", "strategy"),
    [
        ({}, "BroadcastHashJoin"),
        ({"BROADCAST_BYTES": 100}, "SortMergeJoin"),
        ({"BROADCAST_BYTES": 100, "ROWS_PER_TASK": 20}, "LeftAnti"),
    ],
)
def test_lookup_join_selects_strategy_by_measured_size(
    spark, monkeypatch, limits, strategy
):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    left_df, right_df = join_inputs(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    )
    for lookup_df in (right_df, right_df.select("key")):
        joined_df = joins.lookup_join(left_df, lookup_df, ["key"])
        assert strategy in get_physical_plan(joined_df)
        assert ("Broadcast" in get_physical_plan(joined_df)) == (not limits)
        assert rows(joined_df) == rows(left_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("limit", [1000, 10])
def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    left_df, right_df = join_inputs(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"})
    )
    keys_df = right_df.select("key").distinct()
    assert (
        "Broadcast" in get_physical_plan(joins.semi_join_keys(left_df, keys_df))
    ) == (limit == 1000)
    assert_rows(
        joins.semi_join_keys(left_df, keys_df), [row for row in LEFT if row[0] != 3]
    )
    assert_rows(joins.without_keys(left_df, keys_df), [(3, "c")])
    assert_rows(joins.anti_join_existing(left_df, right_df.select("key")), [(3, "c")])


def test_does_not_broadcast_when_disabled_in_session(cluster_like):
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(*join_inputs(cluster_like), ["key"])
    )
    assert not joins.fits_broadcast(cluster_like.range(1))


def test_null_keys_match_only_in_null_safe_join(cluster_like):
    left_df, right_df = join_inputs(cluster_like)
    assert_rows(
        joins.skew_aware_join(left_df, right_df, ["key"], "left_anti"),
        [(3, "c"), (None, "d")],
    )
    assert_rows(
        joins.skew_aware_join(
            left_df, right_df, ["key"], "left_anti", nulls_equal=True
        ),
        [(3, "c")],
    )


def test_skewed_key_is_split_when_joining_to_aggregate(cluster_like):
    facts_df = cluster_like.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined_df = joins.skew_aware_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], "left"
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("noise"), F.max("count")
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    assert sum(row_counts) == 60_000 and max(row_counts) < 10_000

"""Tests for atomic table updates in warehouse layers."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.operators.dimensions import assign_surrogate_key
from starloom.session import clone_session
from starloom.sources import layers, scratch
from starloom.sources.catalog import register_layer
from starloom.sources.layers import (
    ConcurrentUpdateError,
    TableNotFoundError,
    side_table_name,
)
from tests.compare import assert_rows, get_physical_plan, rows, values


def test_changes_are_visible_only_after_commit_and_old_snapshots_stay_readable(
    spark, warehouse
):
    gold = warehouse.gold
    gold.full_refresh("a", spark.range(1))
    old_snapshot = gold.snapshot()
    with gold.update() as update:
        update.replace("a", spark.range(2))
        update.replace("b", spark.range(3))
        assert gold.read("a").count() == 1 and "b" not in gold.snapshot()
    assert [gold.read(name).count() for name in "ab"] == [2, 3]
    assert old_snapshot.read("a").count() == 1


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.gold.full_refresh("a", spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('broken')) AS id"
    )
    with pytest.raises(SparkRuntimeException), warehouse.gold.update() as update:
        update.replace("b", spark.range(5))
        update.replace("a", failing_df)
    assert_rows(warehouse.gold.read("a"), [(0,)])
    with pytest.raises(TableNotFoundError):
        warehouse.gold.read("b")


def test_task_retries_do_not_lose_or_duplicate_rows(cluster_like, warehouse):
    @F.udf("bigint")
    def flaky_udf(value):
        if value % 5000 == 4999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return value

    ids_df = cluster_like.range(20_000, numPartitions=4).select(
        flaky_udf("id").alias("id")
    )
    keyed_df = assign_surrogate_key(ids_df, "key", ["id"]).withColumn(
        "id", flaky_udf("id")
    )
    assert_rows(
        warehouse.gold.full_refresh("a", keyed_df), [(n + 1, n) for n in range(20_000)]
    )
    assert warehouse.gold.snapshot().row_count("a") == 20_000


def test_concurrent_updates_conflict_only_on_same_table(spark, warehouse):
    gold = warehouse.gold
    with gold.update() as update:
        update.replace("a", spark.range(1))
        gold.full_refresh("b", spark.range(2))
    assert gold.snapshot().has_all("ab")
    with pytest.raises(ConcurrentUpdateError), gold.update() as update:
        update.append("a", spark.range(1))
        gold.full_refresh("a", spark.range(7))
    assert gold.read("a").count() == 7


def test_recreating_table_drops_old_schema_rows_and_side_tables(spark, warehouse):
    with warehouse.silver.update() as update:
        for name in ("a", side_table_name("a", "log"), "ab"):
            update.replace(name, spark.range(1))
    with warehouse.silver.update() as update:
        update.create("a", "name STRING")
    assert set(warehouse.silver.snapshot().tables) == {"a", "ab"}
    assert warehouse.silver.read("a").dtypes == [("name", "string")]
    assert warehouse.silver.read("a").isEmpty()


def test_mixed_upserts_and_appends_match_in_memory_reference(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layers, "PART_ROWS", 5)
    rng = Random(3)
    layer = warehouse.silver
    schema = "key INT, value INT"
    expected = [(key, 0) for key in [*range(60), None, 1, 1]]
    layer.full_refresh("t", spark.createDataFrame(expected, schema))
    for step in range(1, 8):
        keys = rng.sample([None, *range(5), 70], 4)
        new_rows = [(key, step) for key in rng.choices(keys, k=3)]
        with layer.update() as update:
            if step == 2:
                update.append("t", spark.createDataFrame(new_rows, schema))
            else:
                keys_df = spark.createDataFrame([(key,) for key in keys], "key INT")
                update.upsert("t", spark.createDataFrame(new_rows, schema), keys_df)
                expected = [row for row in expected if row[0] not in keys]
        expected += new_rows
        assert_rows(layer.read("t"), expected)
        assert layer.snapshot().row_count("t") == len(expected)


def test_successive_updates_rewrite_only_affected_files(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "PART_ROWS", 100)
    layer = layers.Warehouse(cluster_like, str(tmp_path / "a b%")).silver

    def count_rows_written():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    layer.full_refresh("t", cluster_like.range(0, 2000, numPartitions=2))
    for step in range(1, 6):
        updates_df = cluster_like.range(300 * step, 300 * step + 50)
        with layer.update() as update:
            update.upsert("t", updates_df, updates_df)
        assert count_rows_written() == 2000 + 100 * step
    with layer.update() as update:
        update.append("t", cluster_like.range(300, 301))
    assert count_rows_written() == 2501
    assert_rows(layer.read("t"), [(key,) for key in [*range(2000), 300]])
    assert not re.search("Join|Exchange|Union", get_physical_plan(layer.read("t")))


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_upsert_does_not_shuffle_unchanged_rows_in_large_files(
    spark, warehouse, monkeypatch, partition_by
):
    original_write, plans = layers.Update._write, []

    def write_spy(update, name, df, *args):
        plans.append(get_physical_plan(df))
        return original_write(update, name, df, *args)

    monkeypatch.setattr(layers, "TASK_BYTES", 10)
    monkeypatch.setattr(layers.Update, "_write", write_spy)
    target_df = spark.range(100).selectExpr(
        "nullif(id, 50) AS id", "int(id % 2) AS part"
    )
    updates_df = spark.range(0, 120, 10).selectExpr("id", "7 AS part", "'new' AS note")
    with warehouse.silver.update() as update:
        update.replace("t", target_df, partition_by)
        update.upsert("t", updates_df, updates_df.select("id"), spark.range(1, 2))
    plan_after_scan, _ = plans[-1].split("FileScan")
    assert "Exchange" not in plan_after_scan
    expected = [(n, n % 2, None) for n in range(2, 100) if n % 10]
    expected += [(None, 0, None), *((n, 7, "new") for n in range(0, 120, 10))]
    assert_rows(warehouse.silver.read("t"), expected)
    assert warehouse.silver.snapshot().row_count("t") == len(expected)


def test_upserted_table_is_consistent_across_read_sql_and_compaction(spark, warehouse):
    gold = warehouse.gold
    with gold.update() as update:
        update.create("unfilled", "id INT")
        update.replace(
            "t", spark.range(40).selectExpr("id", "int(id % 2) AS part"), ["part"]
        )
        updates_df = spark.range(1, 2).selectExpr("id", "0 AS part", "'new' AS note")
        update.upsert("t", updates_df, spark.range(1, 3))
    expected = [
        (1, 0, "new"),
        *((n, n % 2, None) for n in range(40) if n not in (1, 2)),
    ]
    assert_rows(gold.read("t"), expected)

    register_layer(gold)
    assert_rows(spark.sql("SELECT * FROM gold.t"), expected)
    assert get_physical_plan(spark.table("gold.t")).count("FileScan") == 1
    assert spark.table("gold.unfilled").dtypes == [("id", "int")]

    unused_paths = gold.unused_paths()
    assert unused_paths and all(Path(path).is_file() for path in unused_paths)
    assert {1, 2} <= set(values(spark.read.parquet(*unused_paths), "id"))
    assert not set(unused_paths) & {
        f"{gold.path}/{file}" for file in gold.snapshot().files("t")
    }
    gold.compact()
    assert_rows(gold.read("t"), expected)
    assert len(gold.unused_paths()) == 2


def test_layer_remains_usable_after_old_manifest_is_deleted(spark, warehouse, tmp_path):
    for size in (1, 2):
        warehouse.gold.full_refresh("a", spark.range(size))
    min(tmp_path.rglob("0*.json")).unlink()
    warehouse.gold.full_refresh("b", spark.range(3))
    assert [warehouse.gold.read(name).count() for name in "ab"] == [2, 3]


def test_intermediate_results_are_written_to_shared_folder(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = scratch.materialize(
        session.range(3).selectExpr("rand() AS x"), "numbers"
    )
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert rows(materialized_df) == rows(materialized_df.repartition(2))

    with scratch.staged(session, session.range(2)) as staged_df:
        assert sorted(values(staged_df, "id")) == [0, 1]
    assert not list(tmp_path.rglob("staged-*"))

    checkpoint = scratch.iteration_store(session, "step")
    df = session.range(1)
    for _ in range(5):
        df = checkpoint(df.selectExpr("id + 1 AS id"))
    assert values(df, "id") == [5] and len(list(tmp_path.rglob("step-*"))) == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_raises_on_cluster_without_shared_folder(
    spark, monkeypatch, master
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.starloom.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.scratch_path(spark, "anything")

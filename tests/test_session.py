"""Tests for session cloning and concurrent job execution."""

from __future__ import annotations

from threading import Barrier

import pytest

from starloom.session import run_concurrently, clone_session


def test_cloned_session_inherits_modifiable_configs(spark):
    parent = clone_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    parent.conf.set("spark.checkpoint.dir", "/elsewhere")
    parent.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    inherited = {"spark.sql.shuffle.partitions": "3", "fs.example.endpoint": "nearby"}
    for key, value in (inherited | {"spark.sql.files.maxPartitionNum": "5"}).items():
        parent.conf.set(key, value)

    cloned = clone_session(parent, {"spark.sql.files.maxPartitionNum": None})
    assert inherited.items() <= cloned.conf.getAll.items()
    assert cloned.conf.get("spark.sql.files.maxPartitionNum") is None
    assert parent.conf.get("spark.sql.files.maxPartitionNum") == "5"


def test_tasks_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier, results = Barrier(2, timeout=30), []

    def failing_task():
        barrier.wait()
        raise ValueError("first")

    def successful_task():
        barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [failing_task, successful_task])
    assert results == [3]

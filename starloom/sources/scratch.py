"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder().name


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, checkpoint_dir).make_temporary(
            "starloom"
        )
    return _application_folders[cache_key]


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or _application_folder(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when its scope or the application exits."""
    return f"{_current_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. The block must write its final result elsewhere."""
    with Folder(spark, _application_folder(spark)).temporary("scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with ``spark`` (default: its own session).

    This truncates the lineage and gives later plans column pruning and accurate sizes for joins.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def iteration_store(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a checkpoint function for loops where each iteration reads only the previous result.

    Only the last two results are retained, so disk usage does not grow with the iteration count.
    """
    checkpoint_dirs = Folder(spark, _current_folder(spark)).successive(label)

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{next(checkpoint_dirs)}/rows"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return checkpoint


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on exit, so streaming jobs do not accumulate scratch data."""
    with Folder(spark, _application_folder(spark)).temporary("staged") as path:
        df.write.parquet(f"{path}/rows")
        yield spark.read.schema(df.schema).parquet(f"{path}/rows")

"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Cleansing is expensive enough to split even a few megabytes of Parquet across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Write the fact table's year partitions concurrently to avoid a sort in each task.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Keep streaming state on disk so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh has more stages than the default codegen cache holds, and streams reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target compressed file or shuffle input per task. The in-memory size is over ten times larger.
TASK_BYTES = 16 * 2**20
# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4

_PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    # Below this threshold, a single task sorts and joins all sales of a catch-all customer.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_parent_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results.

    ``memory`` (e.g. ``"8g"``) sets the driver memory. In local mode, all work runs in that JVM.
    """
    builder = SparkSession.builder.appName("starloom").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Clone ``spark`` with its SQL config and apply ``settings``; ``None`` unsets a key."""
    cloned_session = spark.newSession()
    initial_conf = cloned_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        # Also copy non-Spark settings, such as file system credentials.
        is_changed = initial_conf.get(key) != value
        if is_changed and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        if value is None:
            cloned_session.conf.unset(key)
        else:
            cloned_session.conf.set(key, value)
    return cloned_session


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def get_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session that scales partition count, rather than partition size, with the input.

    With a fixed number of shuffle partitions, every sort and hash table grows with the input until
    it spills. Settings that already give smaller partitions are preserved. ``spark`` is never
    modified, and is returned as is if no overrides are needed.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    settings = {
        key: TASK_BYTES
        for key in _PARTITION_SIZE_CONF_KEYS
        if _get_conf_bytes(spark, key) > TASK_BYTES
    }
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_CONF_KEY, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if (
        required_partitions := input_bytes * SHUFFLE_EXPANSION_FACTOR // TASK_BYTES
    ) > int(current_partitions):
        settings[_INITIAL_PARTITIONS_CONF_KEY] = required_partitions
    if not settings:
        return spark
    sized_session = clone_session(
        spark, {key: str(value) for key, value in settings.items()}
    )
    _parent_sessions[sized_session] = get_parent_session(spark)
    return sized_session


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the original session of a ``get_sized_session`` clone, otherwise ``spark`` itself."""
    return _parent_sessions.get(spark, spark)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run ``tasks`` in a thread pool to improve executor utilization.

    Results are returned in task order. All tasks finish before the first error is raised.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(at_once or max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]

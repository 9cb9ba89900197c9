"""Equi-joins that stay parallel when the join keys are skewed on either side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from starloom.functions.measures import total
from starloom.functions.text import quoted
from starloom.sources.scratch import materialize

BROADCAST_BYTES = 128 * 2**20
# A key is hot if its hash bucket exceeds the average by more than this many rows.
ROWS_PER_TASK = 1_000_000
KEY_BUCKETS = 1024

# Maps a DataFrame and its key columns to (size in bytes, has hot key), like ``measure_rows``.
SizeEstimator = Callable[[DataFrame, Sequence[str]], tuple[int, bool]]


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join on shared column names so that adaptive query execution can always split hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That fails whenever an adjacent join or
    aggregation uses the same key. Adding a hash of the key to the condition gives the join its
    own dedicated shuffles. ``where`` is an additional join condition.
    """
    prefix = "_"
    while any(column.startswith(prefix) for column in (*left.columns, *right.columns)):
        prefix += "_"
    aliases = {key: f"{prefix}right_{key}" for key in on}
    left_hash_col = f"{prefix}route"
    right_hash_col = f"{prefix}other_route"
    conditions = [F.col(left_hash_col) == F.col(right_hash_col)]
    conditions += [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_equal
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    # Cast to a common type, because equal keys of different widths hash differently.
    key_schema = left.select(*on).union(right.select(*on)).schema
    key_hash = F.hash(*[F.col(field.name).cast(field.dataType) for field in key_schema])
    hashed_left = left.withColumn(left_hash_col, key_hash)
    hashed_right = right.withColumn(right_hash_col, key_hash).withColumnsRenamed(
        aliases
    )
    joined = hashed_left.join(hashed_right, conditions, how)
    return joined.drop(left_hash_col, right_hash_col, *aliases.values())


def _estimate_field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(to_json({quoted(field.name)})), 0)"


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(" + ".join(["16L", *map(_estimate_field_bytes, df.schema)]))


def measure_rows(df: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the estimated in-memory size in bytes and whether there is a hot key.

    Keys are counted by hash bucket, so this takes one scan and shuffles only the bucket totals.
    """
    buckets = df.groupBy(F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))).agg(
        F.count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
    )
    excess_rows = F.max("rows") - F.sum("rows") / KEY_BUCKETS
    size_bytes, has_hot_key = buckets.agg(
        total("bytes"), excess_rows > ROWS_PER_TASK
    ).first()
    return size_bytes, bool(has_hot_key)


def get_plan_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and ``df`` is small enough for it.

    It fits if its plan size is within Spark's threshold or it measures at most ``BROADCAST_BYTES``.
    """
    plan_bytes = get_plan_size_bytes(df)
    threshold = _broadcast_threshold(df)
    if threshold < 0:
        return False
    return (
        plan_bytes <= threshold
        or df.agg(total(_estimate_row_bytes(df))).first()[0] <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits, to avoid shuffling the other side of a join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(
        df, broadcast_if_small(keys), keys.columns, how, nulls_equal=True
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match the distinct ``keys``. If ``keys`` is small, ``df`` is not shuffled."""
    return _filter_by_keys(df, keys, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows with no match in ``keys``. As in ``semi_join_keys``, the join is null-safe."""
    return _filter_by_keys(df, keys, "left_anti")


def anti_join_existing(batch: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the batch rows whose keys are not in ``existing_keys``.

    For a small batch, the much larger ``existing_keys`` is scanned but not shuffled.
    """
    matched_keys = semi_join_keys(
        existing_keys, batch.select(*existing_keys.columns).distinct()
    ).distinct()
    return skew_aware_join(
        batch, matched_keys, existing_keys.columns, "left_anti", nulls_equal=True
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size_estimator: SizeEstimator = measure_rows,
) -> DataFrame:
    """Left join on shared column names, choosing the join strategy from the size of ``right``.

    ``right`` is measured unless its plan size is already small. Up to ``BROADCAST_BYTES`` it is
    broadcast to avoid shuffling ``left``. Above that, or if the session disables broadcasts, both
    sides are shuffled and hot keys are split. Spark can only split the left side of a left join,
    so if ``right`` has a hot key, matched and unmatched rows are computed separately.
    """
    on = list(on)
    right = right.dropna(subset=on)
    plan_bytes = get_plan_size_bytes(right)
    threshold = _broadcast_threshold(right)
    if plan_bytes <= threshold:
        return left.join(right, on, "left")
    if len(right.columns) == len(on):
        # With no columns to add, only duplicate keys can affect the join result.
        duplicate_keys = (
            right.groupBy(*on).agg(F.count("*").alias("_rows")).filter("_rows > 1")
        )
        right = materialize(
            skew_aware_join(right, duplicate_keys, on, "left_semi"), "repeats"
        )
    size_bytes, has_hot_key = size_estimator(right, on)
    if threshold >= 0 and size_bytes <= BROADCAST_BYTES:
        return left.join(F.broadcast(right), on, "left")
    if not has_hot_key:
        return skew_aware_join(left, right, on, "left")
    unmatched = skew_aware_join(left, right.select(*on).distinct(), on, "left_anti")
    return skew_aware_join(left, right, on).unionByName(
        unmatched, allowMissingColumns=True
    )

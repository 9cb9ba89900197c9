"""Versioned records: deduplication, validity periods, as-of joins and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_aware_join
from starloom.operators.ranks import top_n_per_key
from starloom.operators.windows import (
    earlier,
    hour_slices,
    later,
    add_running_aggregates,
)
from starloom.sources.scratch import materialize

MAX_SALT_BUCKETS = 1024
VERSIONS_PER_PAGE = 64


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the row with the greatest ``order_by`` per key, ranking nulls lowest.

    Ties go to the smallest ``tiebreak``, so that the result does not depend on row order.
    """
    sort_cols = [*map(F.desc, order_by), *tiebreak]
    return top_n_per_key(df, keys, sort_cols, 1, "_place").drop("_place")


def derive_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the latest version.

    A row with any same-day successor ends on the previous day, regardless of which row is next.
    These rows are resolved in salted windows first, so a hot key's unsalted window receives only
    one row per day and salt.
    """
    start_date = F.col(start).cast("date")
    sort_cols = [start, *tiebreak]
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALT_BUCKETS
    )
    # Hashing the sort columns spreads distinct rows, and the partition ID spreads duplicates.
    salt = F.pmod(F.xxhash64(*sort_cols, F.spark_partition_id()), F.lit(num_salts))
    salted_window = Window.partitionBy(*keys, "_group").orderBy(*sort_cols)
    is_resolved = F.col("_settled")
    unresolved_window = Window.partitionBy(
        *keys, F.when(is_resolved, F.col("_group"))
    ).orderBy(*sort_cols)
    next_start_date = F.when(is_resolved, start_date).otherwise(
        F.lead(start_date).over(unresolved_window)
    )
    return (
        df.withColumn("_group", F.struct(start_date.alias("day"), salt.alias("salt")))
        .withColumn("_settled", F.lead(F.lit(True), 1, False).over(salted_window))
        .withColumn(end, F.date_sub(next_start_date, 1))
        .drop("_group", "_settled")
    )


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose ``end_col`` is null."""
    return df.filter(F.col(end_col).isNull())


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, day: str, start: str
) -> DataFrame:
    """Left join each row to its key's version with the latest ``start`` on or before ``day``.

    ``versions`` must have at most one row per key and start date, which bounds a key's history by
    the number of days. Long histories are split into pages, and each row joins to its page and
    then its version to avoid a comparison with every version of the key. Both tables are measured,
    and ``df`` is shuffled only when one is too large to broadcast.
    """
    window = Window.partitionBy(key).orderBy(start)
    page = F.floor((F.row_number().over(window) - 1) / VERSIONS_PER_PAGE)
    history = materialize(
        versions.dropna(subset=[key, start]).withColumns(
            {"_until": F.lead(start).over(window), "_page": page}
        ),
        "timeline",
    )
    valid_to = F.col("_until")
    is_in_effect = (F.col(start) <= F.col(day)) & (
        valid_to.isNull() | (F.col(day) < valid_to)
    )

    overflow_versions = history.filter(F.col("_page") > 0)
    if overflow_versions.isEmpty():
        paged_df = df.withColumn("_page", F.lit(0))
    else:
        page_ranges = overflow_versions.groupBy(key, "_page").agg(
            F.min(start).alias(start), F.max_by("_until", start).alias("_until")
        )
        page_matches = skew_aware_join(
            df, broadcast_if_small(page_ranges), [key], "left", where=is_in_effect
        )
        paged_df = page_matches.drop(start, "_until").fillna({"_page": 0})
    joined = skew_aware_join(
        paged_df,
        broadcast_if_small(history),
        [key, "_page"],
        "left",
        where=is_in_effect,
    )
    return joined.drop("_page", "_until")


def build_scd2_history(
    events: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    is_deleted: Column,
) -> DataFrame:
    """Build SCD Type 2 history from change events, with one row per version of each key.

    There must be at most one event per key and timestamp; a null timestamp marks the initial
    state. Events that leave ``tracked_cols`` unchanged are ignored, and delete events only close
    the current version. Adds ``version_no``, ``valid_from``, the exclusive ``valid_to`` and
    ``is_current``.
    """
    hour_bucket = F.coalesce(hour_slices(time_col), F.lit(-(2**63)))
    states = events.select(
        key, time_col, F.when(~is_deleted, F.struct(*tracked_cols)).alias("_state")
    )
    previous_event = earlier(F.max, F.struct(time_col, "_state"))
    state_changes = (
        add_running_aggregates(
            states, [key], [time_col], hour_bucket, _previous=previous_event
        )
        .filter(~F.col("_state").eqNullSafe(F.col("_previous._state")))
        .drop("_previous")
    )
    is_new_version = F.col("_state").isNotNull()
    periods = add_running_aggregates(
        state_changes,
        [key],
        [time_col],
        hour_bucket,
        _opened=earlier(F.sum, is_new_version.cast("long")),
        valid_to=later(F.min, F.col(time_col)),
    )
    return periods.filter(is_new_version).select(
        key,
        (F.col("_opened") + 1).cast("int").alias("version_no"),
        "_state.*",
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )

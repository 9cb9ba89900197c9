"""Skew-resistant running aggregates that avoid processing an entire key in one task.

Each key's rows are split into ordered slices, such as hourly buckets. Each slice is aggregated
locally, one row per slice propagates the totals across the key's slices, and the two results are
combined. A window partition holds at most one slice, or one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding or following rows; see ``earlier`` and ``later``."""

    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        """Return the running aggregate of ``value`` over ``window``, excluding the current row.

        Following rows are aggregated by reversing the sort order, because Spark recomputes an
        unbounded following frame for every row.
        """
        ordered_window = window.orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def earlier(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over the preceding rows; an empty sum is 0."""
    return RunningAggregate(aggregate, value, F.asc)


def later(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over the following rows; an empty sum is 0."""
    return RunningAggregate(aggregate, value, F.desc)


def hour_slices(timestamp_col: str) -> Column:
    """Return hourly slice IDs for rows ordered by a timestamp."""
    return F.unix_date(F.col(timestamp_col).cast("date")).cast("long") * 24 + F.hour(
        timestamp_col
    )


def integer_slices(integer_col: str) -> Column:
    """Return slice IDs for rows ordered by an integer, with 65,536 consecutive values per slice."""
    return F.shiftright(integer_col, 16)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, computed per key in ascending ``order_by``.

    ``order_by`` must be unique within each key. ``slice_id`` must be non-null and non-decreasing
    in that order.
    """
    slice_window = Window.partitionBy(*keys, "_slice")
    # The first rows of a key's slices share a window partition; other rows stay partitioned by slice.
    cross_slice_window = Window.partitionBy(
        *keys, F.when(~F.col("_is_head"), F.col("_slice"))
    )

    local_cols = {"_is_head": F.row_number().over(slice_window.orderBy(*order_by)) == 1}
    carry_cols, combined_cols = {}, {}
    for name, measure in measures.items():
        carry_name = f"_carry_{name}"
        local_cols[name] = measure.over(measure.value, slice_window, order_by)
        local_cols[carry_name] = measure.aggregate(measure.value).over(slice_window)
        cross_slice_agg = measure.over(
            F.col(carry_name), cross_slice_window, ["_slice"]
        )
        carry_cols[carry_name] = F.when(F.col("_is_head"), cross_slice_agg)
        combined_cols[name] = _COMBINERS[measure.aggregate](
            F.col(name), F.max(carry_name).over(slice_window)
        )

    sliced_df = df.withColumn("_slice", slice_id)
    result_df = (
        sliced_df.withColumns(local_cols)
        .withColumns(carry_cols)
        .withColumns(combined_cols)
    )
    return result_df.drop("_slice", "_is_head", *carry_cols)

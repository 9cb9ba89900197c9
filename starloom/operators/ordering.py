"""Global row numbers and running totals without a single-partition window.

An unpartitioned window sends every row to one task. Instead, the table is range-partitioned and
sorted, and each partition is processed independently and offset by the totals of those before it.
The partitions are materialized first, because range bounds are sampled and can differ between
evaluations.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.sources.scratch import materialize

# monotonically_increasing_id() puts the partition ID in the upper bits and the row index in the
# lower 33.
_COUNTER_BITS = 33


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by source partition ID so that many identical rows can span several partitions.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    partitioned_df = materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_id")),
        "sorted",
    )
    return partitioned_df.select(
        *df.columns,
        F.shiftright("_id", _COUNTER_BITS).cast("int").alias("_block"),
        F.col("_id").bitwiseAND(2**_COUNTER_BITS - 1).alias("_index"),
    )


def _partition_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over preceding partitions. Collects one total per partition."""
    if len(partitioned_df.inputFiles()) <= 1:
        return F.lit(0)
    totals = dict(partitioned_df.groupBy("_block").agg(total(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "_block"
    )


def _global_row_number(partitioned_df: DataFrame) -> Column:
    return _partition_offset(partitioned_df, F.lit(1)) + F.col("_index") + 1


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order as ``output_col``. Runs eagerly."""
    partitioned_df = _sort_into_partitions(df, order_by)
    return partitioned_df.select(
        *df.columns, _global_row_number(partitioned_df).alias(output_col)
    )


def add_row_number_and_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    row_number_col: str,
    running_total_col: str,
) -> DataFrame:
    """Number rows as in ``add_row_number`` and add an integer column's inclusive running total."""
    partitioned_df = _sort_into_partitions(df, order_by)
    window = Window.partitionBy("_block").orderBy("_index")
    local_running_total = F.coalesce(F.sum(value_col).over(window), F.lit(0))
    return partitioned_df.select(
        *df.columns,
        _global_row_number(partitioned_df).alias(row_number_col),
        (
            _partition_offset(partitioned_df, F.col(value_col)) + local_running_total
        ).alias(running_total_col),
    )

"""Operations on date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_periods(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``max_gap`` days apart.

    ``sum_cols`` are summed over each merged period. A key's periods are sorted in a single task,
    so pre-aggregate events to one period per key and day to bound them by the number of days.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = F.coalesce(
        F.datediff(start_col, previous_max_end) > max_gap, F.lit(True)
    )
    return (
        df.withColumn("_start", F.when(is_new_period, F.col(start_col)))
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(key, F.col("_start").alias(start_col))
        .agg(
            F.max(end_col).alias(end_col), *[F.sum(col).alias(col) for col in sum_cols]
        )
    )

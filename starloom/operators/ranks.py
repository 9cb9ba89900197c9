"""Exact ranks and quantiles of integers, computed from value counts instead of individual rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_aware_join
from starloom.operators.windows import (
    earlier,
    integer_slices,
    later,
    add_running_aggregates,
)


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Aggregate to one row per key and non-null value, with any additional ``measures``.

    Within each key, ``rows`` counts the rows with that value, while ``below`` and ``above`` count
    those with smaller and greater values.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("rows"), *measures
    )
    row_count = F.col("rows")
    return add_running_aggregates(
        value_counts.filter(row_count > 0),
        keys,
        [value_col],
        integer_slices(value_col),
        below=earlier(F.sum, row_count),
        above=later(F.sum, row_count),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a ``histogram`` to the value at the 1-based position ``ceil(n * probability)``."""
    cumulative_rows = F.col("below") + F.col("rows")
    reaches_quantile = (
        cumulative_rows * probability.denominator
        >= (cumulative_rows + F.col("above")) * probability.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's non-null count as ``rows`` and one named column per quantile."""
    quantiles = [
        quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), *quantiles)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its key, with gaps after ties. Scans ``df`` twice."""
    ranks = histogram(df, keys, value_col).select(
        *keys, value_col, (F.col("above") + 1).alias(output_col)
    )
    return skew_aware_join(df, ranks, [*keys, value_col], "left", nulls_equal=True)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``output_col``.

    Spark applies the limit to each input partition before the shuffle, so a hot key shuffles at
    most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)

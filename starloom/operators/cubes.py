"""Cube aggregation with exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import named, total
from starloom.operators.frames import union_by_name
from starloom.sources.scratch import materialize

LEVEL = "rollup_level"


def _expand_rollup_levels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subtotal that includes any of its ``_cells``."""
    levels = df.withColumn(LEVEL, F.explode(F.lit(list(range(2 ** len(dimensions))))))
    # arrays_zip pads shorter arrays with nulls, so one null is enough for a rolled-up dimension.
    masked_dims = [
        F.when(F.getbit(LEVEL, F.lit(bit)) == 0, F.col("_cells")[col]).otherwise(
            F.lit([None])
        )
        for bit, col in enumerate(reversed(dimensions))
    ]
    subtotals = F.array_distinct(F.arrays_zip(*reversed(masked_dims)))
    return levels.select("*", F.inline(subtotals).alias(*dimensions)).drop("_cells")


def cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Group by every subset of ``dimensions``; ``rollup_level`` is the subset's grouping id.

    ``DataFrame.cube`` would shuffle each row once per grouping set and distinct count. Here a
    single shuffle collects the cells in which a value occurs into one row, from which the value is
    counted at all levels. That row never holds more cells than the result has.
    """
    rows = materialize(
        df.select(*dimensions, *distinct_counts.values(), *named(sums)), "cube"
    )
    cell = F.struct(*dimensions)

    def expand_distinct_values(name: str, col: str) -> DataFrame:
        cells = (
            rows.dropna(subset=[col])
            .groupBy(col)
            .agg(F.collect_set(cell).alias("_cells"))
        )
        return _expand_rollup_levels(
            cells.select("_cells", F.lit(1).alias(name)), dimensions
        )

    cell_sums = rows.groupBy(*dimensions).agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    cell_sums = cell_sums.select(F.array(cell).alias("_cells"), *sums)
    partials = [_expand_rollup_levels(cell_sums, dimensions)]
    partials += [
        expand_distinct_values(name, col) for name, col in distinct_counts.items()
    ]
    totals = [total(name).alias(name) for name in (*sums, *distinct_counts)]
    return union_by_name(partials).groupBy(LEVEL, *dimensions).agg(*totals)

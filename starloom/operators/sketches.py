"""Bounded-size data sketches that avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import all_of
from starloom.operators.frames import prepend_literal_columns, union_by_name

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(col: str) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch from non-null values of any type."""
    return F.hll_sketch_agg(F.when(F.isnotnull(col), F.xxhash64(col)), SKETCH_PRECISION)


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that merges sketches and estimates their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def may_have_duplicates(hash_col: str, num_bitmaps: int = 4) -> Column:
    """Return an aggregate that flags groups that may contain duplicates of a 64-bit hash.

    There are no false negatives, and false positives are rare in small groups. Each row sets one
    bit in each bitmap, so a bitmap with as many set bits as rows proves the hashes are distinct.
    """

    def count_set_bits(bitmap_index: int) -> Column:
        bit = F.expr(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * bitmap_index}) & 63))"
        )
        return F.bit_count(F.bit_or(bit))

    return all_of(
        count_set_bits(bitmap_index) < F.count("*")
        for bitmap_index in range(num_bitmaps)
    )


def find_heavy_hitters(
    df: DataFrame, cols: Sequence[str], min_support: Fraction
) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of rows.

    Returns ``column_name``, ``key_value`` as a string, its ``rows`` and ``total_rows``. The first
    pass finds candidates with ``2 / min_support`` counters per column, which rules out false
    negatives. The second pass counts only those candidates.
    """
    total_rows = df.count()
    candidates = df.stat.freqItems(list(cols), float(min_support / 2)).first()

    def count_candidates(col: str, values: list[object]) -> DataFrame:
        key = F.col(col).cast("string").alias("key_value")
        counts = (
            df.filter(F.col(col).isin(values))
            .groupBy(key)
            .agg(F.count("*").alias("rows"))
        )
        return prepend_literal_columns(counts, column_name=col)

    return (
        union_by_name(map(count_candidates, cols, candidates))
        .filter(
            F.col("rows") * min_support.denominator
            >= total_rows * min_support.numerator
        )
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )

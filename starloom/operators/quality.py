"""Data-quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.functions.amounts import violates_amount_rule
from starloom.functions.measures import any_of, total
from starloom.functions.text import normalize_text, is_padded
from starloom.operators.joins import lookup_join, skew_aware_join
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize

# Inclusive bounds for a plausible yyyyMMdd integer date.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101


def is_out_of_order(pairs: Iterable[tuple[str, str]]) -> Column:
    """Return whether the first column of any pair is greater than the second."""
    return any_of(F.col(first) > F.col(second) for first, second in pairs)


def is_implausible_int_date(
    col: str, min_date: int = EARLIEST_INT_DATE, max_date: int = LATEST_INT_DATE
) -> Column:
    """Return whether an integer date is out of bounds or does not have eight digits."""
    return ~F.col(col).between(max(min_date, 10_000_000), min(max_date, 99_999_999))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.filter(
        (F.col("row_count") > 1) | any_of(F.col(key).isNull() for key in keys)
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. A single null key is allowed."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("duplicate_count"))
    return counts.filter(F.col("duplicate_count") > 1)


def check_whitespace(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in any of the given columns."""
    return df.filter(any_of(is_padded(F.col(col)) for col in cols))


def profile_domain(df: DataFrame, col: str) -> DataFrame:
    """Return distinct values in ascending order with their ``row_count``, for manual review."""
    return df.groupBy(col).agg(F.count("*").alias("row_count")).orderBy(col)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Return rows where ``col`` is null or negative."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return rows where any (earlier, later) pair is out of order. Equal and null dates pass."""
    return df.filter(is_out_of_order(pairs))


def check_int_dates(
    df: DataFrame,
    col: str,
    min_date: int = EARLIEST_INT_DATE,
    max_date: int = LATEST_INT_DATE,
) -> DataFrame:
    """Return rows with an implausible ``yyyyMMdd`` integer, reporting 0 (missing) as null."""
    invalid_rows = df.filter(is_implausible_int_date(col, min_date, max_date))
    return invalid_rows.withColumn(col, F.nullif(F.col(col), F.lit(0)))


def check_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return distinct combinations that violate amount = quantity x price, in ascending order."""
    cols = [amount, quantity, price]
    invalid_rows = df.filter(violates_amount_rule(*map(F.col, cols)))
    return invalid_rows.select(*cols).distinct().orderBy(*cols)


def check_date_range(
    df: DataFrame, col: str, min_date: date, max_date: date
) -> DataFrame:
    """Return the distinct dates outside the inclusive bounds."""
    return df.filter(~F.col(col).between(min_date, max_date)).select(col).distinct()


def _get_contiguous_key_range(dimension: DataFrame, key: str) -> tuple[int, int] | None:
    """Return (min, max) if the keys form a contiguous integer range, otherwise None."""
    if not isinstance(dimension.schema[key].dataType, IntegralType):
        return None
    min_key, max_key, key_count = dimension.agg(
        F.min(key), F.max(key), F.count_distinct(key)
    ).first()
    return (
        (min_key, max_key) if key_count and key_count == max_key - min_key + 1 else None
    )


def find_orphans(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact rows with a null or unmatched foreign key, reporting each row once.

    ``dimensions`` maps each key column to the dimension that has it under the same name. If a
    dimension's keys are contiguous, as surrogate keys are, a range check replaces the join.
    """
    tasks = [
        partial(_get_contiguous_key_range, dimension, key)
        for key, dimension in dimensions.items()
    ]
    flagged_fact, orphan_conditions = fact, []
    for key, bounds in zip(dimensions, run_concurrently(fact.sparkSession, tasks)):
        if bounds:
            orphan_conditions.append(F.isnull(key) | ~F.col(key).between(*bounds))
        else:
            dimension_keys = (
                dimensions[key]
                .select(key)
                .distinct()
                .withColumn(f"_has_{key}", F.lit(True))
            )
            flagged_fact = lookup_join(flagged_fact, dimension_keys, [key])
            orphan_conditions.append(F.isnull(f"_has_{key}"))
    return flagged_fact.filter(any_of(orphan_conditions)).select(*fact.columns)


def check_references(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows from ``find_orphans``, enriched with any matching dimension attributes."""
    orphans = find_orphans(fact, dimensions)
    for key, dimension in dimensions.items():
        orphans = skew_aware_join(orphans, dimension, [key], "left")
    return orphans


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, on: tuple[str, str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each ``key`` on either side, without a join."""
    left_keys = left.select(F.col(on[0]).alias("key"), F.lit(True).alias("is_left"))
    right_keys = right.select(F.col(on[1]).alias("key"), F.lit(False).alias("is_left"))
    is_left = F.col("is_left")
    return (
        left_keys.unionByName(right_keys)
        .groupBy("key")
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
        )
    )


def check_join_fanout(
    left: DataFrame, right: DataFrame, on: tuple[str, str]
) -> DataFrame:
    """Return keys for which joining on (left column, right column) would add ``extra_rows``."""
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    return (
        _count_rows_per_key(left, right, on)
        .filter(F.col("key").isNotNull() & (left_rows > 0) & (right_rows > 1))
        .withColumn("extra_rows", left_rows * (right_rows - 1))
    )


def check_join_coverage(
    left: DataFrame, right: DataFrame, on: tuple[str, str]
) -> DataFrame:
    """Return a one-row summary of the rows and keys a join would leave unmatched on either side.

    ``near_miss_rows`` counts unmatched left rows whose key differs from a right key only in case
    or padding.
    """
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    has_key = F.col("key").isNotNull()
    is_unmatched = has_key & (right_rows == 0)
    normalized_key_counts = (
        _count_rows_per_key(left, right, on)
        .groupBy(normalize_text(F.col("key").cast("string")))
        .agg(
            total(left_rows).alias("left_rows"),
            total(right_rows).alias("right_rows"),
            total(F.when(~has_key, left_rows)).alias("null_key_rows"),
            total(F.when(is_unmatched, left_rows)).alias("unmatched_rows"),
            F.count_if(is_unmatched).alias("unmatched_keys"),
            F.count_if(has_key & (left_rows == 0)).alias("unused_keys"),
        )
        .withColumn("near_miss_rows", F.when(right_rows > 0, F.col("unmatched_rows")))
    )
    count_cols = [
        "left_rows",
        "null_key_rows",
        "unmatched_rows",
        "unmatched_keys",
        "near_miss_rows",
        "unused_keys",
    ]
    return normalized_key_counts.agg(*[total(col).alias(col) for col in count_cols])


def suggest_matches(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    normalize_key: Callable[[Column], Column],
) -> DataFrame:
    """Return each unmatched left ``key`` that has a ``suggested_key``, with its ``left_rows``.

    The suggestion is the right key that is equal after ``normalize_key`` is applied to both.
    Ambiguous matches are omitted.
    """
    key_counts = _count_rows_per_key(left, right, on).withColumn(
        "essence", normalize_key(F.col("key"))
    )
    key_counts = materialize(key_counts, "keys")
    unambiguous_keys = (
        key_counts.filter("right_rows > 0")
        .groupBy("essence")
        .agg(F.first("key").alias("suggested_key"), F.count("*").alias("choices"))
        .filter("choices = 1")
    )
    suggestions = skew_aware_join(
        key_counts.filter("right_rows = 0"), unambiguous_keys, ["essence"]
    )
    return suggestions.select("key", "left_rows", "suggested_key")

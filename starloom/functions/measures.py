"""Column helpers shared by reports and data quality checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns, F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions, F.lit(True))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return ``ceil(dividend / divisor)`` for a non-negative integer, avoiding float error."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def verdict(violation_count: Column) -> Column:
    """Return the check status: ``pass`` if there are no violations, otherwise ``fail``."""
    return F.when(violation_count == 0, "pass").otherwise("fail")

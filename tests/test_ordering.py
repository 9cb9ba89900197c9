"""Tests that row numbers, running aggregates and ranks match single-partition results."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators import ranks, windows
from starloom.operators.dimensions import assign_surrogate_key
from starloom.operators.ordering import add_row_number_and_running_total
from tests.compare import assert_rows, rows

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture(scope="module")
def pairs():
    """Return pairs with a hot key, a null key, and duplicate, widely spaced or null values."""
    rng = Random(5)
    value_pool = [
        None,
        *[7] * 10,
        *range(-3, 4),
        *(rng.randint(-(2**20), 2**20) for _ in range(40)),
    ]
    return [
        (rng.choice(["hot", "hot", "b", None]), rng.choice(value_pool))
        for _ in range(600)
    ]


def sorted_values_for_key(pairs, key):
    return sorted(
        value for row_key, value in pairs if row_key == key and value is not None
    )


def test_surrogate_keys_are_contiguous_and_ordered_across_blocks(cluster_like):
    names = [
        None,
        "",
        "Z",
        "a",
        "é",
        "～",
        "\U0001f332",
        *["copy"] * 300,
        *map(str, range(300)),
    ]
    df = cluster_like.createDataFrame(
        [(name,) for name in names], "name STRING"
    ).repartition(7)
    keyed_df = assign_surrogate_key(df, "key", ["name"], after=10)
    assert_rows(keyed_df, list(enumerate([None, *sorted(names[1:])], start=11)))
    duplicate_files_df = keyed_df.filter("name = 'copy'").select(F.input_file_name())
    assert (
        len(rows(duplicate_files_df)) > 1
    ), "identical rows should span several blocks"


def test_running_totals_carry_across_blocks(cluster_like):
    numbered_df = add_row_number_and_running_total(
        cluster_like.range(200), [F.desc("id")], "id", "place", "sum"
    )
    ids = range(199, -1, -1)
    assert_rows(numbered_df, list(zip(ids, range(1, 201), accumulate(ids))))


def test_running_aggregates_carry_across_slices(cluster_like, pairs):
    distinct_pairs = {(key, value) for key, value in pairs if value is not None}
    value_col = F.col("value")
    result_df = windows.add_running_aggregates(
        cluster_like.createDataFrame(list(distinct_pairs), SCHEMA),
        ["key"],
        ["value"],
        windows.integer_slices("value"),
        before=windows.earlier(F.sum, value_col),
        previous=windows.earlier(F.max, value_col),
        following=windows.later(F.min, value_col),
    )

    def build_expected_row(key, current):
        group = sorted_values_for_key(distinct_pairs, key)
        preceding = [n for n in group if n < current]
        following = [n for n in group if n > current]
        return (
            key,
            current,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_rows(result_df, [build_expected_row(*pair) for pair in distinct_pairs])


def test_exact_quantiles_use_nearest_rank(cluster_like, pairs):
    quantiles = {"q1": Fraction(1, 4), "p90": Fraction(9, 10), "top": Fraction(1)}
    df = cluster_like.createDataFrame(pairs, SCHEMA)

    def build_expected_row(key):
        sorted_values = sorted_values_for_key(pairs, key)
        positions = [
            ceil(len(sorted_values) * quantile) for quantile in quantiles.values()
        ]
        return (key, len(sorted_values), *(sorted_values[pos - 1] for pos in positions))

    result_df = ranks.exact_quantiles(df, ["key"], "value", quantiles)
    assert_rows(result_df, [build_expected_row(key) for key in ("hot", "b", None)])


def test_tied_values_get_same_rank(cluster_like, pairs):
    def compute_rank(key, current):
        return (
            None
            if current is None
            else 1 + sum(value > current for value in sorted_values_for_key(pairs, key))
        )

    df = cluster_like.createDataFrame(pairs, SCHEMA)
    result_df = ranks.rank_descending(df, ["key"], "value", "rank")
    assert_rows(result_df, [(*pair, compute_rank(*pair)) for pair in pairs])

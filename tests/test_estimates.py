"""Approximate results match the exact values within their documented error bounds."""

from __future__ import annotations

from fractions import Fraction
from math import ceil, floor

import pytest

from starloom.operators import sketches
from starloom.reports import estimates
from tests.compare import assert_rows, run_statement


def test_active_customers_are_within_five_percent(spark, any_dir):
    exact_rows = run_statement("exact_activity", any_dir)
    approx_rows = estimates.approx_active_customers(spark, any_dir).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, exact in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_order_value_quantiles_are_within_half_a_percentile(spark, any_dir):
    values_by_month = dict(run_statement("monthly_order_values", any_dir))
    approx_rows = sorted(
        estimates.approx_order_value_quantiles(spark, any_dir).collect()
    )
    expected_keys = [
        (month, pct)
        for month in sorted(values_by_month)
        for pct in estimates.PERCENTILES
    ]
    assert [row[:2] for row in approx_rows] == expected_keys
    for month, pct, order_count, order_value in approx_rows:
        sorted_values = values_by_month[month]
        min_rank = max(floor(len(sorted_values) * (pct - 0.5) / 100), 1)
        max_rank = min(ceil(len(sorted_values) * (pct + 0.5) / 100), len(sorted_values))
        assert order_count == len(sorted_values)
        assert sorted_values[min_rank - 1] <= order_value <= sorted_values[max_rank - 1]


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    visits_df = spark.range(900_000).selectExpr(
        "id % 7 AS day", "id % 300000 AS visitor"
    )
    daily_sketches_df = visits_df.groupBy("day").agg(
        sketches.distinct_sketch("visitor").alias("sketch")
    )
    assert all(len(row.sketch) < 17_000 for row in daily_sketches_df.collect())
    merged_estimate = daily_sketches_df.agg(
        sketches.distinct_estimate("sketch")
    ).first()[0]
    assert merged_estimate == pytest.approx(300_000, rel=0.03)


def test_finds_heavy_hitter_exactly_at_threshold(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    keys_df = spark.range(40_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    heavy_hitters_df = sketches.find_heavy_hitters(keys_df, ["key"], Fraction(1, 200))
    assert_rows(heavy_hitters_df, [("key", "-1", 200, 40_000)])

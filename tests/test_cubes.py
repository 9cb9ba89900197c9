"""Subtotals match Spark's built-in cube and shuffle each distinct-count column only once."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starloom.operators.cubes import LEVEL, cube
from tests.compare import get_physical_plan, rows


def test_distinct_counts_are_exact_and_shuffle_values_once(cluster_like):
    sales_df = cluster_like.range(600).selectExpr(
        "nullif(id % 3, 0) AS year",
        "string(nullif(id % 7, 1)) AS land",
        "nullif(id div 5, 2) AS buyer",
    )
    actual_df = cube(
        sales_df, ["year", "land"], {"lines": F.lit(1)}, {"buyers": "buyer"}
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*buyer#", get_physical_plan(actual_df)
            )
        )
        == 1
    )
    assert not re.search(
        rf"keys=\[(?=[^]]*buyer#)[^]]*{LEVEL}", get_physical_plan(actual_df)
    )
    expected_df = sales_df.cube("year", "land").agg(
        F.grouping_id().alias(LEVEL),
        F.count("*").alias("lines"),
        F.count_distinct("buyer").alias("buyers"),
    )
    assert rows(actual_df) == rows(expected_df.select(actual_df.columns))

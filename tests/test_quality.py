"""Tests that data quality checks flag violations and accept boundary values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators import profiling, quality
from starloom.operators.sketches import may_have_duplicates
from starloom.quality.profiles import check_extract_drift
from tests.compare import assert_rows, get_physical_plan, values
from tests.tables import make_sales_row, write_tables


def test_single_null_violates_primary_key_but_not_uniqueness(spark):
    ids_df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id INT")
    assert_rows(quality.check_primary_key(ids_df, ["id"]), [(2, 2), (None, 1)])
    assert_rows(quality.check_unique(ids_df, ["id"]), [(2, 2)])


def test_whitespace_check_flags_only_leading_or_trailing_spaces(spark):
    texts = [(" a", "b"), (None, "b "), ("\ta", "b\u00a0"), ("", None), ("a b", "b\r")]
    df = spark.createDataFrame(texts, "x STRING, y STRING")
    assert_rows(quality.check_whitespace(df, ["x", "y"]), texts[:2])


def test_zero_is_a_valid_cost(spark):
    costs_df = spark.createDataFrame([(0,), (-1,), (None,)], "cost INT")
    assert_rows(quality.check_non_negative(costs_df, "cost"), [(-1,), (None,)])


def test_date_order_check_flags_violation_when_other_comparison_is_null(spark):
    df = spark.createDataFrame(
        [(2, None, 1), (2, 2, 2), (None, 1, 1)], "a INT, b INT, c INT"
    )
    assert_rows(quality.check_date_order(df, [("a", "b"), ("a", "c")]), [(2, None, 1)])


def test_integer_date_check_validates_range_only(spark):
    int_dates = [0, 5489, 18991231, 20500102, 19000101, 20500101, 20011332, None]
    df = spark.createDataFrame([(int_date,) for int_date in int_dates], "day INT")
    assert values(quality.check_int_dates(df, "day"), "day") == [
        None,
        5489,
        18991231,
        20500102,
    ]


def test_date_range_bounds_are_inclusive(spark):
    dates_df = spark.createDataFrame(
        [(date(2020, 1, n),) for n in (1, 1, 2, 3, 4)], "day DATE"
    )
    violations_df = quality.check_date_range(
        dates_df, "day", date(2020, 1, 2), date(2020, 1, 3)
    )
    assert_rows(violations_df, [(date(2020, 1, 1),), (date(2020, 1, 4),)])


def test_invalid_amounts_are_deduplicated_and_sorted(cluster_like):
    invalid_rows = [
        (None, None, None),
        (0, 0, 25),
        (1, 2**31 - 1, 2**62),
        (50, -2, -25),
        (50, 2, 20),
    ]
    input_rows = [*reversed(invalid_rows), *invalid_rows, (50, 2, 25)]
    df = cluster_like.createDataFrame(
        input_rows, "amount BIGINT, quantity INT, price BIGINT"
    )
    assert (
        list(map(tuple, quality.check_amounts(df, *df.columns).collect()))
        == invalid_rows
    )


@pytest.mark.parametrize(
    ("known", "is_joined"), [([1, 2, 2, 3, None], False), ([1, 3, 3], True), ([], True)]
)
def test_find_orphans_uses_range_filter_only_for_contiguous_keys(
    spark, known, is_joined
):
    keys = [None, 0, 1, 2, 2, 3, 4]
    fact_df = spark.createDataFrame([(key,) for key in keys], "key INT")
    dimension_df = spark.createDataFrame([(key,) for key in known], "key INT")
    orphans_df = quality.find_orphans(fact_df, {"key": dimension_df})
    assert ("Join" in get_physical_plan(orphans_df)) == is_joined
    assert_rows(orphans_df, [(key,) for key in keys if key is None or key not in known])


def test_join_checks_report_fanout_coverage_and_suggested_matches(spark):
    def make_keys_df(*keys):
        return spark.createDataFrame([(key,) for key in keys], "k STRING")

    left_df = make_keys_df("A", "A", "b", "b", "c ", "Z", None)
    right_df = make_keys_df("A", "A", "A", "B", "C", "c", None, None)
    join_args = (left_df, right_df, ("k", "k"))
    assert_rows(quality.check_join_fanout(*join_args), [("A", 2, 3, 4)])
    assert_rows(quality.check_join_coverage(*join_args), [(7, 1, 4, 3, 3, 3)])
    assert_rows(
        quality.suggest_matches(*join_args, lambda key: F.upper(F.trim(key))),
        [("b", 2, "B")],
    )


def test_duplicate_sketch_has_no_false_negatives_and_few_false_positives_on_small_groups(
    spark,
):
    lines_df = spark.range(5000).selectExpr(
        "id div 5 AS basket", "xxhash64(id) AS print"
    )
    duplicates_df = lines_df.filter("basket < 100").dropDuplicates(["basket"])
    result_df = (
        lines_df.union(duplicates_df)
        .groupBy("basket")
        .agg(may_have_duplicates("print").alias("is_suspect"))
    )
    flagged_baskets = set(values(result_df.filter("is_suspect"), "basket"))
    assert flagged_baskets >= set(range(100)) and len(flagged_baskets) < 110


def test_snapshot_diff_compares_rows_as_multisets(spark):
    schema = "id INT, name STRING, cost INT"
    old_rows = [(1, "a", 1), (2, "b", None), (3, "c", 1), (4, "d", 1), (None, "n", 1)]
    new_rows = [
        (1, "a", 1),
        (2, "b ", 0),
        (3, "c", 1),
        (3, "c", 1),
        (5, "e", 1),
        (None, "n", 1),
    ]
    snapshots = [
        spark.createDataFrame(records, schema) for records in (old_rows, new_rows)
    ]
    assert_rows(
        profiling.diff_snapshots(*snapshots, "id"),
        [
            (2, "changed", 1, 1, "name,cost"),
            (3, "changed", 1, 2, None),
            (4, "removed", 1, 0, None),
            (5, "added", 0, 1, None),
        ],
    )


def test_drift_check_flags_extract_with_prices_in_cents(spark, tmp_path):
    normal_ts = datetime(2025, 1, 2)
    drifted_ts = datetime(2025, 1, 3)
    prices = range(20, 220)
    source_dir = write_tables(
        tmp_path,
        crm_sales_details=[make_sales_row(price=price) for price in prices],
        crm_sales_delta=[
            (extracted_at, *make_sales_row(price=price * multiplier))
            for extracted_at, multiplier in ((normal_ts, 1), (drifted_ts, 100))
            for price in prices[::3]
        ],
    )
    failed_df = check_extract_drift(spark, source_dir).filter("status = 'fail'")
    assert_rows(failed_df.select("extracted_at", "trait"), [(drifted_ts, "price")])

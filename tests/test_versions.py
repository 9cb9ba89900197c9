"""Tests for entity versioning: deduplication, validity periods, as-of joins and dimension upserts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from starloom.operators import versions
from starloom.operators.dimensions import upsert_dimension
from starloom.operators.intervals import merge_periods
from tests.compare import assert_rows


def day(number):
    return date(2024, 1, 1) + timedelta(days=number)


def hour(number):
    return datetime(2024, 1, 1) + timedelta(hours=number)


def test_latest_per_key_keeps_latest_row_and_breaks_ties_by_smallest_value(spark):
    dated_rows = [(1, hour(9), "a"), (1, hour(17), "b"), (1, None, "c")]
    tied_rows = [(2, None, "d"), (2, None, None)]
    df = spark.createDataFrame(
        dated_rows + tied_rows, "id INT, made TIMESTAMP_NTZ, name STRING"
    )
    latest_df = versions.latest_per_key(df, ["id"], ["made"], ["name"])
    assert_rows(latest_df, [(1, hour(17), "b"), (2, None, None)])


def test_each_version_ends_the_day_before_the_next_starts(cluster_like):
    rng = Random(1)
    starts = [None, *map(hour, range(0, 200, 7))]
    records = [
        (rng.choice(["hot", "hot", None]), rng.choice(starts), n % 4)
        for n in range(300)
    ]
    expected = []
    for key in ("hot", None):
        key_records = [record for record in records if record[0] == key]
        key_records.sort(key=lambda record: (record[1] or datetime.min, record[2]))
        ends = [
            start and start.date() - timedelta(days=1)
            for _, start, _ in key_records[1:]
        ]
        expected += [(*record, end) for record, end in zip(key_records, [*ends, None])]
    df = cluster_like.createDataFrame(
        records, "key STRING, start TIMESTAMP_NTZ, id INT"
    )
    assert_rows(versions.derive_validity(df, ["key"], "start", "end", ["id"]), expected)


def test_as_of_join_matches_versions_across_pages(cluster_like, monkeypatch):
    monkeypatch.setattr(versions, "VERSIONS_PER_PAGE", 3)
    starts = [("long", day(n)) for n in range(0, 40, 4)] + [
        ("short", day(9)),
        (None, day(0)),
    ]
    events = [
        (key, day(n)) for key in ("long", "short", "new", None) for n in range(-1, 42)
    ]

    def get_expected_start(key, event_date):
        candidates = [
            start
            for version_key, start in starts
            if key and version_key == key and start <= event_date
        ]
        return max(candidates, default=None)

    joined_df = versions.as_of_join(
        cluster_like.createDataFrame([*events, ("long", None)], "key STRING, day DATE"),
        cluster_like.createDataFrame(
            [*starts, ("long", None)], "key STRING, start DATE"
        ),
        *("key", "day", "start"),
    )
    assert_rows(
        joined_df,
        [
            *((*event, get_expected_start(*event)) for event in events),
            ("long", None, None),
        ],
    )


def test_scd2_history_skips_unchanged_rows_and_opens_new_version_after_delete(spark):
    events = [
        (1, None, "a", False),
        (1, hour(0), "a", False),
        (1, hour(1), None, False),
        (1, hour(1.5), None, True),
        (1, hour(30), "x", True),
        (1, hour(50), None, False),
        (2, hour(0), None, True),
    ]
    df = spark.createDataFrame(
        events, "id INT, at TIMESTAMP_NTZ, name STRING, gone BOOLEAN"
    )
    assert_rows(
        versions.build_scd2_history(df, "id", "at", ["name"], F.col("gone")),
        [
            (1, 1, "a", None, hour(1), False),
            (1, 2, None, hour(1), hour(1.5), False),
            (1, 3, None, hour(50), None, True),
        ],
    )


def test_merges_periods_within_max_gap_including_nested_periods(spark):
    day_ranges = [(0, 90), (5, 6), (120, 120), (151, 152)]
    periods = [(1, day(start), day(end), 1) for start, end in day_ranges]
    df = spark.createDataFrame(periods, "id INT, first DATE, last DATE, lines INT")
    merged_df = merge_periods(df, "id", "first", "last", 30, ["lines"])
    assert_rows(merged_df, [(1, day(0), day(120), 3), (1, day(151), day(152), 1)])


def test_upsert_dimension_preserves_existing_surrogate_keys(spark):
    existing_rows = [
        (1, "a", 1),
        (2, "b", 1),
        (3, "b", 2),
        (4, "c", None),
        (5, None, 1),
    ]
    incoming_rows = [("b", 9), ("c", None), ("e", 1), ("d", 1)]
    merged_df = upsert_dimension(
        spark.createDataFrame(existing_rows, "key BIGINT, number STRING, cost INT"),
        spark.createDataFrame(incoming_rows, "number STRING, cost INT"),
        *("key", "number", ["number"]),
    )
    assert_rows(
        merged_df,
        [
            (1, "a", 1, "retired"),
            (2, "b", 1, None),
            (3, "b", 9, "updated"),
            (4, "c", None, "unchanged"),
            (5, None, 1, None),
            (6, "d", 1, "inserted"),
            (7, "e", 1, "inserted"),
        ],
    )

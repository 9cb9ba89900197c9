"""Tests for reading CSV extracts. The malformed lines here are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from starloom.plans.schemas import EXTRACT_LINES, FEED_SCHEMAS
from starloom.session import clone_session
from starloom.sources import landing
from starloom.sources.extracts import load_extract, read_extract, validate_extract
from starloom.sources.layers import quarantine_table_name
from tests.compare import assert_rows, values

SCHEMA = "id INT, name STRING, seen TIMESTAMP_NTZ"

VALID_LINES = {
    "1,Ana,2021-03-04\r": (1, "Ana", datetime(2021, 3, 4)),
    '+02, "Bo" ,2021-03-04 23:59:59': (2, ' "Bo" ', datetime(2021, 3, 4, 23, 59, 59)),
    "-2147483648,a\rb,": (-(2**31), "a\rb", None),
    ",,\r": (None, None, None),
}
REJECTED_LINES = {
    " ": "bad_width",
    "1;Ana;": "bad_width",
    '1,"Lind, Ana",': "bad_width",
    "id,name,seen": "bad_value",
    " 1,Ana,": "bad_value",
    "1.0,Ana,": "bad_value",
    "2147483648,Ana,": "bad_value",
    "1,Ana,2021-02-30": "bad_value",
    "1,Ana,2021-3-4": "bad_value",
    "1,Ana,2021-03-04 24:00:00": "bad_value",
    "1,Ana,2021-03-04\r\r": "bad_value",
}


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def test_non_empty_data_lines_are_loaded_or_quarantined(warehouse, tmp_path):
    lines = [
        "7,a header that looks like data,",
        *VALID_LINES,
        "",
        "\r",
        *REJECTED_LINES,
    ]
    with warehouse.bronze.update() as update:
        load_extract(
            update, "people", write_lines(tmp_path / "people.csv", lines), SCHEMA
        )

    assert_rows(warehouse.bronze.read("people"), list(VALID_LINES.values()))
    rejected_df = warehouse.bronze.read(quarantine_table_name("people"))
    assert_rows(
        rejected_df.select("source_table", "line_no", "line_text", "fault"),
        [
            ("people", lines.index(line) + 1, line, reason)
            for line, reason in REJECTED_LINES.items()
        ],
    )


def test_strict_load_fails_on_malformed_line_and_preserves_existing_rows(
    warehouse, tmp_path
):
    def load(filename, lines):
        with warehouse.bronze.update() as update:
            load_extract(
                update,
                "people",
                write_lines(tmp_path / filename, lines),
                SCHEMA,
                strict=True,
            )

    load("good.csv", ["header", "1,Ana,"])
    with pytest.raises(SparkRuntimeException, match="bad_value.*bad.csv: two,Bo,"):
        load("bad.csv", ["header", "3,Cy,", "two,Bo,"])
    assert_rows(warehouse.bronze.read("people"), [(1, "Ana", None)])


def test_lenient_date_parsing_does_not_reject_rows(spark, tmp_path):
    path = write_lines(
        tmp_path / "days.csv", ["id,day", "1, 2021.3.4\r\r", "2,soon", "x,2021.3.4"]
    )
    parsed_df = read_extract(
        spark, path, "id INT, day DATE", strict=False, loose_dates=["day"]
    )
    assert_rows(parsed_df, [(1, date(2021, 3, 4)), (2, None)])


def test_skips_one_header_line_per_file_regardless_of_splits(spark, tmp_path):
    write_lines(tmp_path / "long.csv", ["0", *map(str, range(1, 500))])
    write_lines(tmp_path / "blank_header.csv", ["", "500"])
    write_lines(tmp_path / "only_header.csv", ["\ufeffid"])
    write_lines(tmp_path / "deeper" / "tiny.csv", ["id", "501", ""])
    write_lines(tmp_path / "empty.csv", [])
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"id\n502\n"))
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "256"}
    )
    ids = values(read_extract(small_split_session, str(tmp_path), "id INT"), "id")
    assert sorted(ids) == list(range(1, 503))


def test_validation_counts_lines_across_splits(spark, tmp_path):
    write_lines(
        tmp_path / "bad.csv", ["id", *map(str, range(300)), "", "x", "1,2", "3"]
    )
    write_lines(tmp_path / "header.csv", ["id"])
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "256"}
    )
    validation_df = validate_extract(
        small_split_session, "ids", str(tmp_path), "id INT"
    )
    counts_df = validation_df.drop("source_table", "file")
    assert_rows(counts_df, [(303, 1, 1, 303, "fail"), (0, 0, 0, None, "pass")])


def test_archived_lines_round_trip_through_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_PART", 7)
    rows_with_header = [(1, line_no, "t", str(line_no)) for line_no in range(30, 0, -1)]
    rows_without_header = [(2, line_no, "t", str(100 + line_no)) for line_no in (2, 3)]
    archive_df = spark.createDataFrame(
        rows_with_header + rows_without_header, FEED_SCHEMAS[EXTRACT_LINES]
    )
    landing.write_extract_files(
        archive_df, str(tmp_path / "files"), by=["source_table"]
    )

    ids = values(read_extract(spark, str(tmp_path / "files"), "id INT"), "id")
    assert sorted(ids) == [*range(2, 31), 102, 103]
    assert len(list(tmp_path.rglob("part-*"))) > 2

"""Test individual cleansing rules and date expressions against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.operators import cleanse, conform
from starloom.operators.dimensions import coalesce_sources
from starloom.plans import cleansing
from starloom.session import clone_session
from tests.compare import assert_rows, values

AS_OF = datetime(2025, 1, 1)

# (rule, arguments after the DataFrame, {input: expected output} for column x)
TEXT_RULES = [
    (
        cleanse.trim_columns,
        [["x"]],
        {" a b ": "a b", "\t\u00a0": "\t\u00a0", " ": "", None: None},
    ),
    (
        cleanse.strip_line_breaks,
        [["x"]],
        {" No \r": "No", "a\nb": "ab", "\tx": "\tx", None: None},
    ),
    (
        cleanse.decode_codes,
        ["x", cleansing.MARITAL_STATUS_CODES],
        {
            " m ": "Married",
            "S": "Single",
            "Married": "N/A",
            "M\r": "N/A",
            "": "N/A",
            None: "N/A",
        },
    ),
    (
        cleanse.unify_synonyms,
        ["x", cleansing.GENDER_SPELLINGS],
        {" female\r": "Female", "M": "Male", "\r": "N/A", "x": "N/A", None: "N/A"},
    ),
    (
        cleanse.standardize_values,
        ["x", cleansing.COUNTRY_SPELLINGS],
        {
            "de": "Germany",
            " USA\r": "United States",
            " ": "N/A",
            None: "N/A",
            " perú\r": "perú",
        },
    ),
    (
        cleanse.strip_key_prefix,
        ["x", "NAS"],
        {
            "NASKD1": "KD1",
            "NASNAS1": "NAS1",
            "NAS": "",
            "XNAS": "XNAS",
            "nas1": "nas1",
            None: None,
        },
    ),
    (
        cleanse.remove_key_separators,
        ["x", "-"],
        {"K-D-1": "KD1", "KD–1": "KD–1", None: None},
    ),
]

# Raw (amount, quantity, price) mapped to the expected (amount, price) after both repairs.
REPAIR_CASES = {
    (50, 2, 25): (50, 25),
    (None, 2, 25): (50, 25),
    (-50, 2, 25): (50, 25),
    (40, 2, 25): (50, 25),
    (50, 2, None): (50, 25),
    (40, 2, -25): (50, 20),
    (50, 2, 0): (0, 25),
    (None, 2, -25): (50, None),
    (None, 2, None): (None, None),
    (7, 2, None): (7, 3),
    (-7, 2, None): (None, -3),
    (50, 0, None): (50, None),
    (50, 0, 25): (0, 25),
    (50, None, 25): (50, 25),
    (1, 99_999, 99_999): (9_999_800_001, 99_999),
    (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
}


def make_single_column_df(spark, column_values, data_type):
    return spark.createDataFrame(
        [(value,) for value in column_values], f"x {data_type}"
    )


@pytest.mark.parametrize(
    ("rule", "arguments", "cases"),
    TEXT_RULES,
    ids=[rule.__name__ for rule, *_ in TEXT_RULES],
)
def test_text_rule(spark, rule, arguments, cases):
    assert values(
        rule(make_single_column_df(spark, cases, "STRING"), *arguments), "x"
    ) == list(cases.values())


def test_composite_keys_split_by_code_point(spark):
    keys_df = make_single_column_df(
        spark, ["AB-CD-XY-1", "\U0001f332B-CD-X", "AB", None], "STRING"
    )
    parts_df = cleanse.split_composite_key(
        keys_df, "x", cleansing.PRODUCT_KEY_PARTS
    ).drop("x")
    assert_rows(
        parts_df, [("AB_CD", "XY-1"), ("\U0001f332B_CD", "X"), ("AB", ""), (None, None)]
    )


def test_defaults_fill_only_nulls(spark):
    costs_df = make_single_column_df(spark, [None, -5], "INT")
    assert values(cleanse.fill_missing(costs_df, {"x": 0}), "x") == [0, -5]


def test_amount_and_price_repairs_use_original_values(spark):
    raw_df = spark.createDataFrame(
        list(REPAIR_CASES), "amount INT, quantity INT, price INT"
    )
    repaired_df = cleanse.repair_amount_and_price(raw_df, *raw_df.columns).drop(
        "quantity"
    )
    assert list(map(tuple, repaired_df.collect())) == list(REPAIR_CASES.values())


@pytest.mark.parametrize("is_ansi", ["true", "false"])
def test_int_date_conversion_accepts_only_valid_dates(spark, is_ansi):
    def to_date_or_none(int_date):
        try:
            return date(int_date // 10_000, int_date // 100 % 100, int_date % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    int_dates = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ]
    malformed = [None, 0, -20240101, 9991231, 202401011, 2**31 - 1, -(2**31)]
    session = clone_session(spark, {"spark.sql.ansi.enabled": is_ansi})
    converted_df = cleanse.convert_int_dates(
        make_single_column_df(session, int_dates + malformed, "INT"), ["x"]
    )
    assert values(converted_df, "x") == [
        *map(to_date_or_none, int_dates),
        *[None] * len(malformed),
    ]


def test_strict_conversion_fails_only_on_invalid_eight_digit_dates(spark):
    def convert(*int_dates):
        return values(
            cleanse.convert_int_dates(
                make_single_column_df(spark, int_dates, "INT"), ["x"], True
            ),
            "x",
        )

    assert convert(0, 5489, 20240229) == [None, None, date(2024, 2, 29)]
    with pytest.raises(SparkRuntimeException, match="20230230"):
        convert(20230230)


def test_lenient_date_parsing(spark):
    valid = ["2021-03-04", " 2021.3.4\r", "2021-3-04 23:59:59"]
    invalid = [
        "",
        "2021-02-30",
        "04/03/2021",
        "2021-3.4",
        "2021-03-04 24:00:00",
        "21-3-4",
        None,
    ]
    raw_df = make_single_column_df(spark, valid + invalid, "STRING")
    actual = values(raw_df.select(dates.parse_date_lenient(F.col("x")).alias("x")), "x")
    assert actual == [date(2021, 3, 4)] * len(valid) + [None] * len(invalid)


def test_only_future_dates_are_set_to_null(spark):
    valid_dates = [date(1916, 2, 10), date(2025, 1, 1)]
    birthdates_df = make_single_column_df(
        spark, [*valid_dates, date(2025, 1, 2)], "DATE"
    )
    assert values(cleanse.null_future_dates(birthdates_df, ["x"], AS_OF), "x") == [
        *valid_dates,
        None,
    ]


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    dates_df = make_single_column_df(
        spark, [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29)], "DATE"
    )
    ages_df = dates_df.select(dates.age_on("x", F.lit(date(2000, 2, 29))).alias("age"))
    assert values(ages_df, "age") == [22, 23, 24]


def test_coalesce_sources_uses_first_non_missing_value(spark):
    pairs = [("Male", "Female"), ("N/A", "Female"), (None, "Female"), ("N/A", None)]
    coalesced_df = coalesce_sources(
        spark.createDataFrame(pairs, "a STRING, b STRING"), "x", ["a", "b"]
    )
    assert values(coalesced_df, "x") == ["Male", "Female", "Female", "N/A"]


def test_load_timestamp_is_independent_of_session_time_zone(spark):
    session = clone_session(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"})
    assert values(
        conform.add_load_timestamp(session.range(1), AS_OF), "dwh_create_date"
    ) == [AS_OF]


def test_conform_schema_requires_all_non_optional_columns(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 1, 17), 1)], "day TIMESTAMP_NTZ, other INT"
    )
    conformed_df = conform.conform_schema(df, "id BIGINT, day DATE", optional=["id"])
    assert_rows(conformed_df, [(None, date(2020, 1, 1))])
    with pytest.raises(AnalysisException):
        conform.conform_schema(df, "id BIGINT, day DATE")


def test_text_lengths_count_code_points_and_padding(spark):
    text_df = make_single_column_df(spark, ["\U0001f332" * 3, "abc ", None], "STRING")
    reject_reasons = values(
        conform.flag_overlong_text(text_df, {"x": 3}), conform.REJECT_REASON_COLUMN
    )
    assert reject_reasons == [None, "x is longer than 3 characters", None]

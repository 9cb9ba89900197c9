"""Date column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import quoted

YEAR_PATTERN = r"(?!0000)\d{4}"
TIME_PATTERN = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"

_LENIENT_DATE_PATTERN = rf"\A({YEAR_PATTERN}([-.])\d{{1,2}}\2\d{{1,2}}){TIME_PATTERN}\z"


def date_from_int(column_name: str) -> Column:
    """Convert a column of ``yyyyMMdd`` integers to dates, returning null for invalid values.

    Arithmetic is much cheaper than casting to a string and parsing it. ``make_date`` has no
    ``try_`` variant, so it is wrapped in ``try_add(..., 0)`` to turn invalid dates into null.
    Explicit calendar checks would make a stage's generated code too large for the JVM to compile.
    """
    col = ".".join(map(quoted, column_name.split(".")))
    date_sql = (
        f"make_date(int({col} div 10000), int({col} div 100 % 100), int({col} % 100))"
    )
    return F.expr(
        f"if({col} >= 10000101 AND {col} <= 99991231, try_add({date_sql}, 0), NULL)"
    )


def parse_date_lenient(text: Column) -> Column:
    """Parse a date like ``2021-03-04`` or ``2021.3.4``, with an optional time; null if invalid."""
    date_str = F.regexp_extract(
        F.trim(F.replace(text, F.lit("\r"))), _LENIENT_DATE_PATTERN, 1
    )
    return F.when(
        date_str != "", F.replace(date_str, F.lit("."), F.lit("-")).try_cast("date")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def age_on(as_of: Column | str, birthdate: Column | str) -> Column:
    """Return the age in completed years on the ``as_of`` date."""

    def encode_month_day(date: Column | str) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = encode_month_day(as_of) < encode_month_day(birthdate)
    return F.year(as_of) - F.year(birthdate) - is_before_birthday.cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )

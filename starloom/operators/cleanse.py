"""Cleansing rules. Each transforms the given columns and passes all others through.

None requires a shuffle, so they all work on streaming DataFrames too.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import derived_price, repaired_amount
from starloom.functions.dates import date_from_int
from starloom.functions.measures import all_of
from starloom.functions.text import (
    UNKNOWN,
    clean_text,
    normalize_text,
    map_code_to_label,
)

Synonyms = Mapping[str, Iterable[str]]


class KeyPart(NamedTuple):
    """A substring of a composite key (1-based), and the separator that replaces its hyphens."""

    start: int
    length: int | None = None
    separator: str = "-"


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces."""
    return df.withColumns({col: F.trim(col) for col in cols})


def strip_line_breaks(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the line breaks that exports leave in fields, then trim the values."""
    return df.withColumns({col: clean_text(col) for col in cols})


def decode_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map codes to labels, ignoring case and padding; unknown codes become ``default``."""
    labels = {code.upper(): label for code, label in mapping.items()}
    return df.withColumn(
        col, F.coalesce(map_code_to_label(normalize_text(col), labels), F.lit(default))
    )


def _canonicalize_spelling(cleaned: Column, synonyms: Synonyms) -> Column:
    labels = {
        alias.upper(): label for label, aliases in synonyms.items() for alias in aliases
    }
    return map_code_to_label(F.upper(cleaned), labels)


def unify_synonyms(
    df: DataFrame, col: str, synonyms: Synonyms, default: str = UNKNOWN
) -> DataFrame:
    """Map synonyms to their canonical values; unlisted values become ``default``."""
    canonical = _canonicalize_spelling(clean_text(col), synonyms)
    return df.withColumn(col, F.coalesce(canonical, F.lit(default)))


def standardize_values(
    df: DataFrame, col: str, synonyms: Synonyms, blank: str = UNKNOWN
) -> DataFrame:
    """Map synonyms to their canonical values; unlisted values are cleaned and kept."""
    cleaned = clean_text(col)
    canonical = _canonicalize_spelling(cleaned, synonyms)
    return df.withColumn(
        col, F.coalesce(canonical, F.nullif(cleaned, F.lit("")), F.lit(blank))
    )


def split_composite_key(
    df: DataFrame, col: str, parts: Mapping[str, KeyPart]
) -> DataFrame:
    """Split a key into named columns by position. A part may overwrite the key column."""

    def extract_part(part: KeyPart) -> Column:
        length = None if part.length is None else F.lit(part.length)
        text = F.substr(F.col(col), F.lit(part.start), length)
        return (
            text
            if part.separator == "-"
            else F.replace(text, F.lit("-"), F.lit(part.separator))
        )

    return df.withColumns({name: extract_part(part) for name, part in parts.items()})


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` from the keys that have it."""
    key = F.col(col)
    stripped = F.substr(key, F.lit(len(prefix) + 1))
    return df.withColumn(col, F.when(key.startswith(prefix), stripped).otherwise(key))


def remove_key_separators(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove all occurrences of each character in ``chars`` from a key."""
    return df.withColumn(col, F.translate(col, chars, ""))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default per column."""
    return df.withColumns(
        {col: F.coalesce(col, F.lit(value)) for col, value in defaults.items()}
    )


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to date, dropping the time of day."""
    return df.withColumns({col: F.col(col).cast("date") for col in cols})


def convert_int_dates(
    df: DataFrame, cols: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse ``yyyyMMdd`` integers as dates; invalid dates become null.

    With ``strict``, an invalid eight-digit date, such as 20230230, fails the query instead.
    """

    def parse_date(col: str) -> Column:
        if not strict:
            return date_from_int(col)
        value = F.col(col)
        error = F.raise_error(
            F.concat(F.lit(f"{col} names no day: "), value.cast("string"))
        )
        has_eight_digits = value.between(10_000_000, 99_999_999)
        return F.coalesce(date_from_int(col), F.when(has_eight_digits, error))

    return df.withColumns({col: parse_date(col) for col in cols})


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of: datetime) -> DataFrame:
    """Set dates later than the ``as_of`` date to null."""
    return df.withColumns(
        {col: F.when(F.col(col) <= as_of.date(), F.col(col)) for col in cols}
    )


def repair_amount(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Recompute amounts that are missing or inconsistent with quantity and price."""
    return df.withColumn(
        amount, repaired_amount(F.col(amount), F.col(quantity), F.col(price))
    )


def derive_price(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Derive missing or negative prices from amount and quantity."""
    return df.withColumn(
        price, derived_price(F.col(amount), F.col(quantity), F.col(price))
    )


def repair_amount_and_price(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Repair both amount and price from the original values.

    This differs from chaining ``repair_amount`` and ``derive_price``, where the second would
    use the value imputed by the first.
    """
    original = F.col(amount), F.col(quantity), F.col(price)
    return df.withColumns(
        {amount: repaired_amount(*original), price: derived_price(*original)}
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any business key column."""
    return df.filter(all_of(F.col(key).isNotNull() for key in keys))

"""String expressions. "Space" means U+0020 only; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "N/A"


def quoted(identifier: str) -> str:
    """Quote a Spark SQL identifier, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def clean_text(text: Column | str) -> Column:
    """Remove all CR and LF characters, then trim leading and trailing spaces."""
    return F.trim(F.replace(F.replace(text, F.lit("\r")), F.lit("\n")))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text so that codes and keys match regardless of case or padding."""
    return F.upper(F.trim(text))


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing spaces."""
    return text != F.trim(text)


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the code in ``labels``, returning null if it is not mapped."""
    entries = [F.lit(part) for entry in labels.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), code)


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

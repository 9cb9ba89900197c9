"""Column profiling and table snapshot comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from starloom.functions.dates import date_from_int
from starloom.functions.measures import sum_columns, named, total
from starloom.functions.text import is_padded
from starloom.operators.frames import create_literal_df


def _named_struct(**fields: Column) -> Column:
    return F.struct(*named(fields))


def _as_text(value: Column, field: StructField) -> Column:
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(field.dataType, TimestampNTZType)
        else text
    )


def _sum_over_columns(
    cols: Iterable[str], cell_metric: Callable[[str], Column]
) -> Column:
    return sum_columns(total(cell_metric(col).cast("long")) for col in cols).cast(
        "long"
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate that counts nulls across all columns."""
    return _sum_over_columns(df.columns, F.isnull)


def text_chars(df: DataFrame) -> Column:
    """Return an aggregate that counts characters across all string columns."""
    return _sum_over_columns(_text_columns(df), F.length)


def count_cells_equal_to(df: DataFrame, text: str) -> Column:
    """Return an aggregate that counts values equal to ``text`` across all string columns."""
    return _sum_over_columns(
        _text_columns(df), lambda col: F.equal_null(col, F.lit(text))
    )


def profile_columns(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one row per column: nulls, exact distinct count, range, string padding and length.

    The table is scanned once and pre-aggregated by column and value before its only shuffle.
    ``max_lengths`` maps string columns to their declared length, where they have one.
    """
    # Unpivot into one value column per data type, so values keep their native sort order.
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    text = (
        F.col(value_cols[StringType()])
        if StringType() in value_cols
        else F.lit(None).cast("string")
    )

    def build_cell_struct(position: int, field: StructField) -> Column:
        values = {
            col: F.lit(None).cast(data_type) for data_type, col in value_cols.items()
        }
        values[value_cols[field.dataType]] = F.col(field.name)
        return _named_struct(position=F.lit(position), **values)

    unpivoted = df.select(
        F.inline(
            F.array(*[build_cell_struct(*entry) for entry in enumerate(df.schema)])
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))

    row_count = F.col("rows")
    is_null = F.coalesce(
        *[F.col(col).cast("string") for col in value_cols.values()]
    ).isNull()
    length_limits = F.array(
        *[F.lit(max_lengths.get(col)).cast("int") for col in df.columns]
    )
    is_too_long = F.length(text) > F.get(length_limits, "position")
    field_by_type = {field.dataType: field for field in df.schema}

    def aggregate_as_text(agg_func) -> Column:
        return F.coalesce(
            *[
                _as_text(agg_func(value_cols[dtype]), field_by_type[dtype])
                for dtype in data_types
            ]
        )

    column_stats = value_counts.groupBy("position").agg(
        _named_struct(
            row_count=total(row_count),
            null_count=total(F.when(is_null, row_count)),
            distinct_count=F.count_if(~is_null),
            min_value=aggregate_as_text(F.min),
            max_value=aggregate_as_text(F.max),
            padded_count=total(F.when(is_padded(text), row_count)),
            too_long_count=total(F.when(is_too_long, row_count)),
            max_length=F.max(F.length(text)),
        ).alias("found")
    )
    metadata_rows = [
        {"position": position, "column_name": col, "is_text": col in _text_columns(df)}
        for position, col in enumerate(df.columns)
    ]
    column_metadata = create_literal_df(
        df.sparkSession,
        metadata_rows,
        "position INT, column_name STRING, is_text BOOLEAN",
    )

    def get_count(name: str) -> Column:
        return F.coalesce(f"found.{name}", F.lit(0))

    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        *[
            get_count(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        "found.min_value",
        "found.max_value",
        *[
            F.when(F.col("is_text"), get_count(name)).alias(name)
            for name in ("padded_count", "too_long_count")
        ],
        "found.max_length",
    )


def _cast_for_comparison(
    old_col: str, old_field: StructField, new_field: StructField
) -> Column:
    """Return the old value, converted to a date if the new field is a date."""
    if not isinstance(new_field.dataType, DateType):
        return F.col(old_col)
    if isinstance(old_field.dataType, IntegralType):
        return date_from_int(old_col)
    return F.col(old_col).cast("date")


def count_changes(df: DataFrame, original_col: str) -> DataFrame:
    """Compare each field of the struct ``original_col`` with the column of the same name.

    Computes ``same_rows``, ``filled_rows``, ``nulled_rows`` and ``changed_rows`` in one pass. A
    date is considered equal to a timestamp or ``yyyyMMdd`` integer of the same day.
    """

    def build_change_counts(old_field: StructField) -> Column:
        old_col = f"{original_col}.{old_field.name}"
        old, new = F.col(old_col), F.col(old_field.name)
        is_same_value = new.eqNullSafe(
            _cast_for_comparison(old_col, old_field, df.schema[old_field.name])
        )
        filled = F.count_if(old.isNull() & new.isNotNull())
        nulled = F.count_if(old.isNotNull() & new.isNull())
        changed = F.count_if(old.isNotNull() & new.isNotNull() & ~is_same_value)
        return _named_struct(
            column_name=F.lit(old_field.name),
            same_rows=F.count("*") - filled - nulled - changed,
            filled_rows=filled,
            nulled_rows=nulled,
            changed_rows=changed,
        )

    column_counts = F.array(*map(build_change_counts, df.schema[original_col].dataType))
    return df.agg(column_counts.alias("columns")).select(F.inline("columns"))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, as multisets, between two full snapshots of a table.

    Includes ``change_type`` (added, removed or changed), ``old_rows``, ``new_rows`` and, if each
    side has exactly one row, ``changed_columns``. Comparisons are null-safe, including on the key.
    """
    attributes = [col for col in old.columns if col != key]
    combined = old.withColumn("_is_old", F.lit(True)).unionByName(
        new.withColumn("_is_old", F.lit(False))
    )
    is_old = F.col("_is_old")
    row_counts = combined.groupBy(key, *attributes).agg(
        F.count_if(is_old).alias("_old"), F.count_if(~is_old).alias("_new")
    )

    def get_representative_row(count_col: str) -> Column:
        return F.max(F.when(F.col(count_col) > 0, F.struct(*attributes)))

    key_summary = row_counts.groupBy(key).agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("differs"),
        get_representative_row("_old").alias("before"),
        get_representative_row("_new").alias("after"),
    )
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    change_type = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("changed")
    )
    changed_cols = [
        F.when(~F.col("before")[col].eqNullSafe(F.col("after")[col]), col)
        for col in attributes
    ]
    return key_summary.filter("differs").select(
        key,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        F.when(
            (old_rows == 1) & (new_rows == 1), F.concat_ws(",", *changed_cols)
        ).alias("changed_columns"),
    )

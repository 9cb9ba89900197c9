"""Parse CSV extracts by position against a declared schema, accounting for every line.

An extract has one header line, which is ignored, followed by unquoted comma-separated fields.
Spark's CSV reader silently skips whitespace-only lines, treats the first non-blank line as the
header and validates only the columns that a query uses. Files are therefore read as text in
parallel splits, and fields are validated and cast with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.functions.dates import TIME_PATTERN, YEAR_PATTERN, parse_date_lenient
from starloom.functions.measures import any_of, verdict
from starloom.functions.text import quoted
from starloom.operators.conform import REJECT_REASON_COLUMN
from starloom.session import clone_session
from starloom.sources.layers import Update, Warehouse
from starloom.sources.scratch import materialize

BAD_WIDTH = "bad_width"
BAD_VALUE = "bad_value"
# Columns stored for quarantined lines. line_no is 1-based per split; split_start is a byte offset.
LINE_PROVENANCE_COLUMNS = (
    "source_table",
    "file",
    "split_start",
    "line_no",
    "line_text",
)

_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
_FIELD_PATTERNS = {
    "string": "[^,]+",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + TIME_PATTERN,
}
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_IS_DATA = "line_no > 1 OR split_start > 0"


def _create_line_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session that reads one split per task, so task row indexes give line numbers."""
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": None,
        # Write the valid and rejected partitions concurrently to avoid a sort.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    return clone_session(spark, settings)


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` as raw lines, for use with ``data_lines``."""
    return _select_lines_with_metadata(
        _create_line_scan_session(spark).read.options(**_TEXT_OPTIONS).text(path)
    )


def read_line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Streaming version of ``scan_lines``. Pass each micro-batch to ``data_lines``."""
    return _select_lines_with_metadata(
        _create_line_scan_session(spark)
        .readStream.options(**_TEXT_OPTIONS, **options)
        .text(path)
    )


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Number the lines of each split and drop every file's header, without a shuffle.

    Materialize the result before combining it with other DataFrames, whose session would plan
    the scan with multiple splits per task.
    """
    return _with_line_numbers(lines_df).filter(_IS_DATA)


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    partition_row_index = F.monotonically_increasing_id() % 2**33
    return lines_df.withColumn("line_no", partition_row_index + 1)


class _Field(NamedTuple):
    """A schema field and the SQL expression that extracts its raw text from ``_fields``."""

    name: str
    kind: str
    text: str

    @property
    def cast(self) -> str:
        """SQL that casts well-formed text, giving null on numeric overflow or an invalid date."""
        return f"try_cast({self.text} AS {self.kind})"


def _build_fields(schema: str, as_text: Collection[str] = ()) -> list[_Field]:
    def get_type_name(field: StructField) -> str:
        return "string" if field.name in as_text else field.dataType.simpleString()

    indexed_fields = enumerate(StructType.fromDDL(schema))
    return [
        _Field(field.name, get_type_name(field), f"get(_fields, {i})")
        for i, field in indexed_fields
    ]


def _is_well_formed(fields: Sequence[_Field]) -> Column:
    """Check that every field matches its type's format, since casts alone are too permissive."""
    pattern = ",".join(f"(?:{_FIELD_PATTERNS[field.kind]})?" for field in fields)
    return F.rlike("_content", F.lit(rf"\A{pattern}\z"))


def _parse_error_reason(
    fields: Sequence[_Field],
    matches_pattern: Column,
    get_value_sql: Callable[[_Field], str],
) -> Column:
    """Return a line's reject reason (wrong field count or invalid value), or null if it is valid."""
    typed_fields = [field for field in fields if field.kind != "string"]
    cast_failed = any_of(
        F.expr(f"{field.text} != '' AND {get_value_sql(field)} IS NULL")
        for field in typed_fields
    )
    return F.when(F.size("_fields") != len(fields), BAD_WIDTH).when(
        ~matches_pattern | cast_failed, BAD_VALUE
    )


def _split(lines_df: DataFrame) -> DataFrame:
    content_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    stripped_df = lines_df.withColumn("_content", F.expr(content_sql))
    return stripped_df.withColumn("_fields", F.split("_content", ","))


def parse_lines(
    lines_df: DataFrame, schema: str, loose_dates: Collection[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the schema's columns and add a reject reason, null if valid.

    One trailing CR is ignored, and lines that are then empty are dropped. Empty fields are null.
    Invalid dates in ``loose_dates`` columns become null instead of causing a rejection.
    """
    fields = _build_fields(schema, as_text=loose_dates)
    parsed_columns = {
        field.name: F.expr(f"if(_fits AND {field.text} != '', {field.cast}, NULL)")
        for field in fields
    }
    return (
        _split(lines_df.filter(~_is_empty()))
        .withColumn("_fits", _is_well_formed(fields))
        .withColumns(parsed_columns)
        .withColumn(
            REJECT_REASON_COLUMN,
            _parse_error_reason(
                fields, F.col("_fits"), lambda field: quoted(field.name)
            ),
        )
        .withColumns({name: parse_date_lenient(F.col(name)) for name in loose_dates})
        .drop("_content", "_fields", "_fits")
    )


def _is_empty() -> Column:
    return F.col("line_text").isin("", "\r")


def load_extract(
    update: Update,
    table: str,
    path: str,
    schema: str,
    *,
    strict: bool = False,
    loose_dates: Collection[str] = (),
) -> None:
    """Replace ``table`` with the rows parsed from the files at ``path``, in a single pass.

    Malformed lines are quarantined or, if ``strict``, fail the load.
    """
    lines_df = data_lines(scan_lines(update.spark, path))
    parsed_df = parse_lines(
        lines_df.withColumn("source_table", F.lit(table)), schema, loose_dates
    )
    if strict:
        error_message = F.format_string(
            "malformed line (%s) in %s: %s", REJECT_REASON_COLUMN, "file", "line_text"
        )
        parsed_df = parsed_df.withColumn(
            REJECT_REASON_COLUMN,
            F.assert_true(F.isnull(REJECT_REASON_COLUMN), error_message).cast("string"),
        )
    update.create(table, schema)
    update.append_screened(table, parsed_df, LINE_PROVENANCE_COLUMNS)


def read_extract(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    strict: bool = True,
    loose_dates: Collection[str] = (),
) -> DataFrame:
    """Eagerly read the extract at ``path``. Malformed lines are skipped unless ``strict``."""
    with Warehouse(spark).bronze.update() as staging:
        load_extract(
            staging, "extract", path, schema, strict=strict, loose_dates=loose_dates
        )
    return staging.read("extract")


def validate_lines(
    lines_df: DataFrame, schemas: Mapping[str, str], is_header: Column
) -> DataFrame:
    """Add an ``is_data`` flag (false for headers and empty lines) and a reject reason.

    Each line is validated against its ``source_table`` schema. Lines of unknown tables are dropped.
    """
    source_table = F.col("source_table")
    is_data = ~is_header & ~_is_empty()

    def build_reject_reason(name: str) -> Column:
        fields = _build_fields(schemas[name])
        return F.when(
            source_table == name,
            _parse_error_reason(fields, _is_well_formed(fields), attrgetter("cast")),
        )

    reject_reason = F.when(
        is_data, F.coalesce(*map(build_reject_reason, schemas))
    ).alias(REJECT_REASON_COLUMN)
    split_df = _split(lines_df.filter(source_table.isin(*schemas)))
    return split_df.select(*lines_df.columns, is_data.alias("is_data"), reject_reason)


def summarize_parse_errors(
    validated_df: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the data line count, error counts, first malformed line and status per group."""
    reject_reason = F.col(REJECT_REASON_COLUMN)
    return validated_df.groupBy(*group_by).agg(
        F.count_if("is_data").alias("data_lines"),
        F.count_if(reject_reason == BAD_WIDTH).alias(BAD_WIDTH),
        F.count_if(reject_reason == BAD_VALUE).alias(BAD_VALUE),
        F.min(F.when(reject_reason.isNotNull(), F.col("line_no"))).alias(
            "first_bad_line"
        ),
        verdict(F.count(reject_reason)).alias("status"),
        *extra_aggs,
    )


def validate_extract(
    spark: SparkSession, table: str, path: str, schema: str
) -> DataFrame:
    """Eagerly summarize parse errors for each file at ``path``, without loading the table."""
    file_keys = ["source_table", "file"]
    lines_df = _with_line_numbers(scan_lines(spark, path)).withColumn(
        "source_table", F.lit(table)
    )
    validated_df = validate_lines(
        lines_df, {table: schema}, is_header=F.expr(f"NOT ({_IS_DATA})")
    )
    split_stats_df = summarize_parse_errors(
        validated_df, [*file_keys, "split_start"], F.count("*").alias("lines")
    )
    cumulative_window = Window.partitionBy("file").orderBy("split_start")
    line_offset = F.sum("lines").over(cumulative_window) - F.col("lines")
    count_aggs = [F.sum(col).alias(col) for col in ("data_lines", BAD_WIDTH, BAD_VALUE)]
    file_stats_df = (
        split_stats_df.withColumn(
            "first_bad_line", F.col("first_bad_line") + line_offset
        )
        .groupBy(*file_keys)
        .agg(*count_aggs, F.min("first_bad_line").alias("first_bad_line"))
        .withColumn("status", verdict(F.col(BAD_WIDTH) + F.col(BAD_VALUE)))
    )
    return materialize(file_stats_df, "verdicts", spark)

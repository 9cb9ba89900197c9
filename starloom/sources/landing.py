"""Rebuild loadable extract files from archived CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_PART = 250_000
CONTINUATION_HEADER = "(continued)"


def write_extract_files(lines: DataFrame, output_dir: str, by: Sequence[str]) -> None:
    """Write each ``file_id``'s ``line_text`` in ``line_no`` order, partitioned on ``by``.

    Large files are split into parts that are written in parallel. Readers skip the first line of
    every file, so any part that does not start at line 1 gets a placeholder header.
    """
    partition_columns = [*by, "file_id", "part"]
    sort_columns = ["is_data", "line_no"]
    chunked_df = lines.withColumns(
        {
            "part": F.expr(f"line_no div {LINES_PER_PART}"),
            "is_data": F.expr("line_no != 1"),
        }
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        )
        == 1
    )
    header = F.when(is_first & F.col("is_data"), CONTINUATION_HEADER)
    (
        chunked_df.withColumn("value", F.concat_ws("\n", header, "line_text"))
        .sortWithinPartitions(*partition_columns, *sort_columns)
        .select(*partition_columns, "value")
        .write.partitionBy(*partition_columns)
        .text(output_dir, lineSep="\n")
    )

"""Bronze layer: load CSV extracts into typed tables and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.profiling import null_cells, text_chars
from starloom.plans.dataset import Dataset
from starloom.plans.loads import LoadRun
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    EXTRACT_LINES,
    SALES,
    SILVER_SCHEMAS,
)
from starloom.sources.extracts import load_extract
from starloom.sources.files import Folder
from starloom.sources.landing import write_extract_files
from starloom.sources.layers import Update, Warehouse, quarantine_table_name
from starloom.sources.scratch import scratch_path


def land_extracts(
    dataset: Dataset, tables: Iterable[str] = BRONZE_SCHEMAS
) -> tuple[str, dict[str, str]]:
    """Write archived lines as CSV files; return the landing folder and each table's subfolder."""
    folder = Folder(dataset.spark, scratch_path(dataset.spark, "extracts"))
    subfolders = {table: f"source_table={table}" for table in tables}
    lines_df = dataset.raw(EXTRACT_LINES).filter(
        F.col("source_table").isin(*subfolders)
    )
    write_extract_files(lines_df, folder.path, by=["source_table"])
    for subfolder in subfolders.values():
        folder.make(subfolder)
    return folder.path, subfolders


def land_extract(dataset: Dataset, table: str) -> str:
    """Write one table's archived lines as CSV files and return their directory."""
    landing_dir, subfolders = land_extracts(dataset, [table])
    return f"{landing_dir}/{subfolders[table]}"


def extract_paths(
    extracts_dir: str, files: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each bronze table's CSV path, defaulting to a subfolder named after the table.

    ``files`` maps tables to a file, a folder or a glob pattern within ``extracts_dir``.
    """
    files = files or {}
    if unknown_tables := files.keys() - BRONZE_SCHEMAS.keys():
        raise ValueError(
            f"not among the raw tables: {', '.join(sorted(unknown_tables))}"
        )
    return {
        table: f"{extracts_dir}/{files.get(table, table)}" for table in BRONZE_SCHEMAS
    }


def build_bronze(
    warehouse: Warehouse,
    extracts_dir: str,
    as_of: datetime,
    *,
    files: Mapping[str, str] | None = None,
    strict: bool = False,
    resume: bool = False,
) -> None:
    """Overwrite the six bronze tables from the CSV files at their ``extract_paths``.

    A table that fails to load keeps its existing rows. With ``strict``, any malformed line fails
    its table. With ``resume``, an incomplete load continues and skips tables already committed.
    """
    paths = extract_paths(extracts_dir, files)

    def load_table(update: Update, table: str) -> None:
        load_extract(update, table, paths[table], BRONZE_SCHEMAS[table], strict=strict)

    with LoadRun(warehouse, warehouse.bronze, BRONZE_SCHEMAS, as_of, resume) as run:
        run.load_each(load_table)


def load_bronze(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload all six bronze tables from the archived CSV files and return a summary per table."""
    dataset = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir, files = land_extracts(dataset)
    build_bronze(warehouse, landing_dir, dataset.as_of, files=files)
    bronze = warehouse.bronze.snapshot()

    def summarize_table(table: str) -> DataFrame:
        table_df = bronze.read(table)
        summary_df = table_df.agg(
            F.count("*").alias("loaded_rows"),
            F.lit(bronze.row_count(quarantine_table_name(table)))
            .cast("long")
            .alias("rejected_rows"),
            null_cells(table_df).alias("null_cells"),
            text_chars(table_df).alias("text_chars"),
        )
        return prepend_literal_columns(summary_df, table_name=table)

    return union_by_name(map(summarize_table, BRONZE_SCHEMAS))


def bronze_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the bronze sales table from the archived CSV files and return its rows.

    Malformed lines are quarantined. With ``strict`` they fail the load, leaving the table unchanged.
    """
    path = land_extract(Dataset.open(spark, source_dir), SALES)
    with Warehouse(spark, warehouse_dir).bronze.update() as update:
        load_extract(update, SALES, path, BRONZE_SCHEMAS[SALES], strict=strict)
    return update.read(SALES)


def bronze_customers_staged(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the bronze customers table without rejecting rows for an invalid creation date.

    The column is stored as a date, and unparseable values become null.
    """
    path = land_extract(Dataset.open(spark, source_dir), CUSTOMERS)
    with Warehouse(spark, warehouse_dir).bronze.update() as update:
        load_extract(
            update,
            CUSTOMERS,
            path,
            SILVER_SCHEMAS[CUSTOMERS],
            loose_dates=["cst_create_date"],
        )
    return update.read(CUSTOMERS)

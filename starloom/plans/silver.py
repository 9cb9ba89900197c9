"""Silver layer: raw tables with cleansing rules applied and a load timestamp added."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.conform import (
    LOAD_TIMESTAMP,
    add_load_timestamp,
    flag_overlong_text,
)
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.profiling import count_cells_equal_to, null_cells
from starloom.plans.cleansing import cleanse_table
from starloom.plans.dataset import Dataset
from starloom.plans.loads import LoadRun, read_audit
from starloom.plans.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    text_lengths,
)
from starloom.plans.views import refresh_gold_views
from starloom.sources.layers import Layer, Update, Warehouse

STORED_SCHEMAS = {
    table: f"{schema}, {LOAD_TIMESTAMP} TIMESTAMP_NTZ"
    for table, schema in SILVER_SCHEMAS.items()
}


def recreate_table(layer: Layer, name: str, df: DataFrame, schema: str) -> DataFrame:
    """Drop and recreate a table with the given schema, load ``df`` and return the stored rows.

    Rows with strings that exceed the declared length are quarantined rather than truncated.
    """
    with layer.update() as update:
        update.create(name, schema)
        update.append_screened(
            name, flag_overlong_text(df, text_lengths(schema)), df.columns
        )
    return update.read(name)


def write_silver_table(
    update: Update, table: str, raw_df: DataFrame, as_of: datetime
) -> None:
    """Recreate a silver table and load it with the cleansed rows of ``raw_df``."""
    update.create(table, STORED_SCHEMAS[table])
    update.append(table, add_load_timestamp(cleanse_table(table, raw_df, as_of), as_of))


def store_cleansed_if_missing(warehouse: Warehouse, table: str, data: Dataset) -> None:
    """Bootstrap a silver table for incremental loads if it does not exist yet."""
    with warehouse.silver.update() as update:
        if table not in update:
            write_silver_table(update, table, data.raw(table), data.as_of)


def build_silver(
    warehouse: Warehouse,
    read_raw: Callable[[str], DataFrame],
    as_of: datetime,
    *,
    resume: bool = False,
    at_once: int | None = None,
) -> None:
    """Rebuild the six silver tables from the raw tables that ``read_raw`` returns by name.

    A table that fails to load keeps its existing rows. With ``resume``, an incomplete run continues
    and skips its completed tables. ``at_once`` limits how many tables load concurrently.
    """
    with LoadRun(warehouse, warehouse.silver, SILVER_SCHEMAS, as_of, resume) as run:

        def load_table(update: Update, table: str) -> None:
            write_silver_table(update, table, read_raw(table), run.as_of)

        run.load_each(load_table, at_once)
    refresh_gold_views(warehouse)


def ensure_silver_warehouse(data: Dataset, warehouse_dir: str | None) -> Warehouse:
    """Return the source warehouse if it has all silver tables; otherwise build one that does."""
    if data.silver.has_all(SILVER_SCHEMAS):
        return Warehouse(data.spark, data.source_dir)
    warehouse = Warehouse(data.spark, warehouse_dir)
    build_silver(warehouse, data.raw, data.as_of)
    return warehouse


def load_silver(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild all six silver tables and return row counts and load statistics for each."""
    data = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    build_silver(warehouse, data.raw, data.as_of, resume=resume)
    silver = warehouse.silver.snapshot()

    def summarize_table(table: str) -> DataFrame:
        stored_df = silver.read(table)
        summary_df = stored_df.agg(
            F.count("*").alias("loaded_rows"),
            null_cells(stored_df).alias("null_cells"),
            count_cells_equal_to(stored_df, UNKNOWN).alias("na_cells"),
            F.max(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP),
        )
        source_count = data.raw(table).agg(F.count("*")).scalar()
        return prepend_literal_columns(
            summary_df, table_name=table, source_rows=source_count
        )

    return union_by_name(map(summarize_table, SILVER_SCHEMAS))


def load_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the silver layer and return the audit log with the status of each run and table.

    Run-level rows have no table name. Durations are stored in the log but not returned.
    """
    data = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    build_silver(warehouse, data.raw, data.as_of)
    return read_audit(warehouse).drop("seconds")


def recreate_customer_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    table: str = "customer_records",
) -> DataFrame:
    """Recreate a customer table and load the raw records, enforcing column types and lengths."""
    data = Dataset.open(spark, source_dir, as_of)
    customers_df = add_load_timestamp(data.raw(CUSTOMERS), data.as_of)
    silver = Warehouse(spark, warehouse_dir).silver
    return recreate_table(silver, table, customers_df, STORED_SCHEMAS[CUSTOMERS])


def _reload_table(table: str, data: Dataset, warehouse_dir: str | None) -> DataFrame:
    warehouse = Warehouse(data.spark, warehouse_dir)
    with warehouse.silver.update() as update:
        write_silver_table(update, table, data.raw(table), data.as_of)
    refresh_gold_views(warehouse)
    return update.read(table).drop(LOAD_TIMESTAMP)


def silver_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver customers: keep the latest record per customer, trim names, decode codes."""
    return _reload_table(
        CUSTOMERS, Dataset.open(spark, source_dir, as_of), warehouse_dir
    )


def silver_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver product versions: split the key, fill missing costs, derive end dates."""
    return _reload_table(
        PRODUCTS, Dataset.open(spark, source_dir, as_of), warehouse_dir
    )


def silver_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver sales lines: parse integer dates, repair amounts and prices."""
    return _reload_table(SALES, Dataset.open(spark, source_dir, as_of), warehouse_dir)


def silver_demographics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver demographics: convert keys to CRM format, null out future birth dates."""
    return _reload_table(
        DEMOGRAPHICS, Dataset.open(spark, source_dir, as_of), warehouse_dir
    )


def silver_locations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver locations: convert keys to CRM format, standardize country names."""
    return _reload_table(
        LOCATIONS, Dataset.open(spark, source_dir, as_of), warehouse_dir
    )


def silver_categories(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload silver categories: strip line breaks and padding from the maintenance flag."""
    return _reload_table(
        CATEGORIES, Dataset.open(spark, source_dir, as_of), warehouse_dir
    )

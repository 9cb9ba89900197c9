"""Gold layer: build the star schema as DataFrames or persisted tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.conform import conform_schema
from starloom.operators.dimensions import (
    DimensionLookup,
    project_business_names,
    resolve_surrogate_keys,
)
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.joins import measure_rows
from starloom.plans.dataset import Dataset
from starloom.plans.descriptions import TABLE_DESCRIPTIONS, get_commented_schema
from starloom.plans.loads import LoadRun
from starloom.plans.schemas import FACT_SALES, GOLD_SCHEMAS, SALES
from starloom.plans.star import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    SALES_COLUMN_MAPPING,
    Dimension,
    TableProvider,
)
from starloom.session import run_concurrently
from starloom.sources.layers import Snapshot, Update, Warehouse
from starloom.sources.scratch import scratch_scope

STORED_FACT_SCHEMA = (
    f"{get_commented_schema(FACT_SALES)},"
    " order_year INT COMMENT 'Year of the order; a filter on it skips the files of other years.'"
)

_STAR_SUMMARY_SCHEMA = (
    "table_name STRING, order_year INT, row_count BIGINT, max_customer_key BIGINT,"
    " max_product_key BIGINT, sales_amount BIGINT"
)


def _build_dimension_lookup(gold: Snapshot, dimension: Dimension) -> DimensionLookup:
    """Build a lookup for a stored dimension, caching its size in layer metadata until it changes."""
    table = dimension.table
    natural_key = dimension.natural_key
    cache_key = f"key_size:{table}"
    revision = gold.revision(table)

    def get_key_stats(keys_df: DataFrame, join_keys: Sequence[str]) -> tuple[int, bool]:
        if revision not in gold.notes.get(cache_key, {}):
            gold.notes[cache_key] = {revision: measure_rows(keys_df, join_keys)}
        return tuple(gold.notes[cache_key][revision])

    return DimensionLookup(
        gold.read(table),
        natural_key,
        natural_key,
        dimension.surrogate_key,
        get_key_stats,
    )


def create_fact(update: Update) -> None:
    """Create an empty fact table, partitioned by order year to enable partition pruning."""
    update.create(
        FACT_SALES, STORED_FACT_SCHEMA, ["order_year"], TABLE_DESCRIPTIONS[FACT_SALES]
    )


def build_fact_rows(gold: Snapshot, sales: DataFrame) -> DataFrame:
    """Convert cleansed sales to fact rows, with surrogate keys from the dimensions in ``gold``."""
    lookups = [_build_dimension_lookup(gold, dimension) for dimension in DIMENSIONS]
    fact_df = resolve_surrogate_keys(
        project_business_names(sales, SALES_COLUMN_MAPPING), lookups
    )
    return fact_df.withColumn("order_year", F.year("order_date"))


def append_facts(update: Update, sales: DataFrame) -> None:
    """Append cleansed sales to the stored fact table."""
    update.append(FACT_SALES, build_fact_rows(update, sales))


def store_dimension(
    update: Update, dimension: Dimension, cleansed: TableProvider
) -> None:
    """Recreate and load a dimension table with new surrogate keys."""
    table = dimension.table
    update.create(table, get_commented_schema(table), purpose=TABLE_DESCRIPTIONS[table])
    members_df = dimension.members(cleansed)
    with scratch_scope(update.spark):
        update.append(table, dimension.keyed(members_df))


def build_gold(warehouse: Warehouse, cleansed: TableProvider, as_of: datetime) -> None:
    """Write both dimensions and the fact table.

    They are committed together because surrogate keys are only valid within a single load.
    """
    with LoadRun(
        warehouse, warehouse.gold, GOLD_SCHEMAS, as_of
    ) as run, warehouse.gold.update() as update:

        def load_dimension(dimension: Dimension) -> None:
            with run.step(update, dimension.table):
                store_dimension(update, dimension, cleansed)

        run_concurrently(
            warehouse.spark,
            [partial(load_dimension, dimension) for dimension in DIMENSIONS],
        )
        with run.step(update, FACT_SALES):
            create_fact(update)
            append_facts(update, cleansed(SALES))


def store_missing_dimensions(update: Update, cleansed: TableProvider) -> None:
    """Write any dimensions missing from the layer. Existing ones keep their rows and keys."""
    missing_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.table not in update
    ]
    tasks = [
        partial(store_dimension, update, dimension, cleansed)
        for dimension in missing_dimensions
    ]
    run_concurrently(update.spark, tasks)


def dim_customers(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the customer dimension: CRM customers with ERP birth date and country, keyed 1 to N."""
    return Dataset.open(spark, source_dir, as_of).star.dimension(CUSTOMER)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension: current versions with their category, keyed 1 to N."""
    return Dataset.open(spark, source_dir).star.dimension(PRODUCT)


def fact_sales(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the sales fact: all cleansed order lines with surrogate keys, null if unmatched."""
    return Dataset.open(spark, source_dir, as_of).star.fact


def load_gold(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the star schema and return a summary per dimension and per fact table order year."""
    dataset = Dataset.open(spark, source_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    build_gold(warehouse, dataset.cleansed, dataset.as_of)
    gold = warehouse.gold.snapshot()
    row_count = F.count("*").alias("row_count")
    max_keys = {
        dimension.table: F.max(dimension.surrogate_key).alias(
            f"max_{dimension.surrogate_key}"
        )
        for dimension in DIMENSIONS
    }
    summaries = {
        table: gold.read(table).agg(row_count, max_key)
        for table, max_key in max_keys.items()
    }
    summaries[FACT_SALES] = (
        gold.read(FACT_SALES)
        .groupBy("order_year")
        .agg(row_count, *max_keys.values(), total("sales_amount").alias("sales_amount"))
    )
    summary_df = union_by_name(
        prepend_literal_columns(df, table_name=table) for table, df in summaries.items()
    )
    return conform_schema(summary_df, _STAR_SUMMARY_SCHEMA)

"""Nightly incremental load that applies all feeds to the warehouse in a single run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.incremental.customers import LAST_CHANGES, merge_changes
from starloom.incremental.feeds import open_feeds
from starloom.incremental.sales import apply_extracts
from starloom.incremental.star import (
    merge_dimension,
    merge_facts,
    bootstrap_star_schema,
)
from starloom.plans.dataset import Dataset
from starloom.plans.loads import LoadRun, get_latest_load_time
from starloom.plans.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FACT_SALES,
    GOLD_SCHEMAS,
    NEXT_PRODUCTS,
    PRODUCTS,
    SALES,
    SALES_DELTA,
    SILVER_SCHEMAS,
)
from starloom.plans.silver import write_silver_table, store_cleansed_if_missing
from starloom.plans.star import DIMENSIONS, Dimension
from starloom.plans.views import refresh_gold_views
from starloom.quality.suites import GOLD_RESULTS_TABLE, check_gold
from starloom.session import run_concurrently
from starloom.sources.files import Folder
from starloom.sources.layers import Update, Warehouse

# Maps each cleansed table to the feed that updates it.
FEED_BY_TABLE = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: NEXT_PRODUCTS,
    SALES: SALES_DELTA,
}


def _replace_products(update: Update, extract: DataFrame, as_of: datetime) -> None:
    write_silver_table(update, PRODUCTS, extract, as_of)


_FEED_HANDLERS: dict[str, Callable[[Update, DataFrame, datetime], None]] = {
    CUSTOMERS: merge_changes,
    PRODUCTS: _replace_products,
    SALES: apply_extracts,
}


def _bootstrap_missing_tables(warehouse: Warehouse, dataset: Dataset) -> None:
    loads = [
        partial(store_cleansed_if_missing, warehouse, table, dataset)
        for table in SILVER_SCHEMAS
    ]
    run_concurrently(dataset.spark, loads)
    silver = warehouse.silver.snapshot()
    # Once customer changes are merged, silver would yield different keys than a full load.
    baseline = dataset if LAST_CHANGES in silver else replace(dataset, silver=silver)
    bootstrap_star_schema(warehouse.gold, baseline.cleansed)


def _update_silver(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], as_of: datetime
) -> None:
    with LoadRun(warehouse, warehouse.silver, feeds, as_of) as run:
        with warehouse.silver.update() as update:

            def apply_feed(table: str) -> None:
                with run.step(update, table):
                    _FEED_HANDLERS[table](update, feeds[table], as_of)

            run_concurrently(
                warehouse.spark, [partial(apply_feed, table) for table in feeds]
            )
    refresh_gold_views(warehouse)


def _update_gold(warehouse: Warehouse, as_of: datetime) -> None:
    dataset = Dataset.open(warehouse.spark, warehouse.path, as_of)
    with LoadRun(
        warehouse, warehouse.gold, GOLD_SCHEMAS, as_of
    ) as run, warehouse.gold.update() as update:

        def merge(dimension: Dimension) -> None:
            with run.step(update, dimension.table):
                merge_dimension(update, dimension, dimension.members(dataset.cleansed))

        run_concurrently(
            warehouse.spark, [partial(merge, dimension) for dimension in DIMENSIONS]
        )
        with run.step(update, FACT_SALES):
            merge_facts(update, dataset.silver.read(SALES))


def apply_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], as_of: datetime
) -> Dataset:
    """Apply feeds to silver, then merge and validate the star schema, preserving surrogate keys.

    Each layer is updated in one commit, and the audit log records each table's row count, duration
    and status. Failures propagate and leave the previous star schema in place. The load is
    idempotent: rerunning with the same or later feeds catches up without applying anything twice.
    """
    _update_silver(warehouse, feeds, as_of)
    _update_gold(warehouse, as_of)
    dataset = Dataset.open(warehouse.spark, warehouse.path, as_of)
    with LoadRun(warehouse, warehouse.quality, [GOLD_RESULTS_TABLE], as_of) as run:
        run.load_each(lambda update, _: check_gold(update, dataset))
    return dataset


def update_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply nightly customer, product and sales feeds; report sales by month, country and category.

    Feeds missing from the source are skipped. Tables missing from the warehouse are first
    bootstrapped from the full extracts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = as_of or get_latest_load_time(warehouse.silver.snapshot())
    dataset, warehouse = open_feeds(spark, source_dir, warehouse.path, as_of)
    source = Folder(spark, source_dir)
    available_feeds = {
        table: feed
        for table, feed in FEED_BY_TABLE.items()
        if source.exists(f"{feed}.parquet")
    }
    if not available_feeds:
        raise FileNotFoundError(
            f"{source_dir} has none of {', '.join(FEED_BY_TABLE.values())}"
        )
    _bootstrap_missing_tables(warehouse, dataset)
    feeds = {table: dataset.raw(feed) for table, feed in available_feeds.items()}
    star = apply_feeds(warehouse, feeds, dataset.as_of).star

    surrogate_keys = ["customer_key", "product_key"]
    return (
        star.sales("order_date", "country", "category", "sales_amount", *surrogate_keys)
        .groupBy(month_start("order_date").alias("order_month"), "country", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("customer_key") | F.isnull("product_key")).alias(
                "unmatched_lines"
            ),
            total("sales_amount").alias("sales_amount"),
            *[F.max(key).alias(f"max_{key}") for key in surrogate_keys],
        )
    )

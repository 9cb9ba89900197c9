"""Full warehouse refresh, from CSV extracts to the star schema and data quality checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.plans.bronze import build_bronze, land_extracts
from starloom.plans.dataset import Dataset
from starloom.plans.gold import build_gold
from starloom.plans.loads import LoadRun, get_latest_load_time, get_pending_tables
from starloom.plans.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, SILVER_SCHEMAS
from starloom.plans.silver import build_silver
from starloom.quality.suites import (
    GOLD_RESULTS_TABLE,
    SILVER_RESULTS_TABLE,
    check_gold,
    check_silver,
)
from starloom.sources.layers import Layer, Warehouse, parent_table_name


def _drop_tables_except(layer: Layer, tables: Collection[str]) -> None:
    with layer.update() as update:
        for name in list(update.tables):
            if parent_table_name(name) not in tables:
                update.drop(name)


def _get_pending_layers(warehouse: Warehouse) -> list[Layer]:
    """Return the layer where the latest rebuild stopped and those downstream; empty if it finished."""
    rebuild_as_of = get_latest_load_time(warehouse.bronze.snapshot())

    def is_done(layer: Layer) -> bool:
        snapshot = layer.snapshot()
        return (
            not get_pending_tables(snapshot)
            or get_latest_load_time(snapshot) != rebuild_as_of
        )

    ordered_layers = [
        warehouse.bronze,
        warehouse.silver,
        warehouse.gold,
        warehouse.quality,
    ]
    return list(dropwhile(is_done, ordered_layers))


def build_warehouse(
    spark: SparkSession,
    extracts_dir: str,
    warehouse_dir: str | None,
    as_of: datetime,
    *,
    files: Mapping[str, str] | None = None,
    strict: bool = False,
    resume: bool = False,
) -> Dataset:
    """Rebuild the bronze, silver and gold layers from CSV files, then run data quality checks.

    Each table is read from a subfolder named after it, or from its path or glob pattern in
    ``files``, relative to ``extracts_dir``. All of a layer's previous tables are removed, but only
    after their replacements are complete. A load failure is recorded in the audit table and
    raised, skipping downstream layers. Failed quality checks are reported without failing the run.

    With ``resume``, an interrupted rebuild loads its pending tables using its original ``as_of``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = warehouse.bronze
    silver = warehouse.silver
    gold = warehouse.gold
    layers = [bronze, silver, gold]
    resume_layer = None
    if resume and (pending_layers := _get_pending_layers(warehouse)):
        layers, resume_layer, as_of = (
            pending_layers,
            pending_layers[0],
            get_latest_load_time(bronze.snapshot()),
        )

    def open_dataset() -> Dataset:
        return Dataset.open(spark, warehouse.path, as_of)

    if bronze in layers:
        options = {"files": files, "strict": strict, "resume": resume_layer is bronze}
        build_bronze(warehouse, extracts_dir, as_of, **options)
        _drop_tables_except(bronze, BRONZE_SCHEMAS)
    if silver in layers:
        build_silver(
            warehouse, open_dataset().raw, as_of, resume=resume_layer is silver
        )
        _drop_tables_except(silver, SILVER_SCHEMAS)
    if gold in layers:
        build_gold(warehouse, open_dataset().cleansed, as_of)
        _drop_tables_except(gold, GOLD_SCHEMAS)

    dataset = open_dataset()
    suites = {SILVER_RESULTS_TABLE: check_silver, GOLD_RESULTS_TABLE: check_gold}
    with LoadRun(warehouse, warehouse.quality, suites, as_of) as run:
        run.load_each(
            lambda update, results_table: suites[results_table](update, dataset)
        )
    return dataset


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the warehouse from archived CSV files; return sales by month, country and category."""
    archive = Dataset.open(spark, source_dir, as_of)
    landing_dir, files = land_extracts(archive)
    star = build_warehouse(
        spark, landing_dir, warehouse_dir, archive.as_of, files=files
    ).star
    return (
        star.sales("order_date", "country", "category", "quantity", "sales_amount")
        .groupBy(month_start("order_date").alias("order_month"), "country", "category")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("quantity"),
            total("sales_amount").alias("sales_amount"),
        )
    )

"""Source feeds for incremental loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from starloom.plans.dataset import Dataset
from starloom.session import get_sized_session
from starloom.sources.layers import Warehouse


def open_feeds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    as_of: datetime | None = None,
) -> tuple[Dataset, Warehouse]:
    """Open the feeds in ``source_dir`` and their target warehouse.

    Feeds are applied on top of the full extracts already in the warehouse. The source only needs
    to include full extracts if none have been loaded. Tasks are sized for the warehouse,
    regardless of how small the feeds are.
    """
    target = Warehouse(spark, warehouse_dir)
    dataset = Dataset.open(
        get_sized_session(spark, target.largest_table_bytes()), source_dir, as_of
    )
    warehouse = Warehouse(dataset.spark, target.path)
    snapshot = warehouse.bronze.snapshot()
    return (
        replace(dataset, bronze=snapshot) if snapshot.tables else dataset
    ), warehouse

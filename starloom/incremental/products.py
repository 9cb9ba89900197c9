"""Change detection between consecutive full product extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import diff_snapshots
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import NEXT_PRODUCTS, PRODUCTS


def diff_product_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product ids added, removed or changed in the next extract, and the changed columns."""
    dataset = Dataset.open(spark, source_dir)
    return diff_snapshots(dataset.raw(PRODUCTS), dataset.raw(NEXT_PRODUCTS), "prd_id")

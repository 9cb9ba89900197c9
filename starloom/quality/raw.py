"""Data quality checks on the raw tables, for reporting issues to source system owners."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import quality
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import DEMOGRAPHICS, PRODUCTS, SALES
from starloom.quality.rules import EARLIEST_BIRTHDATE, PRODUCT_DATE_ORDER


def check_raw_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw product versions whose cost is null or negative."""
    return quality.check_non_negative(
        Dataset.open(spark, source_dir).raw(PRODUCTS), "prd_cost"
    )


def check_raw_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw product versions whose end date precedes their start date."""
    products = Dataset.open(spark, source_dir).raw(PRODUCTS)
    return quality.check_date_order(products, PRODUCT_DATE_ORDER)


def check_raw_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw sales lines whose integer order date is malformed or out of range."""
    return quality.check_int_dates(
        Dataset.open(spark, source_dir).raw(SALES), "sls_order_dt"
    )


def check_raw_birthdates(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return raw birth dates that are implausibly old or in the future."""
    data = Dataset.open(spark, source_dir, as_of)
    demographics = data.raw(DEMOGRAPHICS)
    return quality.check_date_range(
        demographics, "bdate", EARLIEST_BIRTHDATE, data.as_of.date()
    )

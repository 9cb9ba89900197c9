"""Approximate metrics that trade a small error for a much lower compute cost."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_heavy_hitters,
)
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.sources.layers import Warehouse

DAILY_ACTIVITY = "daily_activity"
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
HEAVY_HITTER_MIN_SHARE = Fraction(5, 1000)


def summarize_daily_activity(sales: DataFrame) -> DataFrame:
    """Return the line count and bounded ``customers`` and ``orders`` sketches per order ``day``."""
    return (
        sales.dropna(subset=["sls_order_dt"])
        .groupBy(F.col("sls_order_dt").alias("day"))
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("sls_cust_id").alias("customers"),
            distinct_sketch("sls_ord_num").alias("orders"),
        )
    )


def estimate_activity(daily_activity: DataFrame) -> DataFrame:
    """Roll up line counts and distinct customer and order estimates by day, month and year."""
    periods = daily_activity.withColumns(
        {"month": month_start("day"), "year": F.trunc("day", "year")}
    )
    measures = ["line_count", "customers", "orders"]
    grains = ["day", "month", "year"]
    return (
        periods.unpivot(measures, grains, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_estimate("customers").alias("customer_estimate"),
            distinct_estimate("orders").alias("order_estimate"),
        )
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily summaries and use them to estimate customers and orders by day, month, year."""
    daily_activity = summarize_daily_activity(
        Dataset.open(spark, source_dir).cleansed(SALES)
    )
    stored_activity = Warehouse(spark, warehouse_dir).gold.full_refresh(
        DAILY_ACTIVITY, daily_activity
    )
    return estimate_activity(stored_activity)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of order value per month."""
    orders = (
        Dataset.open(spark, source_dir)
        .cleansed(SALES)
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("day"))
        .dropna()
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    monthly = orders.groupBy(month_start("day").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", probabilities, PERCENTILE_ACCURACY).alias(
            "values"
        ),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "values"))
    percentiles = monthly.select("*", exploded.alias("pct", "order_value"))
    return percentiles.select("order_month", "pct", "order_count", "order_value")


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer and product keys on at least 0.5% of lines, which skew reports and joins."""
    sales = Dataset.open(spark, source_dir).raw(SALES)
    heavy_hitters = find_heavy_hitters(
        sales, ["sls_cust_id", "sls_prd_key"], HEAVY_HITTER_MIN_SHARE
    )
    return heavy_hitters.withColumnRenamed("rows", "row_estimate")

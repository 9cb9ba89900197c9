"""Order fulfilment reports, from order placement to shipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.sources.layers import Warehouse


def _three_valued_bool_and(condition: Column) -> Column:
    """Aggregate with SQL ``AND``: false if any value is false, otherwise null if any is null."""
    return F.when(~F.every(condition), False).when(F.every(condition.isNotNull()), True)


def fact_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per order, with its totals and milestone dates.

    An order is complete on the day its last line ships, and on time if every line shipped by its
    own due date. Either value is null if a missing date makes it indeterminate. The customer is
    null if the order's lines reference more than one customer.
    """
    ship_date = F.col("sls_ship_dt")
    customer_id = F.col("sls_cust_id")
    orders = (
        Dataset.open(spark, source_dir)
        .cleansed(SALES)
        .dropna(subset=["sls_ord_num"])
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.when(F.min(customer_id) == F.max(customer_id), F.min(customer_id)).alias(
                "customer_id"
            ),
            F.count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
            F.min("sls_order_dt").alias("order_date"),
            F.min(ship_date).alias("first_shipping_date"),
            F.when(F.every(ship_date.isNotNull()), F.max(ship_date)).alias(
                "completion_date"
            ),
            _three_valued_bool_and(ship_date <= F.col("sls_due_dt")).alias(
                "is_on_time"
            ),
        )
    )
    return Warehouse(spark, warehouse_dir).gold.full_refresh("fact_orders", orders)


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ordered lines, shipped lines and the end-of-day backlog per category and day.

    Lines with a missing date or shipped before their order date are excluded. Days with no orders
    or shipments have no row.
    """
    intervals = (
        Dataset.open(spark, source_dir)
        .star.sales("category", "order_date", "shipping_date", "sales_amount")
        .groupBy("category", "order_date", "shipping_date")
        .agg(F.count("*").alias("lines"), total("sales_amount").alias("amount"))
        .filter("order_date <= shipping_date")
    )
    unpivot_expr = (
        "stack(2, order_date, lines, 0L, amount, shipping_date, 0L, lines, -amount)"
    )
    daily_changes = (
        intervals.selectExpr(
            "category", f"{unpivot_expr} AS (day, ordered_lines, shipped_lines, change)"
        )
        .groupBy("category", "day")
        .agg(
            *[
                F.sum(col).alias(col)
                for col in ("ordered_lines", "shipped_lines", "change")
            ]
        )
    )
    # The data is already at daily grain, so window partition size is bounded by the number of days.
    running_window = Window.partitionBy("category").orderBy("day")
    balances = {
        "open_lines": F.sum(F.expr("ordered_lines - shipped_lines")).over(
            running_window
        ),
        "open_amount": F.sum("change").over(running_window),
    }
    return daily_changes.withColumns(balances).drop("change")

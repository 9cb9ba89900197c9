"""Product performance reports: revenue, margin, sales trends and rankings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import margin
from starloom.functions.measures import named, total
from starloom.operators.joins import lookup_join, skew_aware_join
from starloom.operators.ordering import add_row_number_and_running_total
from starloom.operators.ranks import rank_descending, top_n_per_key
from starloom.operators.versions import as_of_join, latest_per_key
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import PRODUCTS, SALES
from starloom.plans.star import CUSTOMER, PRODUCT, Star
from starloom.session import run_concurrently
from starloom.sources.layers import Warehouse
from starloom.sources.scratch import materialize

# Cumulative revenue thresholds. A product gets the first class whose threshold exceeds the
# combined revenue percentage of all higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def _load_dated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = Dataset.open(spark, source_dir).cleansed(SALES)
    return sales.dropna(subset=["sls_prd_key", "sls_order_dt"])


def _aggregate_product_sales(star: Star) -> DataFrame:
    """Compute fact totals per product, pre-aggregating sales lines before any join.

    To match join fan-out, a customer and their lines are counted once per matching dimension row.
    """
    product_col = star.link(PRODUCT)
    customer_col = star.link(CUSTOMER)
    lines = star.lines().dropna(subset=[product_col])
    has_margin_inputs = F.isnotnull("sales_amount") & F.isnotnull("quantity")
    sums = {
        "quantity": F.sum("quantity"),
        "sales_amount": F.sum("sales_amount"),
        "costed_amount": F.sum(F.when(has_margin_inputs, F.col("sales_amount"))),
        "costed_quantity": F.sum(F.when(has_margin_inputs, F.col("quantity"))),
    }
    customer_fanout = materialize(
        star.members(CUSTOMER).groupBy(customer_col).count(), "customers"
    )
    weighted_sums = {
        name: F.sum(F.col(name) * F.coalesce("count", F.lit(1))) for name in sums
    }
    customer_sales = lookup_join(
        lines.groupBy(product_col, customer_col).agg(*named(sums)),
        customer_fanout,
        [customer_col],
    )
    metrics = customer_sales.groupBy(product_col).agg(
        F.sum("count").alias("customer_count"), *named(weighted_sums)
    )
    order_counts = lines.groupBy(product_col).agg(
        F.count_distinct("order_number").alias("order_count")
    )
    return materialize(order_counts.join(metrics, product_col), "sold")


def agg_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each product's orders, customers, quantity, revenue, margin and category rank.

    Margin uses the current cost and excludes lines with a null amount or quantity.
    """
    star = Dataset.open(spark, source_dir).star
    tasks = [partial(star.dimension, PRODUCT), partial(_aggregate_product_sales, star)]
    product_sales = skew_aware_join(
        *run_concurrently(spark, tasks), [star.link(PRODUCT)], "left"
    )
    measures = ["order_count", "customer_count", "quantity", "sales_amount"]
    margin_expr = margin(
        F.col("costed_amount"), F.col("costed_quantity"), F.col("cost")
    ).alias("margin")
    metrics = product_sales.select(
        "product_key", "product_number", "category", *measures, margin_expr
    )
    metrics = materialize(metrics.fillna(0), "products")
    report = rank_descending(metrics, ["category"], "sales_amount", "category_rank")
    return Warehouse(spark, warehouse_dir).gold.full_refresh("agg_products", report)


def top_products_by_country(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue per country and year."""
    revenue = Dataset.open(spark, source_dir).star.totals(
        PRODUCT,
        ["country", "order_date", "sales_amount"],
        {"sales_amount": total("sales_amount")},
        by=["country", F.year("order_date").alias("order_year")],
    )
    group_cols = ["country", "order_year"]
    order_by = [F.desc("sales_amount"), "product_key"]
    yearly_revenue = revenue.dropna(subset=["order_year"])
    return top_n_per_key(
        yearly_revenue, group_cols, order_by, count, "sales_rank"
    ).select(
        *group_cols,
        "sales_rank",
        "product_key",
        "product_number",
        "product_name",
        "sales_amount",
    )


def sales_moving_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's daily revenue with trailing 7-day, 28-day and year-to-date totals.

    Sales are aggregated to daily grain first, so window partition size is bounded by the number of
    days even for high-volume products.
    """
    daily = (
        _load_dated_sales(spark, source_dir)
        .groupBy("sls_prd_key", "sls_order_dt")
        .agg(total("sls_sales").alias("day_sales"))
    )
    product_window = Window.partitionBy("sls_prd_key").orderBy("_day")
    ytd_window = Window.partitionBy("sls_prd_key", F.year("sls_order_dt")).orderBy(
        "_day"
    )
    return daily.withColumn("_day", F.unix_date("sls_order_dt")).select(
        *daily.columns,
        F.sum("day_sales").over(product_window.rangeBetween(-6, 0)).alias("sales_7d"),
        F.sum("day_sales").over(product_window.rangeBetween(-27, 0)).alias("sales_28d"),
        F.sum("day_sales").over(ytd_window).alias("sales_ytd"),
    )


def product_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's yearly revenue, year-over-year growth and average yearly revenue."""
    yearly = (
        _load_dated_sales(spark, source_dir)
        .groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year"))
        .agg(total("sls_sales").alias("sales_amount"))
    )
    product_window = Window.partitionBy("sls_prd_key")
    amount = F.col("sales_amount")
    previous_amount = F.col("previous_sales")
    previous_year_window = product_window.orderBy("order_year").rangeBetween(-1, -1)
    return yearly.withColumn(
        "previous_sales", F.max(amount).over(previous_year_window)
    ).withColumns(
        {
            "growth": F.when(
                previous_amount > 0, (amount - previous_amount) / previous_amount
            ),
            "average_sales": F.avg(amount).over(product_window),
        }
    )


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose yearly revenue change into new product, lost product, volume and price effects.

    The volume effect is a product's change in units at the previous year's average price, truncated
    to whole currency units. The price effect is the residual, so the four effects sum exactly to
    the change. Only lines with an amount and a positive quantity are included, and a year is
    reported only if both it and the previous year have such lines.
    """
    yearly = (
        _load_dated_sales(spark, source_dir)
        .filter("sls_sales IS NOT NULL AND sls_quantity > 0")
        .groupBy("sls_prd_key", F.year("sls_order_dt").alias("year"))
        .agg(F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("amount"))
    )

    def sum_for_year(col: str, years_back: int) -> Column:
        return F.sum(F.when(F.col("years_back") == years_back, F.col(col)))

    product_yoy = (
        yearly.withColumn("years_back", F.explode(F.lit([0, 1])))
        .groupBy("sls_prd_key", F.expr("year + years_back AS order_year"))
        .agg(
            sum_for_year("units", 1).alias("old_units"),
            sum_for_year("units", 0).alias("new_units"),
            sum_for_year("amount", 1).alias("old"),
            sum_for_year("amount", 0).alias("new"),
        )
    )
    previous_amount = F.col("old")
    current_amount = F.col("new")
    volume_effect = F.expr(
        "CAST(old AS DECIMAL(38, 0)) * (new_units - old_units) div old_units"
    )
    yearly_effects = product_yoy.groupBy("order_year").agg(
        F.sum(previous_amount).alias("previous_sales"),
        total(F.when(previous_amount.isNull(), current_amount)).alias("new_products"),
        total(F.when(current_amount.isNull(), -previous_amount)).alias("lost_products"),
        total(volume_effect).alias("volume_effect"),
        total(current_amount - previous_amount - volume_effect).alias("price_effect"),
        F.sum(current_amount).alias("sales_amount"),
    )
    return yearly_effects.dropna()


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    revenue = materialize(
        Dataset.open(spark, source_dir)
        .cleansed(SALES)
        .dropna(subset=["sls_prd_key"])
        .groupBy("sls_prd_key")
        .agg(F.sum("sls_sales").alias("sales_amount"))
        .filter("sales_amount > 0"),
        "revenue",
    )
    order_by = [F.desc("sales_amount"), "sls_prd_key"]
    ranked = add_row_number_and_running_total(
        revenue, order_by, "sales_amount", "sales_rank", "running"
    )

    def to_decimal(amount: Column) -> Column:
        return amount.cast("decimal(19, 0)")

    running_total = F.col("running")
    grand_total = F.col("everything")
    preceding_total = to_decimal(running_total - F.col("sales_amount"))
    class_exprs = [
        F.when(preceding_total * 100 < to_decimal(grand_total) * percentage, name)
        for name, percentage in ABC_PERCENTAGES.items()
    ]
    return ranked.withColumn(
        "everything", revenue.agg(F.sum("sales_amount")).scalar()
    ).select(
        *revenue.columns,
        "sales_rank",
        (running_total / grand_total).alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )


def margin_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each sales line's margin using the product version valid on its order date."""
    data = Dataset.open(spark, source_dir)
    # Each version is valid until the next one starts. After dropping versions valid for less than
    # a day, an as-of join on the start date is enough to find the version in effect.
    valid_versions = data.cleansed(PRODUCTS).filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    )
    versions = latest_per_key(
        valid_versions.selectExpr(
            "prd_key AS sls_prd_key", "prd_start_dt", "prd_id", "prd_cost"
        ),
        ["sls_prd_key", "prd_start_dt"],
        ["prd_id", "prd_cost"],
    )
    columns = [
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_quantity",
        "sls_sales",
    ]
    lines = data.cleansed(SALES).select(*columns)
    return as_of_join(
        lines, versions, "sls_prd_key", "sls_order_dt", "prd_start_dt"
    ).select(
        *columns,
        "prd_id",
        "prd_cost",
        margin(F.col("sls_sales"), F.col("sls_quantity"), F.col("prd_cost")).alias(
            "margin"
        ),
    )

"""Raw data profiling, cleansing impact, cross-layer reconciliation and drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import total
from starloom.operators import profiling
from starloom.operators.frames import prepend_literal_columns, union_by_name
from starloom.operators.joins import skew_aware_join
from starloom.plans.cleansing import cleanse_sales, cleanse_table
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import BRONZE_SCHEMAS, SALES, SALES_DELTA, text_lengths

# Binning expressions for the sales line features monitored for drift.
# Price bins are logarithmic: each is twice as wide as the previous one.
DRIFT_FEATURES = {
    "quantity": "width_bucket(sls_quantity, 1, 9, 8)",
    "price": "length(bin(sls_price))",
    "lead_time": "width_bucket(datediff(sls_ship_dt, sls_order_dt), 0, 32, 16)",
}
# An extract's drift tolerance allows for sampling noise: threshold + factor / sqrt(line_count).
DRIFT_THRESHOLD = 0.1
DRIFT_NOISE_FACTOR = 3


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, range, padding and overlong text."""
    data = Dataset.open(spark, source_dir)
    return union_by_name(
        prepend_literal_columns(
            profiling.profile_columns(data.raw(table), text_lengths(schema)),
            table_name=table,
        )
        for table, schema in BRONZE_SCHEMAS.items()
    )


def cleansing_impact(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the values that cleansing keeps, fills, nulls, changes or drops in each raw column."""
    data = Dataset.open(spark, source_dir, as_of)

    def compute_impact(table: str) -> DataFrame:
        raw = data.raw(table)
        cleansed = cleanse_table(
            table, raw.withColumn("original", F.struct("*")), data.as_of
        )
        retained_count = F.expr("same_rows + filled_rows + nulled_rows + changed_rows")
        dropped_count = raw.agg(F.count("*")).scalar() - retained_count
        changes = profiling.count_changes(cleansed, "original").withColumn(
            "dropped_rows", dropped_count
        )
        return prepend_literal_columns(changes, table_name=table)

    return union_by_name(map(compute_impact, BRONZE_SCHEMAS))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly sales rows and revenue across layers to show repair and join effects."""
    data = Dataset.open(spark, source_dir)
    lines = cleanse_sales(data.raw(SALES).withColumn("stated", F.col("sls_sales")))
    source_totals = lines.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("source_rows"),
        F.sum("stated").alias("bronze_amount"),
        F.sum("sls_sales").alias("silver_amount"),
        F.count_if(~F.equal_null("stated", "sls_sales")).alias("repaired_rows"),
    )
    facts = data.star.sales(
        "order_date", "sales_amount", "customer_id", "product_number"
    )
    is_unmatched = F.isnull("customer_id") | F.isnull("product_number")
    gold_totals = facts.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("gold_rows"),
        F.sum("sales_amount").alias("gold_amount"),
        F.sum(F.when(is_unmatched, F.col("sales_amount"))).alias("unmatched_amount"),
    )
    combined = union_by_name([source_totals, gold_totals])
    return combined.groupBy("order_month").agg(
        *[total(col).alias(col) for col in combined.columns[1:]]
    )


def _compute_feature_distributions(
    raw_sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each ``bin``'s ``share`` of the ``line_count``, per group and feature (``trait``)."""
    binned = cleanse_sales(raw_sales).selectExpr(*group_cols, *DRIFT_FEATURES.values())
    bins = binned.toDF(*group_cols, *DRIFT_FEATURES).unpivot(
        list(group_cols), None, "trait", "bin"
    )
    line_count = F.sum("count").over(Window.partitionBy(*group_cols, "trait"))
    metrics = {"line_count": line_count, "share": F.col("count") / line_count}
    return bins.groupBy(*bins.columns).count().withColumns(metrics).drop("count")


def check_extract_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure distribution drift in each nightly extract's quantities, prices and lead times.

    This catches issues that pass row-level checks, such as prices arriving in cents. ``drift`` is
    the total variation distance: the share of the extract's lines that would have to change bin to
    match the full sales table.
    """
    data = Dataset.open(spark, source_dir)
    baseline = _compute_feature_distributions(data.raw(SALES), []).selectExpr(
        "trait", "bin", "share AS usual"
    )
    extracts = _compute_feature_distributions(data.raw(SALES_DELTA), ["extracted_at"])
    excess_share = F.expr("greatest(share - coalesce(usual, 0), 0)")
    tolerance = DRIFT_THRESHOLD + DRIFT_NOISE_FACTOR / F.sqrt("line_count")
    return (
        skew_aware_join(extracts, baseline, ["trait", "bin"], "left", nulls_equal=True)
        .groupBy("extracted_at", "trait", "line_count")
        .agg(F.sum(excess_share).alias("drift"))
        .withColumn(
            "status", F.when(F.col("drift") > tolerance, "fail").otherwise("pass")
        )
    )

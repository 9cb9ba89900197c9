"""Anomaly scores for orders that pass validation but are outliers for their customer or product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import violates_amount_rule
from starloom.functions.measures import any_of
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import add_row_number
from starloom.operators.quality import is_implausible_int_date, is_out_of_order
from starloom.plans.cleansing import SALES_FIGURES, cleanse_sales
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.quality.rules import SALES_DATE_ORDER
from starloom.sources.scratch import materialize

# Prior weight, in rows, used to shrink each key's variance toward the pooled within-key variance.
PRIOR_ROWS = 10
# Floor on the log-scale standard deviation, so a discount on a stable price is not an outlier.
MIN_STDDEV = 0.1


def _to_leave_one_out_z_scores(
    df: DataFrame, key: str, cols: Sequence[str]
) -> DataFrame:
    """Replace each value with its absolute z-score against the other rows with the same key.

    Excluding the row itself stops an outlier from biasing its own baseline. A key with a single
    row scores 0.
    """
    moments = [F.count(cols[0]).alias("_n")]
    for col in cols:
        moments += [
            F.avg(col).alias(f"_mean_{col}"),
            (F.var_pop(col) * F.count(col)).alias(f"_squares_{col}"),
        ]
    key_stats = materialize(df.groupBy(key).agg(*moments).filter("_n > 1"), "norms")
    pooled = key_stats.agg(
        *[F.expr(f"sum(_squares_{col}) / sum(_n - 1)") for col in cols]
    ).first()

    def z_score(col: str, pooled_variance: float | None) -> Column:
        residual = f"(({col} - _mean_{col}) * _n / (_n - 1))"
        sum_sq = (
            f"greatest(_squares_{col} - {residual} * {residual} * (_n - 1) / _n, 0)"
        )
        variance = f"({sum_sq} + {PRIOR_ROWS * (pooled_variance or 0)}D) / (_n - 2 + {PRIOR_ROWS})"
        stddev = f"greatest(sqrt({variance} * _n / (_n - 1)), {MIN_STDDEV}D)"
        return F.expr(f"coalesce(abs({residual}) / {stddev}, 0)")

    z_scores = {col: z_score(col, variance) for col, variance in zip(cols, pooled)}
    return lookup_join(df, key_stats, [key]).withColumns(z_scores).select(*df.columns)


def score_orders(raw_sales: DataFrame) -> DataFrame:
    """Rank valid orders by their highest feature z-score; ``reason`` names that feature.

    A line's ``price`` and ``quantity`` are compared with its product's other lines, and an order's
    ``value`` and ``size`` with its customer's other orders, all on a log scale.
    """
    flagged = raw_sales.withColumn(
        "has_bad_due_date", is_implausible_int_date("sls_due_dt")
    )
    is_invalid = any_of(
        [
            F.col("has_bad_due_date"),
            is_out_of_order(SALES_DATE_ORDER),
            violates_amount_rule(*map(F.col, SALES_FIGURES)),
            *map(F.isnull, ["sls_prd_key", "sls_cust_id", "sls_order_dt"]),
        ]
    )
    lines = cleanse_sales(flagged.dropna(subset=["sls_ord_num"]))
    lines = lines.withColumn("is_sound", ~is_invalid.eqNullSafe(True)).withColumns(
        {
            name: F.when(F.col("is_sound"), F.ln(f"sls_{name}"))
            for name in ("price", "quantity")
        }
    )
    orders = materialize(
        _to_leave_one_out_z_scores(lines, "sls_prd_key", ["price", "quantity"])
        .groupBy("sls_ord_num")
        .agg(
            F.min("sls_cust_id").alias("sls_cust_id"),
            F.min("sls_order_dt").alias("order_date"),
            F.count("*").alias("line_count"),
            F.sum("sls_sales").alias("order_value"),
            F.max("price").alias("price"),
            F.max("quantity").alias("quantity"),
            F.expr(
                "every(is_sound) AND min(sls_cust_id) = max(sls_cust_id)"
                " AND min(sls_order_dt) = max(sls_order_dt)"
            ).alias("is_sound"),
        )
        .filter("is_sound")
        .withColumns({"value": F.ln("order_value"), "size": F.ln("line_count")}),
        "orders",
    )
    feature_scores = [
        F.struct(
            F.round(feature, 4).alias("anomaly_score"), F.lit(feature).alias("reason")
        )
        for feature in ("price", "quantity", "value", "size")
    ]
    scored = (
        _to_leave_one_out_z_scores(orders, "sls_cust_id", ["value", "size"])
        .withColumn("worst", F.greatest(*feature_scores))
        .select(
            "sls_ord_num",
            "sls_cust_id",
            "order_date",
            "line_count",
            "order_value",
            "worst.*",
        )
    )
    return add_row_number(
        scored, [F.desc("anomaly_score"), "sls_ord_num"], "anomaly_rank"
    )


def order_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all orders that pass validation for review, most anomalous first."""
    return score_orders(Dataset.open(spark, source_dir).raw(SALES))

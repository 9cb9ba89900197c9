"""Repeat-purchase propensity model, trained on historical customer snapshots."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize

CUTOFF = date(2024, 7, 1)
HORIZON_DAYS = 184
RECENCY_WINDOWS_DAYS = (90, 180, 365, 730)
# Ensemble size. Each model uses the full purchase history before its own cutoff.
NUM_MODELS = 5


def _build_customer_features(
    sales: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per customer and ``cutoff``."""
    daily_spend = (
        sales.dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", "sls_order_dt")
        .agg(F.sum("sls_sales").alias("spend"))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff", "sls_order_dt"))
    )
    aggregates = {
        "recency": "min(age) FILTER (WHERE age > 0)",
        "tenure": "max(age) FILTER (WHERE age > 0)",
        "visits": "count_if(age > 0)",
        "spend": "greatest(sum(spend) FILTER (WHERE age > 0), 0)",
        **{
            f"visits_{days}": f"count_if(age BETWEEN 1 AND {days})"
            for days in RECENCY_WINDOWS_DAYS
        },
    }
    # Recency relative to the customer's average interval between purchases.
    recency_ratio = "recency * visits / tenure"
    terms = [*aggregates, recency_ratio, "int(visits = 0)"]
    features = F.array(*[F.expr(f"coalesce(log1p({term}), 0)") for term in terms])
    last_order = "max(sls_order_dt) FILTER (WHERE sls_order_dt < cutoff)"
    return (
        daily_spend.groupBy("sls_cust_id", "cutoff")
        .agg(
            F.expr(last_order).alias("last_order_date"),
            F.expr(f"count_if(age BETWEEN {1 - horizon_days} AND 0) > 0").alias(
                "bought_again"
            ),
            *[F.expr(expr).alias(name) for name, expr in aggregates.items()],
        )
        .dropna(subset=["last_order_date"])
        .withColumn("features", features)
        .drop(*aggregates)
    )


def _fit_log_odds(examples: DataFrame, count: int) -> Column:
    """Fit a model of ``bought_again`` and return its log odds as an expression of ``features``."""
    training = examples.select(
        array_to_vector("features").alias("features"),
        F.expr("double(bought_again) AS label"),
    )
    model = LogisticRegression(regParam=1e-3 + 1 / count, maxIter=25).fit(training)
    # Round for reproducibility: further digits depend on the order in which partitions are summed.
    terms = [
        f"{weight:.4f}D * features[{i}]" for i, weight in enumerate(model.coefficients)
    ]
    return F.expr(f"{model.intercept:.4f}D + {' + '.join(terms)}")


def _fit_ensemble_probability(examples: DataFrame) -> Column:
    """Fit one model per historical cutoff and return the median prediction as a probability.

    A placeholder date or bulk import only distorts adjacent periods, which the median tolerates.
    """
    periods = (
        examples.groupBy("cutoff")
        .agg(F.count("*"), F.count_if("bought_again"))
        .collect()
    )
    tasks = [
        partial(_fit_log_odds, examples.filter(F.col("cutoff") == cutoff), count)
        for cutoff, count, positives in periods
        if 0 < positives < count
    ]
    if not tasks:
        return F.lit(
            (sum(row[2] for row in periods) + 1) / (sum(row[1] for row in periods) + 2)
        )
    sorted_log_odds = F.sort_array(
        F.array(*run_concurrently(examples.sparkSession, tasks))
    )
    median = (
        sorted_log_odds[(len(tasks) - 1) // 2] + sorted_log_odds[len(tasks) // 2]
    ) / 2
    return 1 / (1 + F.exp(-median))


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each past buyer's ``probability`` of ordering within ``horizon_days`` of ``cutoff``.

    Logistic regressions are trained on snapshots of all customers one horizon earlier, two horizons
    earlier and so on, so no data from the cutoff onward leaks into them. ``bought_again`` is the
    actual outcome, included for evaluation.
    """
    cutoffs = [
        cutoff - timedelta(days=lag * horizon_days) for lag in range(NUM_MODELS + 1)
    ]
    snapshots = materialize(
        _build_customer_features(sales, cutoffs, horizon_days), "histories"
    )
    is_current = F.col("cutoff") == cutoff
    probability = _fit_ensemble_probability(snapshots.filter(~is_current)).alias(
        "probability"
    )
    return snapshots.filter(is_current).select(
        "sls_cust_id", "last_order_date", "bought_again", probability
    )


def repeat_purchase_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return predicted and actual repeat purchases within the horizon (six months by default)."""
    sales = Dataset.open(spark, source_dir).cleansed(SALES)
    return predict_repeat_purchases(sales, cutoff, horizon_days)

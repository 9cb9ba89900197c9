"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.dataset import Dataset
from starloom.reports.customers import recency_frequency_spend
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize

NUM_RESTARTS = 6
# Cell width in standard deviations. For training, each cell is aggregated into one weighted point.
GRID_CELL_WIDTH = 0.1

Centroid = Sequence[float]


def _standardize_log_features(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    logs = {f"_{col}": F.log1p(F.greatest(col, F.lit(0))) for col in cols}
    moments = [
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in logs.values()
    ]
    return {
        name: (x - mean) / stddev if has_variance else F.lit(0.0)
        for (name, x), (mean, stddev, has_variance) in zip(
            logs.items(), df.agg(*moments).first()
        )
    }


def _find_nearest_centroid(
    cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the squared ``distance`` to the nearest centroid, and its index as ``segment``."""

    def distance_sql(index: int, centroid: Centroid) -> str:
        squares = [
            f"({col} - {coord}D) * ({col} - {coord}D)"
            for col, coord in zip(cols, centroid)
        ]
        return f"named_struct('distance', {' + '.join(squares)}, 'segment', {index})"

    return F.array_min(
        F.array(*[F.expr(distance_sql(*entry)) for entry in enumerate(centroids)])
    )


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Return the best k-means run's centroids, binning points to a grid to bound training size."""
    cols = points.columns
    cells = points.groupBy(
        *[F.floor(F.col(col) / GRID_CELL_WIDTH) for col in cols]
    ).agg(
        array_to_vector(F.array(*map(F.avg, cols))).alias("features"),
        F.count("*").alias("weight"),
    )
    cells = materialize(cells.select("features", "weight"), "cells")
    if len(first_cells := cells.take(k + 1)) <= k:
        return [cell.features.tolist() for cell in first_cells]
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", maxIter=60, tol=5e-3)
        for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(est.fit, cells) for est in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed at the farthest point until ``k`` clusters are in use or all points are centroids."""
    while True:
        assigned = points.withColumn(
            "nearest", _find_nearest_centroid(points.columns, centroids)
        )
        farthest = F.max(F.struct("nearest.distance", *points.columns))
        farthest_by_segment = dict(
            assigned.groupBy("nearest.segment").agg(farthest).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, *point = max(farthest_by_segment.values())
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)


def assign_segments(df: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """Cluster rows on the standardized logs of ``cols``, adding a ``segment`` in ``range(k)``."""
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    features = _standardize_log_features(df, cols)
    scaled = df.withColumns(features)
    points = scaled.select(*features)
    centroids = _reseed_empty_clusters(points, _fit_centroids(points, k), k)
    segment = _find_nearest_centroid(list(features), sorted(centroids))["segment"]
    return scaled.select(*df.columns, segment.alias("segment"))


def customer_segments(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None, count: int = 5
) -> DataFrame:
    """Cluster all buyers into RFM segments, numbered from most to least recent."""
    rfm = recency_frequency_spend(Dataset.open(spark, source_dir, as_of))
    return assign_segments(rfm, ["recency_days", "frequency", "monetary"], count)

"""Graph algorithms built on iterative joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.measures import ceil_div
from starloom.operators.joins import ROWS_PER_TASK, skew_aware_join
from starloom.sources.scratch import iteration_store, materialize

ITERATIONS_PER_CHECKPOINT = 5
# Nodes with more arcs than this are salted across several tasks.
ARCS_PER_SLICE = 100_000


def link_to_min_node(df: DataFrame, group_cols: list[str], node_col: str) -> DataFrame:
    """Add ``hub``, the minimum node of each group, so that one edge per row connects the group."""
    hubs = df.groupBy(*group_cols).agg(F.min(node_col).alias("hub"))
    return skew_aware_join(df, hubs, group_cols)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    large_star = skew_aware_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
    )
    small_star = link_to_min_node(large_star, ["high"], "low").selectExpr(
        "if(low = hub, high, low) AS high", "hub AS low", "moved OR low != hub AS moved"
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label each connected ``node`` with the minimum node of its ``component``.

    The minimum node itself is omitted. Edges are contracted until every component is a star, so
    the iteration count is logarithmic in the longest path (Kiveris et al., "Connected Components
    in MapReduce and Beyond", SoCC 2014).
    """
    endpoints = [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]
    checkpoint = iteration_store(edges.sparkSession, "links")
    current_edges = checkpoint(
        edges.select(*endpoints).filter("high != low").distinct()
    )
    while True:
        observation = Observation()
        contracted = _contract_edges(current_edges).observe(
            observation, F.count_if("moved").alias("moved")
        )
        current_edges = checkpoint(contracted).drop("moved")
        if observation.get["moved"] == 0:
            return current_edges.toDF("node", "component")


def partition_weighted_arcs(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normalize arc weights per source node as ``share``, then partition and sort for ``pass_on``.

    Endpoints are replaced by node IDs, which are cheaper than names to shuffle in every iteration.
    The result is cached. Partitions lost with an executor are recomputed from the stored arcs.
    """
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "slices AS target_slices"
    )
    normalized_arcs = skew_aware_join(
        skew_aware_join(arcs, nodes, ["node"]), targets, ["target"]
    ).selectExpr(
        "id AS node",
        "pmod(xxhash64(target), slices) AS slice",
        "target_id AS target",
        "target_slices",
        "weight / strength AS share",
    )
    # Each partition costs a task in every iteration, so size the partition count to the data.
    num_partitions = max(
        arcs.count() // ROWS_PER_TASK, arcs.sparkSession.sparkContext.defaultParallelism
    )
    sorted_arcs = normalized_arcs.repartition(
        num_partitions, "node", "slice"
    ).sortWithinPartitions("node", "slice")
    return sorted_arcs.persist(StorageLevel.MEMORY_AND_DISK)


def pass_on(laid_out: DataFrame, scores: DataFrame) -> DataFrame:
    """Propagate scores along the pre-partitioned arcs and sum each node's incoming ``score``.

    Only the scores are shuffled. A sort-merge join is forced even when they are small, because a
    broadcast would collect all of them in every iteration.
    """
    replicated_scores = scores.selectExpr(
        "node", "explode(sequence(0L, slices - 1)) AS slice", "score"
    )
    contributions = laid_out.join(replicated_scores.hint("merge"), ["node", "slice"])
    incoming_scores = contributions.groupBy("target", "target_slices").agg(
        F.sum(F.expr("share * score"))
    )
    return incoming_scores.toDF("node", "slices", "score")


def page_rank(
    edges: DataFrame,
    a: str,
    b: str,
    weight_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph.

    Returns each ``node`` with its degree as ``neighbours`` and its PageRank as ``score``.
    """
    both_directions = [
        F.struct(F.col(source).alias("node"), F.col(target).alias("target"))
        for source, target in ((a, b), (b, a))
    ]
    arcs = edges.select(
        F.inline(F.array(*both_directions)), F.col(weight_col).alias("weight")
    )
    arcs = materialize(arcs, "arcs")
    nodes = arcs.groupBy("node").agg(
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        ceil_div(F.count("*"), ARCS_PER_SLICE).alias("slices"),
    )
    nodes = materialize(
        nodes.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select(
        F.col("id").alias("node"), "slices", F.lit(uniform_score).alias("score")
    )
    checkpoint = iteration_store(edges.sparkSession, "scores")
    damped_score = (1 - damping) * uniform_score + damping * F.col("score")

    partitioned_arcs = partition_weighted_arcs(arcs, nodes)
    try:
        # Spark only uses a cached table's partitioning and ordering once it is materialized.
        partitioned_arcs.count()
        for iteration in range(1, iterations + 1):
            scores = pass_on(partitioned_arcs, scores).withColumn("score", damped_score)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    finally:
        partitioned_arcs.unpersist()
    scored_nodes = nodes.join(scores.selectExpr("node AS id", "score"), "id")
    return scored_nodes.select("node", "neighbours", "score")

"""Market basket analysis. Each order is treated as a set of products, regardless of its size."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.baskets import Baskets, find_frequent_itemsets
from starloom.operators.frames import union_by_name
from starloom.operators.graphs import page_rank
from starloom.operators.joins import skew_aware_join
from starloom.plans.dataset import Dataset
from starloom.plans.schemas import SALES

MIN_PAIR_ORDERS = 3
MIN_BUNDLE_ORDERS = 10


def _load_order_baskets(spark: SparkSession, source_dir: str) -> Baskets:
    sales = Dataset.open(spark, source_dir).cleansed(SALES)
    return Baskets(sales.selectExpr("sls_ord_num AS basket", "sls_prd_key AS item"))


def product_pair_affinity(
    spark: SparkSession, source_dir: str, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return co-purchased product pairs, with lift and confidence in both directions."""
    baskets = _load_order_baskets(spark, source_dir)
    pairs = next(find_frequent_itemsets(baskets, min_orders)).toDF(
        "product_a", "product_b", "pair_orders"
    )
    item_counts = baskets.item_counts()
    for side in ("a", "b"):
        product_col = f"product_{side}"
        pairs = skew_aware_join(
            pairs, item_counts.toDF(product_col, f"orders_{side}"), [product_col]
        )
    total_orders = baskets.count()
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return pairs.withColumns(
        {
            "confidence_ab": pair_orders / orders_a,
            "confidence_ba": pair_orders / orders_b,
            "lift": pair_orders.cast("double")
            * total_orders
            / (orders_a.cast("double") * orders_b),
        }
    )


def frequent_product_sets(
    spark: SparkSession, source_dir: str, min_orders: int = MIN_BUNDLE_ORDERS
) -> DataFrame:
    """Return frequent itemsets of three or four products as bundle candidates."""
    _, triples, quadruples = islice(
        find_frequent_itemsets(_load_order_baskets(spark, source_dir), min_orders), 3
    )
    product_exprs = [
        f"item_{position} AS product_{position}" for position in range(1, 5)
    ]
    return union_by_name([triples, quadruples]).selectExpr(
        *product_exprs, "baskets AS order_count"
    )


def product_copurchase_rank(
    spark: SparkSession,
    source_dir: str,
    min_orders: int = MIN_PAIR_ORDERS,
    iterations: int = 20,
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by order count."""
    pairs = next(
        find_frequent_itemsets(_load_order_baskets(spark, source_dir), min_orders)
    )
    ranks = page_rank(pairs, "item_1", "item_2", "baskets", iterations)
    return ranks.withColumnRenamed("node", "sls_prd_key")

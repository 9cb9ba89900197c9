"""Frequent itemset mining with exact support counts, robust to skewed basket sizes.

As in Apriori, itemsets grow one item at a time, and only from frequent itemsets. Each row of a
level records that a ``basket`` contains a frequent itemset, stored as a prefix (``item_1``,
``item_2``, ...) and a last ``item``. Two rows with the same basket and prefix form a candidate for
the next level.

Ordinary baskets are small enough to enumerate all item pairs. An oversized one, such as a catch-all
order number, is not: it is only checked against candidates generated from other baskets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import ceil_div, total
from starloom.operators.joins import skew_aware_join, semi_join_keys
from starloom.operators.ranks import top_n_per_key
from starloom.sources.scratch import materialize

# A basket with more rows than this is oversized, and is never collected into a single array.
ORDINARY_SIZE = 256
# Prune infrequent items before pairing if less than this fraction of the rows would remain.
PRUNING_THRESHOLD = 0.9


class Baskets:
    """Rows of ``basket`` and ``item``, stored as one array per basket unless it is oversized.

    Rows are deduplicated, and rows containing a null are dropped.
    """

    def __init__(
        self, rows: DataFrame, prefix: Sequence[str] = (), all_ordinary: bool = False
    ):
        self.prefix = list(prefix)
        keys = self._group = ["basket", *prefix]
        rows = rows.dropna()
        self._oversized: DataFrame | None = None
        if not all_ordinary:
            sizes = rows.groupBy(*keys).agg(F.count("*").alias("size"))
            sizes = materialize(sizes.filter(F.col("size") > ORDINARY_SIZE), "sizes")
            if not sizes.isEmpty():
                oversized = skew_aware_join(rows, sizes, keys).distinct()
                self._oversized = materialize(oversized, "oversized")
                rows = skew_aware_join(rows, sizes, keys, "left_anti")
        items = F.sort_array(F.collect_set("item")).alias("items")
        self._ordinary = materialize(rows.groupBy(*keys).agg(items), "baskets")

    @property
    def all_ordinary(self) -> bool:
        """Whether no basket is oversized."""
        return self._oversized is None

    def count(self) -> int:
        """Return the number of baskets."""
        oversized = (
            0
            if self.all_ordinary
            else self._oversized.select("basket").distinct().count()
        )
        return self._ordinary.count() + oversized

    def _rows(self) -> DataFrame:
        rows = self._ordinary.select(*self._group, F.explode("items").alias("item"))
        return (
            rows
            if self.all_ordinary
            else rows.union(self._oversized.select(rows.columns))
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self._rows().groupBy("item").agg(F.count("*").alias("baskets"))

    def without_rare_items(self, min_baskets: int) -> Baskets:
        """Prune items below the minimum support, leaving the frequent itemsets unchanged.

        Pruning requires a shuffle, so it is skipped if it would remove few rows.
        """
        counts = self.item_counts()
        is_frequent = F.col("baskets") >= min_baskets
        frequent_sum = total(F.when(is_frequent, F.col("baskets")))
        frequent_rows, total_rows = counts.agg(frequent_sum, total("baskets")).first()
        if frequent_rows >= PRUNING_THRESHOLD * total_rows:
            return self
        frequent = materialize(counts.filter(is_frequent).select("item"), "items")
        return Baskets(
            semi_join_keys(self._rows(), frequent), self.prefix, self.all_ordinary
        )

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return all occurrences of pairs ``item`` < ``partner`` that can reach ``min_baskets``."""
        exploded = self._ordinary.selectExpr("*", "posexplode(items) AS (place, item)")
        partners = "explode(slice(items, place + 2, size(items))) AS partner"
        pairs = exploded.selectExpr(*self._group, "item", partners)
        return pairs if self.all_ordinary else self._with_oversized(pairs, min_baskets)

    def _with_oversized(self, ordinary_pairs: DataFrame, min_baskets: int) -> DataFrame:
        """Add the pair occurrences from oversized baskets to ``ordinary_pairs``.

        For each item, the ``min_baskets - 1`` largest oversized baskets are deferred. A frequent
        pair occurs in more baskets than that, so its smallest basket is deferred for neither item
        and generates it as a candidate. Deferred baskets are then checked for candidate pairs only.
        """
        keys, oversized = self._group, self._oversized
        order = [F.desc("size"), "basket"]
        deferred = top_n_per_key(
            oversized, [*self.prefix, "item"], order, min_baskets - 1, "place"
        )
        deferred = materialize(deferred.select(*keys, "item"), "held")
        remaining = skew_aware_join(oversized, deferred, [*keys, "item"], "left_anti")
        generated = ordinary_pairs.unionByName(
            _generate_tiled_pairs(remaining.drop("size"), keys)
        )
        # Below this count, a pair cannot reach minimum support even with all deferred baskets.
        min_count = min_baskets - deferred.select("basket").distinct().count()
        candidates = generated.groupBy(*self.prefix, "item", "partner").count()
        candidates = materialize(
            candidates.filter(F.col("count") >= min_count).drop("count"), "pairs"
        )

        def match_deferred(item_col: str, other_col: str) -> DataFrame:
            deferred_items = deferred.withColumnRenamed("item", item_col)
            partial_matches = skew_aware_join(
                candidates, deferred_items, [*self.prefix, item_col]
            )
            basket_items = oversized.withColumnRenamed("item", other_col)
            return skew_aware_join(
                partial_matches, basket_items, [*keys, other_col], "left_semi"
            )

        matched = match_deferred("item", "partner").unionByName(
            match_deferred("partner", "item")
        )
        return generated.unionByName(matched.distinct())


def _generate_tiled_pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pair items in groups of any size by hash-bucketing them and self-joining per bucket pair."""
    n_buckets = ceil_div(F.count("*"), ORDINARY_SIZE).alias("ranges")
    rows = skew_aware_join(rows, rows.groupBy(*keys).agg(n_buckets), keys)
    n = F.col("ranges")
    bucket = F.pmod(F.xxhash64("item"), n)
    salt = F.explode(F.sequence(F.lit(0), n - 1))
    left = rows.select(*keys, "item", bucket.alias("row"), salt.alias("column"))
    right = rows.select(
        *keys, F.expr("item AS partner"), salt.alias("row"), bucket.alias("column")
    )
    tiles = left.join(right.hint("merge"), [*keys, "row", "column"])
    return tiles.filter("item < partner").drop("row", "column")


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least ``min_baskets`` baskets: pairs, then triples, and so on.

    Each DataFrame has the items in ascending order as ``item_1``, ``item_2``, ... and the support
    count as ``baskets``, and is computed on demand.
    """
    baskets = baskets.without_rare_items(min_baskets)
    while True:
        prefix = [*baskets.prefix, f"item_{len(baskets.prefix) + 1}"]
        item_cols = [*prefix, "item"]
        candidates = baskets.pairs(min_baskets).toDF("basket", *item_cols)
        counts = candidates.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
        frequent = materialize(counts.filter(F.col("baskets") >= min_baskets), "sets")
        yield frequent.withColumnRenamed("item", f"item_{len(item_cols)}")
        occurrences = semi_join_keys(candidates, frequent.select(*item_cols))
        baskets = Baskets(occurrences, prefix, baskets.all_ordinary)

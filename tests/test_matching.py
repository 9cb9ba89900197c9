"""Tests for frequent itemsets, fuzzy matching and graph algorithms against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from starloom.operators import baskets, graphs, similarity
from tests.compare import assert_rows, get_physical_plan


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("oversized", [0, 1, 5])
def test_frequent_itemsets_are_exact_with_oversized_baskets(
    spark, monkeypatch, oversized
):
    monkeypatch.setattr(baskets, "ORDINARY_SIZE", 6)
    rng, min_support = Random(oversized), 3
    sizes = rng.choices(range(1, 6), k=50) + rng.choices(range(8, 15), k=oversized)
    basket_items = [
        sorted(rng.sample(range(14 if size > 5 else 9), size)) for size in sizes
    ]
    lines = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    df = spark.createDataFrame(
        [*lines, lines[-1], (None, 1), (99, None)], "basket INT, item INT"
    )

    transactions = baskets.Baskets(df)
    assert transactions.count() == len(basket_items)
    assert_rows(
        transactions.item_counts(), list(Counter(item for _, item in lines).items())
    )
    for size, itemsets_df in zip(
        (2, 3), baskets.find_frequent_itemsets(transactions, min_support)
    ):
        counts = Counter(
            itemset for items in basket_items for itemset in combinations(items, size)
        )
        assert_rows(
            itemsets_df,
            [(*itemset, n) for itemset, n in counts.items() if n >= min_support],
        )


def test_oversized_basket_is_not_exploded_into_all_pairs(spark):
    oversized_df = spark.range(20_000).selectExpr("-1L AS basket", "id AS item")
    normal_df = spark.range(4).selectExpr("id div 2 AS basket", "id % 2 AS item")
    pairs_df = baskets.Baskets(oversized_df.union(normal_df)).pairs(min_baskets=3)
    assert_rows(pairs_df, [(basket, 0, 1) for basket in (-1, 0, 1)])


@pytest.mark.parametrize("intact", sorted(similarity.INTACT_SEGMENTS.values()))
def test_finds_all_similar_pairs_at_every_signature_length(spark, monkeypatch, intact):
    monkeypatch.setattr(similarity, "INTACT_SEGMENTS", {2: intact})
    rng = Random(intact)
    alphabet = "ab é梅\U0001f332"

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 5, 8, 9, 13, 40)
    ]
    texts = [
        (rng.randrange(2), add_typos(base_text))
        for base_text in base_texts
        for _ in range(30)
    ]
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(
            sorted(set(texts)), 2
        )
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    ]
    df = spark.createDataFrame([*texts, (0, None), (None, "a")], "day INT, name STRING")
    assert_rows(similarity.find_similar_texts(df, "day", "name", 2), expected)


def test_signatures_are_shuffled_only_for_large_blocks(cluster_like, monkeypatch):
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", 50)
    find_local_candidates = similarity._meetings_in_place
    plans = []

    def local_candidates_spy(texts_df, max_edits):
        assert_rows(texts_df.select("block").distinct(), [(5,), (40,)])
        plans.append(
            get_physical_plan(
                candidates_df := find_local_candidates(texts_df, max_edits)
            )
        )
        return candidates_df

    monkeypatch.setattr(similarity, "_meetings_in_place", local_candidates_spy)
    texts = [(size, f"name {n**3}") for size in (5, 40, 60) for n in range(size)]
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(sorted(texts), 2)
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    ]
    df = cluster_like.createDataFrame(texts, "day INT, name STRING")
    assert_rows(similarity.find_similar_texts(df, "day", "name", 2), expected)
    (shuffle,) = [
        line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "signature" not in shuffle


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = Random(2).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    edges = [*pairwise(chain_nodes), *star_edges, (1, 2), (2, 1), (3, 3), (4, None)]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
    )
    components = {100: range(101, 400), 500: [*range(501, 700), 999], 1: [2]}
    assert_rows(
        result_df,
        [(node, min_id) for min_id, nodes in components.items() for node in nodes],
    )


def test_page_rank_respects_edge_weights(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("x", "y", 5)]
    directed_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    out_weights = {
        node: sum(w for src, _, w in directed_edges if src == node) for node in "abcxy"
    }
    scores = dict.fromkeys(out_weights, 1 / 5)
    for _ in range(7):
        contribs = Counter()
        for src, dst, weight in directed_edges:
            contribs[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.15 / 5 + 0.85 * contrib for node, contrib in contribs.items()}
    df = spark.createDataFrame(edges, "a STRING, b STRING, weight INT")
    ranks_df = graphs.page_rank(df, "a", "b", "weight", iterations=7)
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(scores)


def test_page_rank_does_not_broadcast_scores(spark, monkeypatch):
    propagate_scores, plans = graphs.pass_on, []

    def propagate_spy(*args):
        plans.append(
            get_physical_plan(contribs_df := propagate_scores(*args)).partition(
                "InMemoryTableScan"
            )[0]
        )
        return contribs_df

    monkeypatch.setattr(graphs, "pass_on", propagate_spy)
    cycle_df = spark.range(4).selectExpr("id AS a", "(id + 1) % 4 AS b", "1 AS weight")
    ranks_df = graphs.page_rank(cycle_df, "a", "b", "weight", iterations=2)
    assert [row.score for row in ranks_df.collect()] == pytest.approx([0.25] * 4)
    assert len(plans) == 2 and all("SortMergeJoin" in plan for plan in plans)

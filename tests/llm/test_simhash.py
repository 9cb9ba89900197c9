"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from starloom.llm.bit_slices import find_pairs_within_radius
from starloom.llm.queries import near_duplicates
from starloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows, get_physical_plan
from tests.llm.samples import documents, make_edge_case_documents, prose, read_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(fingerprints, radius):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def brute_force_near_duplicates(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    clusters = brute_force_clusters(set(fingerprints), 4)
    for row, fp in zip(rows, fingerprints):
        doc_ids = [
            r[0]
            for r, other_fp in zip(rows, fingerprints)
            if other_fp in clusters[fp] and r[0] is not None
        ]
        yield row[0], fp, min(doc_ids, default=None)


def make_fingerprint_chains(rng, count):
    fingerprints = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([6, count])]) ^ flip_mask
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = Random(radius)
    fingerprints = make_fingerprint_chains(rng, 300)
    bounds = [
        sorted(rng.choices(range(len(fingerprints) + 1), k=2)) for _ in fingerprints
    ]
    pair_batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), *np.array(bounds).T, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i, fp in enumerate(fingerprints)
        for j in range(*bounds[i])
        if (fp ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "tile_rows"), [(4, 1024), (4, 8), (12, 16)])
def test_tiling_skewed_buckets_preserves_connected_components(
    cluster_like, radius, tile_rows
):
    fingerprints = make_fingerprint_chains(Random(5), 400)
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges = link_fingerprints(
        cluster_like.createDataFrame(table), radius, tile_rows
    ).collect()
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert find_connected_components(
        fingerprints, unsigned_edges
    ) == brute_force_clusters(fingerprints, radius)


def test_groups_near_duplicates_and_edge_case_documents(spark):
    rng = Random(6)
    words = prose(rng, 600).split()
    rows = make_edge_case_documents()
    for doc_id in range(40, 0, -1):
        words[rng.randrange(600)] = "changed"
        rows.append((doc_id, " ".join(words)))
    expected = [
        (doc_id, fp - (fp >> 63 << 64), group_id)
        for doc_id, fp, group_id in brute_force_near_duplicates(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(cluster_like):
    a, b, c = (prose(Random(seed), 60) for seed in range(3))
    rows = [
        (None, a),
        (7, a + "\n"),
        (3, a),
        (3, a),
        (3, b),
        (None, c),
        (9, None),
        (8, " "),
    ]
    docs_df = documents(cluster_like, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # One exchange shuffles the documents, and the other shuffles the keys of the retained rows.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\S*row_key_#",
                get_physical_plan(deduplicated_df),
            )
        )
        == 2
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(3, a), (3, b), (None, c), (8, " ")]
    )


def test_near_duplicates_formats_fingerprints_as_hex(spark, corpus_dir):
    expected = brute_force_near_duplicates(read_rows(corpus_dir, "documents"))
    assert_rows(
        near_duplicates(spark, corpus_dir),
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )

"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated before comparison. Two fingerprints within the Hamming radius differ
in at most that many bit segments, so they share a bucket in at least one of a few hash tables
(Manku et al., WWW 2007). Comparisons within a bucket are bit-sliced, and oversized buckets are
split into bounded-size tiles that are spread across tasks. Each task emits a spanning forest
instead of all matching pairs, which preserves connectivity exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.arrays import Batches, offsets_to_segment_ids, run_offsets, rebatch
from starloom.llm.bit_slices import unpack_bits, find_pairs_within_radius, pack_bits
from starloom.llm.corpus import (
    ROW_KEY_TYPE,
    unique_column_name,
    row_key,
    stored,
    text_bytes,
)
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup_join, skew_aware_join

SEED = 42

_MAX_BATCH_BYTES = 2**20
_MAX_SEGMENTS_PER_KEY = 3
_SPACE = re.compile(rb"\s|\Z")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``row_key`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is 1 if it is
    set in more than half of the shingles' XXH64 hashes. Text with fewer than ``shingle_words``
    words forms a single shingle. Text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, _MAX_BATCH_BYTES):
            bits = [
                _majority_bits(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            simhashes = pack_bits(np.array(bits)).view(np.int64)
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": simhashes}
            )

    texts = docs.select(row_key(), text_bytes())
    return texts.mapInArrow(
        fingerprint_batches, f"row_key {ROW_KEY_TYPE}, fingerprint BIGINT"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest ``doc_id``. Rows with a null ID are linked like any other row; a
    component containing only such rows has a null ``component_id``.
    """
    fingerprints_df = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = _classes(fingerprints_df, max_distance)
    component_ids = classes.groupBy("component").agg(
        F.min("first.row_key.doc_id").alias("component_id")
    )
    labeled_classes = skew_aware_join(
        classes.drop("first"), component_ids, ["component"]
    )
    members = skew_aware_join(fingerprints_df, labeled_classes, ["fingerprint"])
    return members.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Null IDs sort last, and ties are broken by text hash. Exact duplicate rows are kept only once.
    """
    classes = _classes(
        stored(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )
    join_key = unique_column_name(docs, "row_key")
    canonical_keys = classes.groupBy("component").agg(
        F.min("first")["row_key"].alias(join_key)
    )
    distinct_docs = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return distinct_docs.join(
        canonical_keys.select(join_key), join_key, "left_semi"
    ).drop(join_key)


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints within ``max_distance``.

    Matching fingerprints are connected directly or transitively. A task holds at most about two
    slices of ``tile_rows`` fingerprints from one bucket at a time.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    masks = _table_masks(distinct_df.count(), max_distance, tile_rows)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    slice_counts = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    tiled_df = (
        lookup_join(
            bucketed_df,
            stored(slice_counts.filter("slices > 1"), "crowded"),
            ["bucket"],
        )
        .fillna({"slices": 1})
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), slices)"))
        .withColumn("other", F.expr("explode(sequence(0, slices - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "tinyint(sign(own - other)) AS side",
            "fingerprint",
        )
    )
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, radius=max_distance), "a BIGINT, b BIGINT"
    )


def _classes(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and ``component`` label."""
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_df = stored(distinct_df, "classes")
    edges = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    roots = connected_components(edges, "a", "b").toDF("fingerprint", "root")
    return skew_aware_join(distinct_df, roots, ["fingerprint"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("component")
    )


def _table_masks(num_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return each hash table's key bitmask as a signed integer. Larger inputs get longer keys."""
    for segments_per_key in range(1, _MAX_SEGMENTS_PER_KEY + 1):
        num_segments = radius + segments_per_key
        if num_fingerprints <= bucket_rows * 2 ** (
            64 // num_segments * segments_per_key - 1
        ):
            break
    segments = [
        sum(1 << bit for bit in range(i, 64, num_segments)) for i in range(num_segments)
    ]
    masks = [
        sum(key_segments) for key_segments in combinations(segments, segments_per_key)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shingle_hashes(text: bytes, size: int) -> Iterator[list[int]]:
    """Yield the hashes of all shingles, processing the text in chunks to limit memory use."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        stop = _SPACE.search(text, start + _MAX_BATCH_BYTES).end()
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= size:
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            yield [xxh64_intdigest(shingle, SEED) for shingle in shingles]
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield [xxh64_intdigest(b" ".join(words), SEED)]


def _majority_bits(text: bytes, size: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, size):
        bit_counts += unpack_bits(np.array(hashes, np.uint64)).sum(
            axis=0, dtype=np.int32
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _rebatch_by_tile(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
        pending = [rows.slice(last_tile_start)]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
    yield from pending


def _link_tiles(batches: Batches, radius: int) -> Batches:
    """Yield each tile's spanning forest, comparing side -1 with side 1 and side 0 with itself."""
    for batch in _rebatch_by_tile(batches):
        simhashes = batch["fingerprint"].to_numpy()
        side = batch["side"].to_numpy()
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        tile_ids = offsets_to_segment_ids(tile_offsets)
        row_ids = np.arange(len(batch))
        stops = tile_offsets[tile_ids + 1]
        right_starts = np.searchsorted(3 * tile_ids + side, 3 * tile_ids + 1)
        starts = np.choose(side + 1, [right_starts, row_ids + 1, stops])
        roots = row_ids.copy()
        for left, right in find_pairs_within_radius(
            simhashes.view(np.uint64), starts, stops, radius
        ):
            roots = _union_components(roots, left, right)
        yield pa.record_batch(
            {"a": simhashes[roots != row_ids], "b": simhashes[roots[roots != row_ids]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees of each (``left``, ``right``) pair and return each row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

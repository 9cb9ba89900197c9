"""Detect benchmark items in training documents, even when their passages have been reordered.

A *seed* is a word n-gram of the minimum match length. A single scan reduces each document to an
excerpt: the words covered by seeds that pass a Bloom filter built from the items. Excerpts are
joined to items on seed, and each candidate pair is scored with greedy string tiling. The filter is
size-capped and only an optimization, so the benchmark can be arbitrarily large.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Batches,
    KarpRabin,
    to_list_array,
    sizes_to_offsets,
    ranges,
    rebatch,
)
from starloom.llm.corpus import (
    ROW_KEY_TYPE,
    SPANS_TYPE,
    unique_column_name,
    row_key,
    stored,
    sanitize_text,
)
from starloom.llm.expressions import let
from starloom.llm.tiling import greedy_tiles
from starloom.llm.words import Words, WordSplitter
from starloom.operators.joins import skew_aware_join, without_keys

_MAX_BATCH_BYTES = 2**19
_BLOOM_WORDS_PER_SEED = 4
# Caps the Bloom filter at 32 MiB.
_MOST_FILTER_WORDS = 2**22
# Offsets of the four 6-bit fields in a seed hash that select the bits to set in its filter word.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)

_HASHES_SCHEMA = "words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
_EXCERPTS_SCHEMA = f"row_key {ROW_KEY_TYPE}, {_HASHES_SCHEMA}, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
_OVERLAPS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, item_id BIGINT, coverage DOUBLE, tiles {SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matching item count (``n_items``).

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item contaminates a document if
    tiles of at least ``min_match`` words, in any order, cover ``min_coverage`` of the item's words.
    Words come from ``WordSplitter`` and are compared in lowercase by 64-bit hash. ``item_id``,
    ``coverage`` and ``tiles`` (code point spans in the document) describe the item with the highest
    coverage, with ties broken by smallest id. Clean documents get null, 0 and an empty array.

    Null texts and texts under ``min_match`` words never match. Duplicate items are counted once.
    """
    excerpts, overlaps = _find_overlaps(docs, benchmark, min_match, min_coverage)
    sort_key = F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    top_matches = overlaps.groupBy("row_key").agg(
        F.count("*").alias("n"), F.min(sort_key).alias("worst")
    )
    return skew_aware_join(
        excerpts.select("row_key"), top_matches, ["row_key"], "left"
    ).selectExpr(
        "row_key.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "worst.item_id",
        "coalesce(worst.coverage, 0) AS coverage",
        "coalesce(worst.tiles, array()) AS tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns and duplicates."""
    _, overlaps = _find_overlaps(docs, benchmark, min_match, min_coverage)
    key_col = unique_column_name(docs, "row_key")
    contaminated_keys = stored(
        overlaps.select(F.col("row_key").alias(key_col)).distinct(), "leaks"
    )
    return without_keys(docs.withColumn(key_col, row_key()), contaminated_keys).drop(
        key_col
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return every row's excerpt and the (document, item) pairs that reach ``min_coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_key = F.struct(
        F.col("item_id").cast("long").alias("doc_id"), F.xxhash64("text")
    )
    item_texts = benchmark.select(
        item_key.cast(ROW_KEY_TYPE).alias("item"), sanitize_text()
    ).distinct()
    items = item_texts.mapInArrow(
        partial(_hash_items, size=min_match), f"item {ROW_KEY_TYPE}, {_HASHES_SCHEMA}"
    )
    items = stored(items.filter("size(seeds) > 0"), "items")

    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpts = docs.select(row_key(), sanitize_text()).mapInArrow(
        lambda batches: _extract_excerpts(batches, min_match, bloom.value),
        _EXCERPTS_SCHEMA,
    )
    excerpts = stored(excerpts, "excerpts")
    candidates = excerpts.filter("size(seeds) > 0")

    doc_seeds = candidates.select(
        "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_matches = skew_aware_join(
        doc_seeds, _prefix_filter_seeds(items, min_match, min_coverage), ["seed"]
    )
    patterns = items.selectExpr("item", "words AS pattern")
    pairs = skew_aware_join(
        seed_matches.select("row_key", "item").distinct(), patterns, ["item"]
    )
    # Union and sort so that each excerpt is shuffled once and precedes its items. A join would
    # duplicate it per item, and a single document may contain an entire benchmark.
    pairs = pairs.select("row_key", F.col("item.doc_id").alias("item_id"), "pattern")
    combined = candidates.drop("seeds").unionByName(pairs, allowMissingColumns=True)
    sorted_rows = combined.repartition("row_key").sortWithinPartitions(
        "row_key", F.isnotnull("pattern")
    )
    tiled = sorted_rows.mapInArrow(
        partial(_tile_pairs, min_match=min_match), _OVERLAPS_SCHEMA
    )
    return excerpts, tiled.filter(F.col("coverage") >= min_coverage)


def _prefix_filter_seeds(items: DataFrame, size: int, min_coverage: float) -> DataFrame:
    """Select seeds per ``item`` such that any document it contaminates contains at least one.

    The most frequent seeds, such as question boilerplate, are dropped as long as they cover too
    few words to reach the threshold on their own. Joining on them would approach a cross join.
    They still count toward coverage during tiling.
    """
    item_seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    with_counts = skew_aware_join(
        item_seeds, item_seeds.groupBy("seed").count(), ["seed"]
    )
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("place", "seed", "count"))
    ).alias("seeds")
    prefix_expr = let(
        "array_distinct(filter(seeds, s -> s.count <= bound).seed)",
        counts="seeds.count",
        commonest=f"""transform(
            sequence(1, size(seeds) + {size - 1}),
            word -> array_max(slice(counts, greatest(word - {size - 1}, 1), least(word, {size})))
        )""",
        needed=f"greatest(int(size(commonest) * {min_coverage}), 1)",
        bound="element_at(sort_array(commonest, false), needed)",
    )
    return (
        with_counts.groupBy("item")
        .agg(sorted_seeds)
        .selectExpr("item", f"explode({prefix_expr}) AS seed")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    size = min(
        2 ** (seeds.count() * _BLOOM_WORDS_PER_SEED).bit_length(), _MOST_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    words = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    words = bloom[seeds & (len(bloom) - 1)]
    indices = np.flatnonzero(words)
    for shift in _BLOOM_BIT_SHIFTS:
        indices = indices[(words[indices] >> (seeds[indices] >> shift & 63) & 1) == 1]
    return indices


def _hash_items(batches: Batches, size: int) -> Batches:
    splitter, hasher = WordSplitter(), KarpRabin()
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        words = splitter.split(batch["text"])
        seed_counts = np.maximum(np.diff(words.word_offsets) - size + 1, 0)
        seeds = hasher.sliding(words.hashes, size)[
            ranges(words.word_offsets[:-1], seed_counts)
        ]
        columns = {
            "item": batch["item"],
            "words": to_list_array(words.hashes.view(np.int64), words.word_offsets),
            "seeds": to_list_array(seeds.view(np.int64), sizes_to_offsets(seed_counts)),
        }
        yield pa.record_batch(columns)


def _extract_excerpts(batches: Batches, size: int, bloom: np.ndarray) -> Batches:
    splitter, hasher = WordSplitter(), KarpRabin()
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        words = splitter.split(batch["text"])
        seeds = hasher.sliding(words.hashes, size).view(np.int64)
        hits = _probe_bloom_filter(seeds, bloom)
        words_left = words.word_offsets[_get_text_indices(words, hits) + 1] - hits
        hits = hits[words_left >= size]
        words_left = words_left[words_left >= size]
        positions, is_gap = _get_covered_positions(hits, words_left, size)
        offsets = np.searchsorted(positions, words.word_offsets)
        text_starts = words.char_offsets[_get_text_indices(words, positions)]
        columns = {
            "row_key": batch["row_key"],
            "words": to_list_array(
                np.where(is_gap, 0, words.hashes[positions].view(np.int64)), offsets
            ),
            "seeds": to_list_array(
                seeds[hits], np.searchsorted(hits, words.word_offsets)
            ),
            "starts": to_list_array(words.starts[positions] - text_starts, offsets),
            "ends": to_list_array(words.ends[positions] - text_starts, offsets),
        }
        yield pa.record_batch(columns)


def _get_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.word_offsets, positions, "right") - 1


def _get_covered_positions(
    hits: np.ndarray, words_left: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions covered by the seeds at ``hits``, and a mask of the gaps.

    The word after each run of seeds is included as a gap marker, so no match can span two runs.
    """
    positions = np.unique(ranges(hits, np.minimum(size + 1, words_left)))
    return (
        positions,
        positions - hits[np.searchsorted(hits, positions, "right") - 1] == size,
    )


class _ExcerptIndex:
    """A seed index over a document's excerpt, so tiling reads only words shared with the item."""

    def __init__(self, columns: list[np.ndarray], min_match: int, hasher: KarpRabin):
        words, self._starts, self._ends = columns
        self._words = words.view(np.uint64)
        self._size = min_match
        self._hasher = hasher
        seeds = hasher.sliding(self._words, min_match)
        self._places = np.argsort(seeds, kind="stable")
        self._seeds = seeds[self._places]

    def tile(self, pattern: np.ndarray) -> tuple[float, list[tuple[int, int]]]:
        """Return the fraction of an item's words covered by tiles, and their document spans."""
        hits = self._hits(pattern)
        positions, is_gap = _get_covered_positions(
            hits, len(self._words) - hits, self._size
        )
        shared_words = np.where(is_gap, 0, self._words[positions])
        tiles = greedy_tiles(pattern, shared_words, self._size, self._hasher)
        starts = self._starts[positions]
        ends = self._ends[positions]
        spans = sorted(
            (starts[offset], ends[offset + length - 1]) for _, offset, length in tiles
        )
        return sum(length for *_, length in tiles) / len(pattern), spans

    def _hits(self, pattern: np.ndarray) -> np.ndarray:
        """Return the sorted excerpt positions of the item's seeds that are tile candidates."""
        seeds = self._hasher.sliding(pattern, self._size)
        left, right = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        rarest = np.argmin(right - left)
        for start in self._places[left[rarest] : right[rarest]] - rarest:
            if start >= 0 and np.array_equal(
                self._words[start : start + len(pattern)], pattern
            ):
                # An exact match is the longest possible, so skip other occurrences of its seeds.
                return start + np.arange(len(seeds))
        _, unique_indices = np.unique(seeds, return_index=True)
        return np.sort(
            self._places[ranges(left[unique_indices], (right - left)[unique_indices])]
        )


def _tile_pairs(batches: Batches, min_match: int) -> Batches:
    """Tile each ``pattern`` against the most recent excerpt row (where ``pattern`` is null)."""
    hasher, excerpt = KarpRabin(), None
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        results = []
        for pattern, *fields in zip(
            *batch.select(["pattern", "words", "starts", "ends"]).columns
        ):
            if pattern.is_valid:
                results.append(excerpt.tile(pattern.values.to_numpy().view(np.uint64)))
            else:
                excerpt = _ExcerptIndex(
                    [field.values.to_numpy() for field in fields], min_match, hasher
                )
        pairs = batch.select(["row_key", "item_id"]).filter(batch["pattern"].is_valid())
        columns = {
            "row_key": pairs["row_key"],
            "item_id": pairs["item_id"],
            "coverage": pa.array([coverage for coverage, _ in results], pa.float64()),
            "tiles": pa.array([spans for _, spans in results], spans_type),
        }
        yield pa.record_batch(columns)

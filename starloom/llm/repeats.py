"""Exact substring deduplication using a distributed suffix array.

1. A single scan assigns an anchor to every window (see ``suffixes``). An anchor with a unique
   prefix (``lead``) cannot be part of a repeat, so only the remaining suffixes are extracted.
2. Those suffixes are range-partitioned by their leading bytes, using sampled boundaries. Ties are
   broken by row key and position, so heavily duplicated suffixes spread over many buckets.
3. Each bucket sorts its suffixes by multikey quicksort and compares adjacent ones byte by byte.
4. A suffix's longest common prefix (LCP) with any suffix in another bucket is bounded by its LCP
   with the first or last suffix of its own. Unresolved windows are re-anchored with a smaller
   stride, which lengthens their prefixes, then deduplicated and sorted again, until the prefix is
   a whole window. At that point only one suffix on each side of a boundary remains to compare.

Hashes are only used to prune candidates. Every removed span is verified by a full comparison.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Batches,
    KarpRabin,
    get_string_buffers,
    list_offsets,
    offsets_to_segment_ids,
    rebatch,
)
from starloom.llm.corpus import ROW_KEY_TYPE, SPANS_TYPE, row_key, stored, text_bytes
from starloom.llm.suffixes import (
    PaddedStrings,
    choose_anchors,
    subdivide_anchor,
    merge_periodic_anchors,
    repeat_extents,
    lcp_with_endpoints,
)
from starloom.operators.joins import skew_aware_join

_MAX_ANCHOR_BATCH_BYTES = 2**16
_MAX_BATCH_BYTES = 2**21
_SUFFIXES_PER_BATCH = 16_384
_STRIDE_DIVISOR = 16
_MIN_SUFFIXES_PER_TASK = 2000

_ANCHORS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, lead BIGINT, position BIGINT, first BIGINT, last BIGINT"
)
# ``context`` starts at offset ``first`` and covers all windows of the anchor at ``position``.
_SUFFIXES_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, position BIGINT, first BIGINT, context BINARY"
)
_RESULTS_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, removed {SPANS_TYPE}, kept BINARY"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (zero-based, end
    exclusive) and the ``kept`` bytes, which may be split mid-character. All occurrences are
    removed, including overlapping ones within a text and those in duplicate rows. Matches do not
    cross document boundaries, so null, empty and short texts are unchanged.

    Each task sorts about ``bucket_suffixes`` suffixes at once, using roughly ``10 * min_bytes``
    bytes of memory per suffix.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.select(row_key(), text_bytes())
    spans = _find_repeated_spans(texts, min_bytes, bucket_suffixes)
    spans_by_row = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_row, "row_key", "left").select(
        "row_key.doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, _RESULTS_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping byte spans whose union covers exactly the repeated windows."""
    stride = 2 ** ((2 * length // 3).bit_length() - 1)
    anchor_fn = partial(_anchor_texts, length=length, stride=stride)
    anchors = stored(texts.mapInArrow(anchor_fn, _ANCHORS_SCHEMA), "anchors")
    periodic_anchors = anchors.filter("lead IS NULL")
    spans = [
        periodic_anchors.selectExpr(
            "row_key", "first AS start", f"last + {length} AS end"
        )
    ]

    suffixes, n_suffixes = _suffixes_with_shared_prefix(
        texts, anchors.filter("lead IS NOT NULL"), length
    )
    while True:
        compare_fn = partial(_compare_in_bucket, length=length, stride=stride)
        buckets = _range_partition(suffixes, n_suffixes, bucket_suffixes)
        compared = buckets.mapInArrow(compare_fn, f"{_SUFFIXES_SCHEMA}, end BIGINT")
        compared = stored(compared, "compared")
        spans.append(
            compared.filter("end IS NOT NULL").select("row_key", "first", "end")
        )
        suffixes = compared.filter("end IS NULL").drop("end")
        if stride == 1:
            return reduce(
                DataFrame.union,
                [*spans, _find_cross_bucket_duplicates(suffixes, length)],
            )
        stride = _reduce_stride(stride)
        n_suffixes = suffixes.count()


def _reduce_stride(stride: int) -> int:
    return max(stride // _STRIDE_DIVISOR, 1)


def _suffixes_with_shared_prefix(
    texts: DataFrame, anchors: DataFrame, length: int
) -> tuple[DataFrame, int]:
    shared_prefixes = anchors.groupBy("lead").count().filter("count > 1").select("lead")
    candidates = skew_aware_join(
        anchors, shared_prefixes, ["lead"], "left_semi"
    ).groupBy("row_key")
    anchor_positions = F.collect_set(F.struct("position", "first", "last")).alias(
        "anchors"
    )
    candidates = stored(
        candidates.agg(anchor_positions, F.count("*").alias("count")), "candidates"
    )
    texts_with_anchors = texts.join(candidates.drop("count"), "row_key")
    n_suffixes = candidates.agg(F.sum("count")).first()[0] or 0
    return (
        texts_with_anchors.mapInArrow(
            partial(_extract_suffixes, length=length), _SUFFIXES_SCHEMA
        ),
        n_suffixes,
    )


def _range_partition(
    suffixes: DataFrame, n_suffixes: int, bucket_suffixes: int
) -> DataFrame:
    parallelism = suffixes.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_suffixes // bucket_suffixes + 1,
        min(parallelism, n_suffixes // _MIN_SUFFIXES_PER_TASK),
    )
    leading_bytes = F.expr("substring(context, int(position - first) + 1)")
    return suffixes.repartitionByRange(
        n_partitions, leading_bytes, "row_key", "position"
    )


def _find_cross_bucket_duplicates(
    boundary_windows: DataFrame, length: int
) -> DataFrame:
    """Return spans for the boundary windows (first and last per bucket) shared between buckets."""
    with_counts = boundary_windows.withColumn(
        "buckets", F.count("*").over(Window.partitionBy("context"))
    )
    return with_counts.filter("buckets > 1").selectExpr(
        "row_key", "first", f"first + {length}"
    )


def _anchor_texts(batches: Batches, length: int, stride: int) -> Batches:
    """Yield the anchors of all windows. Known repeats have a null ``lead``."""
    hasher = KarpRabin()
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        data, offsets = get_string_buffers(batch["text"])
        anchor_batches = []
        for start in range(0, len(data) - length + 1, _MAX_ANCHOR_BATCH_BYTES):
            chunk = data[start : start + _MAX_ANCHOR_BATCH_BYTES + length - 1]
            anchors = choose_anchors(chunk, offsets - start, length, stride, hasher)
            anchors, is_periodic = merge_periodic_anchors(chunk, anchors, length)
            row_indices = np.searchsorted(offsets, start + anchors.first, "right") - 1
            shift = start - offsets[row_indices]
            columns = {
                "row_key": batch["row_key"].take(row_indices),
                "lead": pa.array(anchors.lead, mask=is_periodic),
                "position": anchors.position + shift,
                "first": anchors.first + shift,
                "last": anchors.last + shift,
            }
            anchor_batches.append(pa.record_batch(columns))
        if anchor_batches:
            yield pa.concat_batches(anchor_batches)


def _extract_suffixes(batches: Batches, length: int) -> Batches:
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        data, offsets = get_string_buffers(batch["text"])
        buffer, anchors = data.tobytes(), batch["anchors"].flatten()
        anchor_rows = offsets_to_segment_ids(list_offsets(batch["anchors"]))
        for chunk_start in range(0, len(anchors), _SUFFIXES_PER_BATCH):
            row_indices = anchor_rows[chunk_start : chunk_start + _SUFFIXES_PER_BATCH]
            position, first, last = anchors.slice(
                chunk_start, _SUFFIXES_PER_BATCH
            ).flatten()
            starts = offsets[row_indices] + first.to_numpy()
            ends = offsets[row_indices] + last.to_numpy() + length
            contexts = [
                buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            columns = [
                batch["row_key"].take(row_indices),
                position,
                first,
                pa.array(contexts),
            ]
            yield pa.record_batch(columns, ["row_key", "position", "first", "context"])


def _compare_in_bucket(batches: Batches, length: int, stride: int) -> Batches:
    """Yield repeated spans ``[first, end)``, then the next round's suffixes with a null ``end``."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    batches.clear()
    data, offsets = get_string_buffers(bucket["context"])
    position = bucket["position"].to_numpy()
    first = bucket["first"].to_numpy()
    anchor_offsets = offsets[:-1] + position - first
    suffixes = PaddedStrings(data, anchor_offsets, offsets[1:] - anchor_offsets)
    left_contexts = PaddedStrings(
        data[::-1], len(data) - anchor_offsets, position - first
    )
    order = suffixes.order()
    prefix_length = length - stride + 1
    lcp = suffixes.shared(order[:-1], order[1:])
    left, right = repeat_extents(order, lcp, left_contexts, length, prefix_length)
    matches = np.flatnonzero(right)
    yield _build_result_batch(
        bucket,
        matches,
        first=(position - left)[matches],
        end=(position + right)[matches],
    )

    # Duplicate windows within a bucket were handled above, so one representative is enough.
    endpoint_lcp = lcp_with_endpoints(order, lcp, suffixes.lengths)
    unique_suffixes = {}
    for row in np.flatnonzero(endpoint_lcp >= prefix_length):
        context = data[offsets[row] : anchor_offsets[row] + endpoint_lcp[row]].tobytes()
        anchor_pos = int(position[row] - first[row])
        for new_pos, low, high in subdivide_anchor(
            anchor_pos, len(context) - length, _reduce_stride(stride)
        ):
            location = row, first[row] + new_pos, first[row] + low
            unique_suffixes[new_pos - low, context[low : high + length]] = location
    row_indices, positions, starts = np.array(
        list(unique_suffixes.values()), np.int64
    ).T
    yield _build_result_batch(
        bucket,
        row_indices,
        position=positions,
        first=starts,
        context=[c for _, c in unique_suffixes],
    )


def _build_result_batch(
    bucket: pa.RecordBatch, row_indices: np.ndarray, **values: object
) -> pa.RecordBatch:
    column_types = {
        "position": pa.int64(),
        "first": pa.int64(),
        "context": pa.binary(),
        "end": pa.int64(),
    }
    columns = {
        name: (
            pa.array(values[name], dtype)
            if name in values
            else pa.nulls(len(row_indices), dtype)
        )
        for name, dtype in column_types.items()
    }
    return pa.record_batch({"row_key": bucket["row_key"].take(row_indices), **columns})


def _remove_spans_from_batches(batches: Batches) -> Batches:
    span_list_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        offsets = list_offsets(batch["spans"]).tolist()
        starts, ends = batch["spans"].flatten().flatten()
        spans = list(zip(starts.to_numpy().tolist(), ends.to_numpy().tolist()))
        removed_spans = [
            _merge_spans(spans[low:high]) for low, high in zip(offsets, offsets[1:])
        ]
        deduplicated_texts = map(
            _remove_spans, batch["text"].to_pylist(), removed_spans
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "removed": pa.array(removed_spans, span_list_type),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
        yield pa.record_batch(columns)


def _merge_spans(sorted_spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in runs for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )

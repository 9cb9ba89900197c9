"""Task-local routines to sample, sort and compare the suffixes of a sparse suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* is a minimizer: one of its
first ``stride`` positions, chosen by content alone, so identical windows have the same anchor
offset. Only suffixes that start at anchors are sorted. Each represents a run of consecutive
windows, all of which contain the suffix's *lead*: its first ``length - stride + 1`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import KarpRabin, offsets_to_segment_ids, run_offsets

_WORD_BYTES = 8
_PAIRS_PER_BATCH = 4096


class Anchors(NamedTuple):
    """Each anchor's position, lead hash, and the start offsets of its first and last windows."""

    position: np.ndarray
    lead: np.ndarray
    first: np.ndarray
    last: np.ndarray


def choose_anchors(
    data: np.ndarray,
    boundaries: np.ndarray,
    length: int,
    stride: int,
    hasher: KarpRabin,
) -> Anchors:
    """Anchor each window at its minimum lead hash, skipping windows that cross a boundary.

    ``stride`` must be a power of two. ``boundaries`` must be sorted, with the last one at or beyond
    the end of ``data``.
    """
    lead_hashes = hasher.sliding(data, length - stride + 1)
    position_mask = np.uint64(2 ** len(lead_hashes).bit_length() - 1)
    minimizers = lead_hashes & ~position_mask | np.arange(
        len(lead_hashes), dtype=np.uint64
    )
    for level in range(stride.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(2**level)], minimizers[2**level :])
    limits = np.clip(
        np.concatenate([boundaries, boundaries - length + 1]), 0, len(minimizers)
    )
    split_points = np.union1d(run_offsets(minimizers), limits)
    first = split_points[:-1]
    last = split_points[1:] - 1
    in_bounds = (
        first + length <= boundaries[np.searchsorted(boundaries, first, "right")]
    )
    position = (minimizers[first[in_bounds]] & position_mask).astype(np.int64)
    return Anchors(
        position,
        lead_hashes[position].view(np.int64),
        first[in_bounds],
        last[in_bounds],
    )


def merge_periodic_anchors(
    data: np.ndarray, anchors: Anchors, length: int
) -> tuple[Anchors, np.ndarray]:
    """Merge anchors within periodic regions; return the anchors and a mask of the merged ones.

    Periodic text such as "ha ha ha" has one anchor per period. The windows of a merged anchor are
    known to duplicate those of the preceding anchor, so they do not need to be sorted.
    """
    position, lead, first, last = anchors
    offsets = run_offsets(lead, position - first, last - first)
    last, keep_mask, is_merged = (
        last.copy(),
        np.ones(len(lead), bool),
        np.zeros(len(lead), bool),
    )
    for run in np.flatnonzero(np.diff(offsets) > 2):
        start, stop = offsets[run], offsets[run + 1]
        period = last[start] - first[start] + 1
        region = data[first[start] : last[stop - 1] + length]
        is_contiguous = first[stop - 1] - first[start] == period * (stop - 1 - start)
        if is_contiguous and np.array_equal(region[period:], region[:-period]):
            keep_mask[start + 2 : stop], is_merged[start + 1] = False, True
            last[start + 1] = last[stop - 1]
    first = np.where(is_merged, np.roll(first, 1), first)
    return (
        Anchors(*(a[keep_mask] for a in (position, lead, first, last))),
        is_merged[keep_mask],
    )


class PaddedStrings:
    """Bounded-length byte strings stored as the zero-padded rows of a matrix."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        width = (int(lengths.max()) // _WORD_BYTES + 1) * _WORD_BYTES
        self.lengths = lengths
        self._rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        self._rows *= (
            np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        )

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of string indices."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            mismatches = self._rows[left[batch]] != self._rows[right[batch]]
            mismatches[:, -1] = True
            np.minimum(lcp[batch], mismatches.argmax(axis=1), out=lcp[batch])
        return lcp

    def order(self) -> np.ndarray:
        """Return the indices that sort the strings in ascending order, using multikey quicksort.

        Each step splits every unsorted partition three ways around a pivot, on one 8-byte key; only
        the equal partition advances to the next key (Bentley and Sedgewick, SODA 1997). Splits are
        stable, so strings that differ only in trailing zero bytes remain ordered by length.
        """
        keys = self._rows.view(">u8")
        order = np.argsort(self.lengths, kind="stable")
        active = np.arange(len(order))
        partition = np.zeros_like(active)
        depth = np.zeros_like(active)
        rng = np.random.default_rng(0)
        while len(active):
            offsets = run_offsets(partition)
            partition = offsets_to_segment_ids(offsets)
            string_ids = order[active]
            key = keys[string_ids, depth].astype(np.uint64)
            pivot = key[rng.integers(offsets[:-1], offsets[1:])][partition]
            partition = 3 * partition + (key >= pivot) + (key > pivot)
            perm = np.argsort(partition, kind="stable")
            order[active], partition, depth = (
                string_ids[perm],
                partition[perm],
                (depth + (key == pivot))[perm],
            )
            is_unsorted = (np.bincount(partition)[partition] > 1) & (
                depth < keys.shape[1]
            )
            active = active[is_unsorted]
            partition = partition[is_unsorted]
            depth = depth[is_unsorted]
        return order


def repeat_extents(
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    left_contexts: PaddedStrings,
    length: int,
    lead_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend before and after each anchor, or zeros if none do.

    ``suffix_array`` is the sorted order of the suffixes, ``lcp`` holds the common prefix lengths of
    adjacent suffixes, and ``left_contexts`` holds the bytes before each anchor, reversed. Among
    suffixes that share a prefix, those with the longest backward match are adjacent when sorted by
    left context. The LCP intervals of the suffix array are therefore narrowed iteratively, and only
    those adjacent pairs are compared within each interval.
    """
    left_extents = np.zeros_like(suffix_array)
    right_extents = np.zeros_like(suffix_array)
    context_ranks = np.argsort(left_contexts.order())
    active = np.flatnonzero(lcp >= lead_length)
    while len(active):
        offsets = run_offsets(active - np.arange(len(active)))
        active_interval_ids = offsets_to_segment_ids(offsets)
        interval_lcp = np.minimum.reduceat(lcp[active], offsets[:-1])
        members = suffix_array[np.concatenate([active, active[offsets[1:] - 1] + 1])]
        interval_ids = np.concatenate(
            [active_interval_ids, np.arange(len(interval_lcp))]
        )
        context_order = np.argsort(
            interval_ids * len(suffix_array) + context_ranks[members]
        )
        members = members[context_order]
        interval_ids = interval_ids[context_order]
        pairs = np.flatnonzero(interval_ids[1:] == interval_ids[:-1])
        before = left_contexts.shared(members[pairs], members[pairs + 1])
        after = interval_lcp[interval_ids[pairs]]
        is_repeat = before + after >= length
        for anchor_ids in (members[pairs[is_repeat]], members[pairs[is_repeat] + 1]):
            left_extents[anchor_ids] = np.maximum(
                left_extents[anchor_ids], before[is_repeat]
            )
            right_extents[anchor_ids] = np.maximum(
                right_extents[anchor_ids], after[is_repeat]
            )
        active = active[lcp[active] > interval_lcp[active_interval_ids]]
    return left_extents, right_extents


def lcp_with_endpoints(
    suffix_array: np.ndarray, lcp: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the larger of each suffix's LCP lengths with the first and last sorted suffixes."""
    lcp_with_first = np.minimum.accumulate(np.append(lengths[suffix_array[0]], lcp))
    lcp_with_last = np.minimum.accumulate(
        np.append(lengths[suffix_array[-1]], lcp[::-1])
    )[::-1]
    return np.maximum(lcp_with_first, lcp_with_last)[np.argsort(suffix_array)]


def subdivide_anchor(
    anchor: int, last_window: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Assign windows 0 to ``last_window`` to anchors ``stride`` apart, backward from ``anchor``.

    Yield (position, first window, last window) for each anchor with at least one window.
    """
    for position in range(anchor, -1, -stride):
        low = max(position - stride + 1, 0)
        high = min(position, last_window)
        if low <= high:
            yield position, low, high

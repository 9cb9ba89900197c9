"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from starloom.llm.arrays import KarpRabin, sizes_to_offsets

Tile = tuple[int, int, int]


class _MarkedTokens:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray, hasher: KarpRabin):
        self.tokens = tokens
        self.marks = np.zeros(len(tokens), bool)
        self._hasher = hasher

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        cumulative_marks = sizes_to_offsets(self.marks)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hasher.sliding(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return not (self.marks[start] or self.marks[start + length - 1])


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int, hasher: KarpRabin
) -> list[Tile]:
    """Return non-overlapping matches as (pattern start, text start, length) tuples.

    Repeatedly mark the longest match among unmarked tokens until no match of at least ``min_match``
    tokens remains. Ties are broken by the earliest position in the pattern, then in the text.
    """
    sequences = _MarkedTokens(pattern, hasher), _MarkedTokens(text, hasher)
    tiles = []
    num_unmarked = min(len(pattern), len(text))
    max_length = num_unmarked
    while length := _longest_match_length(*sequences, min_match, max_length):
        new_tiles = _mark_matches(*sequences, length)
        tiles += new_tiles
        num_unmarked -= length * len(new_tiles)
        max_length = min(length - 1, num_unmarked)
    return tiles


def _longest_match_length(
    pattern: _MarkedTokens, text: _MarkedTokens, low: int, high: int
) -> int:
    """Binary search for the maximum length at which unmarked windows share a hash, or 0 if none."""
    longest, length = 0, high
    while low <= high:
        if np.isin(text.free_windows(length)[1], pattern.free_windows(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _mark_matches(
    pattern: _MarkedTokens, text: _MarkedTokens, length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    starts_by_hash = defaultdict(deque)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    for start, window_hash in zip(text_starts[in_pattern], text_hashes[in_pattern]):
        starts_by_hash[window_hash].append(int(start))
    tiles = []
    for start, window_hash in zip(pattern_starts, pattern_hashes):
        candidates = starts_by_hash[window_hash]
        window = slice(start, start + length)
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for text_start in candidates if pattern.is_free(start, length) else ():
            is_equal = np.array_equal(
                pattern.tokens[window], text.tokens[text_start : text_start + length]
            )
            if is_equal and text.is_free(text_start, length):
                pattern.marks[window] = text.marks[text_start : text_start + length] = (
                    True
                )
                tiles.append((int(start), text_start, length))
                break
    return tiles

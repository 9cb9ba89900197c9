"""A segment tree of character and token counts for a single text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CHARS, TOKENS = 0, 1


class CountTree:
    """Sums of (code points, tokens) in heap layout: root at 1, children of n at 2n and 2n + 1.

    Each leaf covers a run of whole pre-tokens and may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes, self._width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> CountTree:
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        width = 2 ** max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            np.add(level[::2], level[1::2], out=nodes[width // 2 : width])
            width //= 2
        return cls(nodes)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and text span of the leaf at, or nearest to, a character position."""
        char_counts = self.nodes[:, CHARS]
        position = min(max(position, 0), char_counts[1] - 1)
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + char_counts[node]:
                node, start = node + 1, start + int(char_counts[node])
        return node - self._width, start, start + int(char_counts[node])

    def replaced(self, changes: Iterable[tuple[range, np.ndarray]]) -> CountTree:
        """Return a new tree with the given sorted, non-overlapping leaf ranges replaced.

        Only ancestor sums are recomputed, unless a replacement is longer than its range, in which
        case the tree is rebuilt.
        """
        changes = list(changes)
        if any(len(new_leaves) > len(old_range) for old_range, new_leaves in changes):
            leaves = self.nodes[self._width :]
            parts = []
            cursor = 0
            for old_range, new_leaves in changes:
                parts += [leaves[cursor : old_range.start], new_leaves]
                cursor = old_range.stop
            leaves = np.concatenate([*parts, leaves[cursor:]])
            return CountTree.over(leaves[leaves[:, CHARS] > 0])
        nodes = self.nodes.copy()
        for old_range, new_leaves in changes:
            low = self._width + old_range.start
            high = self._width + old_range.stop
            nodes[low:high] = 0
            nodes[low : low + len(new_leaves)] = new_leaves
            while low > 1:
                low, high = low // 2, (high + 1) // 2
                nodes[low:high] = (
                    nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
                )
        return CountTree(nodes)

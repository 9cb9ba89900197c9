"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 lanes per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starloom.llm.arrays import ranges

LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_BLOCKS_PER_BATCH = 16_384
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the bits along the last axis into 64-bit words, least significant bit first."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: ``[bit, block]`` holds that bit of 64 consecutive fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).T.reshape(64, -1, LANES))


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) within ``radius``, for j in ``starts[i]:stops[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    queries = np.repeat(np.arange(len(block_counts)), block_counts)
    blocks = ranges(starts // LANES, block_counts)
    for offset in range(0, len(queries), _BLOCKS_PER_BATCH):
        query, block = (
            a[offset : offset + _BLOCKS_PER_BATCH] for a in (queries, blocks)
        )
        skip_low = np.maximum(starts[query] - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - stops[query], 0).astype(np.uint64)
        candidate_mask = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        match_indices, lane_masks = _find_lanes_within_radius(
            planes, block, fingerprints[query], candidate_mask, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield query[match_indices[row]], block[match_indices[row]] * LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    block: np.ndarray,
    query: np.ndarray,
    active_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block, returning the indices and lane masks of the matches.

    Each lane has a binary counter whose digits are stored in separate words. The counter is
    initialised to overflow as soon as the distance exceeds the radius, which deactivates the lane.
    A block is pruned once it has no active lanes.
    """
    num_digits = max(radius.bit_length(), 1)
    initial_count = 2**num_digits - 1 - radius
    counter = [
        np.full(len(block), _ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(num_digits)
    ]
    indices = np.arange(len(block))
    for bit in range(0, 64, 2):
        a, b = (
            planes[plane][block] ^ -(query >> plane & 1) for plane in (bit, bit + 1)
        )
        # Use a carry-save adder to add two difference planes to the lowest digit in one step.
        partial = counter[0] ^ a
        carry = (counter[0] & a) | (partial & b)
        counter[0] = partial ^ b
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_mask = active_mask & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(active_mask)
            state = (indices, block, query, active_mask, *counter)
            indices, block, query, active_mask, *counter = (
                values[active_indices] for values in state
            )
    return indices, active_mask

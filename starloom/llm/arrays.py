"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xD6E8FEB86659FD93)


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 8192
) -> Batches:
    """Regroup rows so that each batch ends as soon as its ``text`` or its rows reach a limit."""
    held, room = [], max_bytes
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows
        )
        before, start = sizes_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(np.searchsorted(before, before[start] + room), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= before[stop] - before[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], max_bytes
    if held:
        yield pa.concat_batches(held)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of elements that agree in all ``keys``."""
    is_border = np.ones(len(keys[0]) + 1, bool)
    is_border[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_border)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end and not copied, and their offsets."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    values = values.cast(pa.large_binary())
    first = np.frombuffer(values.buffers()[1], np.int64)[values.offset]
    return np.frombuffer(values.buffers()[2], np.uint8, offsets[-1], first), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a contiguous array, each as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array, each as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Arrays of equal length as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_offsets(values: pa.Array) -> np.ndarray:
    """The offsets of lists in their flattened values. A null list is empty."""
    return sizes_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy())


class KarpRabin:
    """Polynomial hashes of any stretches of a sequence, each at constant cost."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def stretches(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """A 64-bit hash of each stretch of unsigned ``values``, wherever it lies."""
        size = len(values) + 1
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        sums = np.zeros(size, np.uint64)
        np.cumsum(values * self._powers[: size - 1], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MIXER
        return hashes

    def sliding(self, values: np.ndarray, width: int) -> np.ndarray:
        """The hash of the ``width`` values from each position that has so many."""
        count = max(len(values) - width + 1, 0)
        return self.stretches(values, slice(0, count), slice(width, width + count))

"""Pack examples into training sequences under multiple capacity constraints.

A sequence is a bin with three capacities: tokens, segments and loss tokens. It is filled using the
dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among the pieces that still
fit, pick the one whose demand has the largest dot product with the remaining capacity. Each task
encodes and packs a bounded pool of rows from its partition at a time, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import Batches, to_binary_array, rebatch
from starloom.llm.bpe import Encoder, Vocabulary
from starloom.llm.corpus import SPANS_TYPE, doc_id, sanitize_text

# Width of the counter in the low bits of a sequence id. The high bits hold the partition id.
_COUNTER_BITS = 33
_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
    " offset BIGINT, loss_tokens BIGINT, ids BINARY, loss_mask BINARY"
)

Piece = tuple[int, int]


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single sequence.

    By default, an example is split only if it exceeds a limit on its own. If ``max_padding`` is
    set, examples are also split to fill gaps of more than that many tokens when no whole piece fits.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must have room for one token that bears loss")


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    loss_spans: str | None = None,
    end_id: int = 0,
    pool_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the example's
    ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence, ``loss_tokens``, ``ids`` as
    little-endian 32-bit integers, and ``loss_mask`` as one byte per token. Sequence ids are
    unique but not consecutive.

    ``loss_spans`` names a column of code point spans, such as those from ``render_per_speaker``.
    Only tokens that overlap a span contribute to the loss, and a null value masks the whole row.
    If ``loss_spans`` is omitted, all tokens contribute. Null or empty text encodes to just
    ``end_id``, and duplicate rows are each packed.
    """

    def pack_partition(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        next_id = TaskContext.get().partitionId() << _COUNTER_BITS
        for batch in rebatch(batches, pool_bytes):
            ids, offsets = encoder.encode(batch["text"])
            if loss_spans:
                mask = np.insert(
                    encoder.mask(ids, offsets, batch["spans"]), offsets[1:], False
                )
            else:
                mask = np.ones(len(ids) + len(batch), bool)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            sequences = list(fill_sequences(offsets, mask, capacity))
            yield _build_pieces_batch(
                batch["doc_id"], ids, mask, offsets, sequences, next_id
            )
            next_id += len(sequences)
            pa.default_memory_pool().release_unused()

    span_cols = (
        [F.col(loss_spans).cast(SPANS_TYPE).alias("spans")] if loss_spans else []
    )
    rows = examples.select(doc_id(), sanitize_text(), *span_cols)
    # Sort so that a retried task sees rows in the same order and produces the same sequences.
    return rows.sortWithinPartitions(*rows.columns).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and ``loss_mask``, and ``segments``."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids", "loss_mask")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("p")
    )
    return sequences.selectExpr(
        "sequence_id",
        *[
            f"aggregate(p.{c}, X'', (a, b) -> concat(a, b)) AS {c}"
            for c in ("ids", "loss_mask")
        ],
        "transform(p, x -> struct(x.doc_id, x.start, x.length)) AS segments",
    )


def fill_sequences(
    offsets: np.ndarray, mask: np.ndarray, capacity: SequenceCapacity
) -> Iterator[list[Piece]]:
    """Yield packed sequences as lists of (start, end) token ranges in the concatenated examples."""
    loss_cumsum = np.zeros(len(mask) + 1, np.int32)
    np.cumsum(mask, out=loss_cumsum[1:])

    def find_split_point(
        start: int, end: int, token_budget: int, loss_budget: int
    ) -> int:
        window = loss_cumsum[start : min(end, start + token_budget) + 1]
        return (
            start
            + int(window.searchsorted(window[0] + np.int32(loss_budget), "right"))
            - 1
        )

    pieces = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while start < end:
            stop = find_split_point(start, end, capacity.tokens, capacity.loss_tokens)
            if stop - start == capacity.tokens:
                yield [(start, stop)]
            else:
                pieces.append((start, stop))
            start = stop

    pool = _PiecePool(pieces, loss_cumsum, capacity)
    while pool.size:
        sequence, token_budget, loss_budget = [], capacity.tokens, capacity.loss_tokens
        while pool.size and token_budget and len(sequence) < capacity.segments:
            best_index = pool.best_fit(token_budget, loss_budget)
            if (
                best_index is None
                and capacity.max_padding is not None
                and token_budget > capacity.max_padding
            ):
                best_index = pool.best_fit(capacity.tokens, capacity.loss_tokens)
            if best_index is None:
                break
            start, end = pool.pieces[best_index]
            stop = find_split_point(start, end, token_budget, loss_budget)
            if stop == start:
                break
            pool.take(best_index, stop)
            sequence.append((start, stop))
            token_budget -= stop - start
            loss_budget -= int(loss_cumsum[stop] - loss_cumsum[start])
        yield sequence


class _PiecePool:
    """Pieces not yet assigned to a sequence, with their token and loss token counts."""

    def __init__(
        self, pieces: list[Piece], loss_cumsum: np.ndarray, capacity: SequenceCapacity
    ):
        self.pieces = pieces
        self.size = len(pieces)
        self._loss_before = loss_cumsum
        starts, ends = np.array(pieces, np.int64).reshape(-1, 2).T
        self._tokens = (ends - starts).astype(np.float32)
        self._loss = (loss_cumsum[ends] - loss_cumsum[starts]).astype(np.float32)
        self._capacity = capacity

    def best_fit(self, token_budget: int, loss_budget: int) -> int | None:
        """Return the index of the highest-scoring piece that fits, or None. Ties go to the first.

        The score is the dot product of demand and remaining budget, both as fractions of capacity.
        Every piece uses one segment, so that dimension does not affect the ranking and acts only
        as a limit.
        """
        scores = self._tokens * (token_budget / self._capacity.tokens**2)
        scores += self._loss * (loss_budget / self._capacity.loss_tokens**2)
        scores *= (self._tokens <= token_budget) & (self._loss <= loss_budget)
        best_index = int(scores.argmax())
        return best_index if scores[best_index] else None

    def take(self, index: int, stop: int) -> None:
        """Consume the piece at ``index`` up to ``stop``, leaving any remainder in the pool."""
        end = self.pieces[index][1]
        self.pieces[index] = stop, end
        self._tokens[index] = end - stop
        self._loss[index] = self._loss_before[end] - self._loss_before[stop]
        self.size -= stop == end


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    mask: np.ndarray,
    offsets: np.ndarray,
    sequences: list[list[Piece]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    assignments = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        sequence_offset = 0
        for start, end in sequence:
            assignments.append((start, sequence_id, sequence_offset))
            sequence_offset += end - start
    starts, sequence_ids, sequence_offset = np.array(sorted(assignments), np.int64).T
    bounds = np.append(starts, len(ids))
    example_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "doc_id": doc_ids.take(example_indices),
        "start": starts - offsets[example_indices],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(offsets)[example_indices],
        "sequence_id": sequence_ids,
        "offset": sequence_offset,
        "loss_tokens": [
            np.count_nonzero(piece_mask) for piece_mask in np.split(mask, starts[1:])
        ],
        "ids": to_binary_array(ids, bounds),
        "loss_mask": to_binary_array(mask.view(np.uint8), bounds),
    }
    return pa.record_batch(columns)

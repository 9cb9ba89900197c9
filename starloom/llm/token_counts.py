"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are short runs of pre-tokens. The leaves affected
by an edit are found by descending the tree. The lookup range is extended by one character on each
side, so the region starts and ends at a safe split point (see ``bpe``) that the edit does not
change. Only that region is re-encoded, and only the sums in its ancestor nodes change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    rebatch,
)
from starloom.llm.bpe import Encoder, Vocabulary
from starloom.llm.corpus import unique_column_name, sanitize_text
from starloom.llm.count_tree import CHARS, TOKENS, CountTree

LEAF_WORDS = 16
EDITS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, replacement: STRING>>"

_MAX_BATCH_BYTES = 2 * 2**20
_COUNT_TREE_TYPE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column and the ``count_tree`` column required by ``apply_edits``.

    Null text has zero tokens. Existing columns with these names are overwritten; all other columns
    are preserved.
    """

    @F.arrow_udf(_COUNT_TREE_TYPE)
    def build_count_trees(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in text_batches:
            for batch in rebatch([pa.record_batch({"text": texts})], _MAX_BATCH_BYTES):
                yield _trees_to_arrow(
                    [
                        CountTree.over(leaves)
                        for leaves in _compute_leaf_counts(encoder, batch["text"])
                    ]
                )

    return _with_token_count(
        docs.withColumn("count_tree", build_count_trees(sanitize_text()))
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Edit the ``text`` of rows from ``count_tokens``, and update ``count_tree`` and ``n_tokens``.

    ``edits`` is an array of (start, end, replacement), with zero-based code point offsets into the
    original text. Edits are applied in (start, end) order, and ties keep their input order. Offsets
    past the end of the text or inside an earlier edit are clamped to the end of that text or edit.
    A null replacement is a deletion, a null end is an insertion, and an edit with a null start is
    ignored. Rows without edits are unchanged; otherwise null text is treated as empty.

    The added ``n_recounted_chars`` column holds the number of re-encoded characters. The result can
    be persisted and edited again.
    """

    @F.arrow_udf(
        f"STRUCT<text: STRING, count_tree: {_COUNT_TREE_TYPE}, recounted: BIGINT>"
    )
    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for arrays in batches:
            rows = pa.record_batch(list(arrays), ["text", "count_tree", "edits"])
            for batch in rebatch([rows], _MAX_BATCH_BYTES):
                is_edited = batch["edits"].is_valid().to_numpy(zero_copy_only=False)
                results = _edit_rows(encoder, batch.filter(is_edited))
                yield results.take(pa.array(np.cumsum(is_edited) - 1, mask=~is_edited))

    # Avoid serializing the text and tree to the Python worker for rows without edits.
    has_edits = F.size(edits) > 0
    result = edit_batches(
        F.when(has_edits, sanitize_text()).otherwise(""),
        F.when(has_edits, F.col("count_tree")),
        F.when(has_edits, edits.cast(EDITS_TYPE)),
    )
    temp_col = unique_column_name(counted_docs, "edited")
    updates = {
        name: F.coalesce(F.col(temp_col)[name], name) for name in ("text", "count_tree")
    }
    updates["n_recounted_chars"] = F.coalesce(F.col(temp_col)["recounted"], F.lit(0))
    return _with_token_count(
        counted_docs.withColumn(temp_col, result).withColumns(updates).drop(temp_col)
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", F.expr("bigint(count_tree.tokens[1])"))


def _compute_leaf_counts(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    sizes, offsets = encoder.measure(texts)
    return [
        np.add.reduceat(
            sizes[start:stop], np.arange(0, stop - start, LEAF_WORDS), dtype=np.int32
        )
        for start, stop in zip(offsets, offsets[1:])
    ]


def _trees_to_arrow(trees: list[CountTree]) -> pa.Array:
    nodes = np.concatenate(
        [np.zeros((0, 2), np.int32), *(tree.nodes for tree in trees)]
    )
    offsets = sizes_to_offsets(np.array([len(tree.nodes) for tree in trees], np.int64))
    return to_struct_array(
        chars=to_list_array(nodes[:, CHARS], offsets),
        tokens=to_list_array(nodes[:, TOKENS], offsets),
    )


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its start and end text offsets, and the edits it contains."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _normalize_edits(
    edits: list[dict | None], length: int
) -> list[tuple[int, int, str]]:
    """Return sorted, non-overlapping (start, end, replacement) edits clamped to the text bounds."""
    valid_edits = [
        (
            edit["start"],
            edit["start"] if edit["end"] is None else edit["end"],
            edit["replacement"],
        )
        for edit in edits
        if edit and edit["start"] is not None
    ]
    normalized, cursor = [], 0
    for start, end, replacement in sorted(valid_edits, key=lambda edit: edit[:2]):
        start = min(max(start, cursor), length)
        cursor = min(max(end, start), length)
        normalized.append((start, cursor, replacement or ""))
    return normalized


def _find_edit_regions(
    tree: CountTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    regions = []
    for edit in edits:
        first_leaf, start, _ = tree.leaf_at(edit[0] - 1)
        last_leaf, _, end = tree.leaf_at(edit[1])
        if not regions or first_leaf not in regions[-1].leaves:
            regions.append(_EditRegion(range(first_leaf, last_leaf + 1), start, end))
        region = regions[-1]
        region.leaves, region.end = range(region.leaves.start, last_leaf + 1), end
        region.edits.append(edit)
    return regions


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _edit_rows(encoder: Encoder, batch: pa.RecordBatch) -> pa.Array:
    texts, edit_plans, region_texts = [], [], []
    for text, tree_struct, edits in zip(
        batch["text"].to_pylist(), batch["count_tree"], batch["edits"]
    ):
        tree = CountTree(
            np.column_stack([tree_struct[name].values for name in ("chars", "tokens")])
        )
        edits = _normalize_edits(edits.as_py(), len(text))
        regions = _find_edit_regions(tree, edits)
        texts.append(_splice_text(text, 0, len(text), edits))
        edit_plans.append((tree, regions))
        region_texts += [
            _splice_text(text, region.start, region.end, region.edits)
            for region in regions
        ]

    new_leaves = iter(
        _compute_leaf_counts(encoder, pa.array(region_texts, pa.string()))
    )
    trees, recounted_chars = [], []
    for tree, regions in edit_plans:
        changes = [(region.leaves, next(new_leaves)) for region in regions]
        trees.append(tree.replaced(changes))
        recounted_chars.append(
            sum(int(leaves[:, CHARS].sum()) for _, leaves in changes)
        )
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        count_tree=_trees_to_arrow(trees),
        recounted=pa.array(recounted_chars, pa.int64()),
    )

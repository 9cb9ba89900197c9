"""Convert dialogues with any number of speakers into one training sample per speaker."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import string_literal
from starloom.llm.arrays import to_list_array, to_struct_array, rebatch
from starloom.llm.bpe import Encoder, Vocabulary
from starloom.llm.corpus import SPANS_TYPE, unique_column_name, stored, sanitize_text
from starloom.llm.expressions import let, running_sums
from starloom.operators.joins import skew_aware_join, semi_join_keys, without_keys
from starloom.operators.ordering import add_row_number_and_running_total

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_MARKUP_BYTES = len(f"{TURN_START}user name=\n{TURN_END}\n")
_MAX_BATCH_BYTES = 4 * 2**20


def render_per_speaker(
    turns: DataFrame, speaker_col: str = "role", part_bytes: int = 2**20
) -> DataFrame:
    """Render each dialogue once per speaker, who is the assistant while the rest are named users.

    ``turns`` has a ``conv_id``, a ``turn`` number, the ``speaker_col`` column and a ``text``.
    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``n_context``, the rendered ``text``
    and its ``loss_spans``: the code point ranges of the assistant's messages, including end markers.

    The ``system`` speaker keeps its role and gets no perspective, so a system-only dialogue
    produces no rows. A null or blank speaker becomes ``unknown``, null text is treated as empty,
    and rows with a null id form one dialogue. Null turn numbers sort last, ties are broken by
    speaker and text, and duplicate rows are kept as separate turns. To prevent turn marker
    injection, ``<|`` is escaped as ``< |`` in speaker names and text.

    A dialogue larger than ``part_bytes`` is split at turn boundaries into consecutive parts. Each
    part is rendered for all speakers of the dialogue, so every perspective covers every turn; a
    part has no loss spans if that speaker has no turn in it. Later parts start with ``n_context``
    context turns, which are excluded from the loss and from the part size: all earlier system
    turns, plus the most recent non-system turn.
    """
    speaker_name = F.trim(F.regexp_replace(sanitize_text(speaker_col), r"\s+", " "))
    cleaned_cols = {
        "speaker": F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN)),
        "text": sanitize_text(),
    }
    messages = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *[
            F.replace(column, F.lit("<|"), F.lit("< |")).alias(name)
            for name, column in cleaned_cols.items()
        ],
    )
    message = F.struct("unnumbered", "turn", "speaker", "text")
    dialogues = (
        _split_dialogues(messages, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("text"), message))).alias(
                "messages"
            ),
            F.array_remove(F.collect_set("speaker"), SYSTEM).alias("speakers"),
            F.count_if("is_context").alias("n_context"),
        )
    )
    return dialogues.withColumn("perspective", F.explode("speakers")).selectExpr(
        "conv_id",
        "part",
        "perspective",
        "bigint(size(messages)) AS n_turns",
        "n_context",
        f"inline(array({_build_render_sql()}))",
    )


def _split_dialogues(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Add the ``part`` column and context rows. Only long dialogues need the distributed sort."""
    size = F.expr(
        f"bigint(octet_length(text)) + octet_length(speaker) + {_MARKUP_BYTES}"
    )
    dialogue_sizes = messages.groupBy("conv_id").agg(F.sum(size).alias("size"))
    oversized_ids = stored(
        dialogue_sizes.filter(F.col("size") > part_bytes).select("conv_id"), "dialogues"
    )
    unsplit = messages.withColumns(
        {"part": F.lit(0).cast("long"), "is_context": F.lit(False)}
    )
    if oversized_ids.isEmpty():
        return unsplit
    oversized = semi_join_keys(messages, oversized_ids).withColumn("size", size)
    numbered = add_row_number_and_running_total(
        oversized, messages.columns, "size", "position", "reached"
    )
    start_offsets = numbered.groupBy("conv_id").agg(
        F.min(F.expr("reached - size")).alias("origin")
    )
    with_parts = skew_aware_join(
        numbered, start_offsets, ["conv_id"], nulls_equal=True
    ).selectExpr(
        *messages.columns,
        "position",
        f"(reached - size - origin) div {part_bytes} AS part",
    )
    parts_with_context = _with_context(stored(with_parts, "parts")).drop("position")
    return without_keys(unsplit, oversized_ids).unionByName(parts_with_context)


def _with_context(turns: DataFrame) -> DataFrame:
    """Add context turns to each part, plus a null-text placeholder per speaker of its dialogue."""
    is_system = F.col("speaker") == SYSTEM
    last_non_system_position = F.max(F.when(~is_system, F.col("position"))).alias(
        "position"
    )
    part_ends = stored(
        turns.groupBy("conv_id", "part").agg(last_non_system_position), "ends"
    )
    parts = part_ends.drop("position")
    preceding_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_positions = part_ends.select(
        "part", F.max("position").over(preceding_window).alias("position")
    )
    previous_turns = skew_aware_join(
        turns.drop("part"), previous_positions, ["position"]
    )
    system_turns = skew_aware_join(
        turns.filter(is_system).withColumnRenamed("part", "given_in"),
        parts,
        ["conv_id"],
        nulls_equal=True,
        where=F.col("given_in") < F.col("part"),
    ).drop("given_in")
    context = previous_turns.unionByName(system_turns).withColumn(
        "is_context", F.lit(True)
    )
    speakers = turns.select("conv_id", "speaker").distinct()
    speaker_placeholders = skew_aware_join(
        parts, speakers, ["conv_id"], nulls_equal=True
    )
    extra_rows = context.unionByName(speaker_placeholders, allowMissingColumns=True)
    return turns.unionByName(extra_rows, allowMissingColumns=True)


def _build_render_sql() -> str:
    role = f"""CASE m.speaker
        WHEN perspective THEN 'assistant'
        WHEN {string_literal(SYSTEM)} THEN 'system'
        ELSE concat('user name=', m.speaker)
    END"""
    return let(
        """named_struct(
            'text', concat_ws('', rendered),
            'loss_spans', filter(
                spans, (span, i) -> i >= n_context AND messages[i].speaker = perspective
            )
        )""",
        rendered=f"""transform(messages, m -> concat(
            {string_literal(TURN_START)}, {role}, '\\n', m.text, {string_literal(TURN_END)}, '\\n'
        ))""",
        ends=running_sums("transform(rendered, message -> length(message))"),
        spans=f"""transform(messages, (m, i) -> named_struct(
            'start', ends[i] - 1 - {len(TURN_END)} - length(m.text), 'end', ends[i] - 1
        ))""",
    )


def add_token_masks(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``input_ids`` and add a per-token ``loss_mask``.

    The mask is 1 for tokens that overlap any of the row's ``loss_spans``; null spans are ignored.
    Input columns are preserved, except that any with the same names as the new ones are replaced.
    """

    @F.arrow_udf("STRUCT<input_ids: ARRAY<INT>, loss_mask: ARRAY<TINYINT>>")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts, spans in columns:
            input_batch = pa.record_batch({"text": texts, "spans": spans})
            for batch in rebatch([input_batch], _MAX_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"])
                mask = encoder.mask(ids, offsets, batch["spans"])
                yield to_struct_array(
                    input_ids=to_list_array(ids.view(np.int32), offsets),
                    loss_mask=to_list_array(mask.view(np.int8), offsets),
                )

    tokens_col = unique_column_name(samples, "tokens")
    encoded = samples.withColumn(
        tokens_col, encode(sanitize_text(), F.col("loss_spans").cast(SPANS_TYPE))
    )
    output_cols = {name: F.col(tokens_col)[name] for name in ("input_ids", "loss_mask")}
    return encoded.withColumns(output_cols).drop(tokens_col)

"""Edit-distance similarity self-join that avoids an all-pairs comparison.

Each text is split into segments. With at most k edits, all but k of the segments appear unchanged
in the other text, shifted by any preceding insertions or deletions. Each text is therefore indexed
by one signature per way of masking k segments, and probes the index with every mask and shift.
Only candidate pairs with a matching signature are compared, with no false negatives. This extends
the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011), to any number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.frames import create_literal_df
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import materialize

# Minimum block size -> number of segments that must match. More segments produce more signatures
# per text but mask less of it, which limits false-positive candidates in large blocks.
INTACT_SEGMENTS = {2: 0, 32: 1, 5_000: 3, 500_000: 6}
# Blocks with at least this many texts are partitioned by signature. Smaller ones stay in one task.
CROWDED_BLOCK = 5_000
TEXTS_PER_TASK = 50_000

# Equal-length texts match in both directions, so keep only one ordering of each pair.
_CANONICAL_PAIR_FILTER = "growth > 0 OR text < other"


def _generate_segment_layouts(intact: int, edits: int) -> Iterator[dict[str, int]]:
    """Yield layouts of unmasked segment ranges and their shifts in an equal or longer text."""
    num_segments = intact + edits
    for mask_id, masked in enumerate(combinations(range(num_segments), edits)):
        bounds = list(
            zip((0, *(segment + 1 for segment in masked)), (*masked, num_segments))
        )
        for deltas in product(range(-edits, edits + 1), repeat=edits):
            if sum(map(abs, deltas)) > edits or sum(deltas) < 0:
                continue
            layout = {"intact": intact, "mask": mask_id, "growth": sum(deltas)}
            for part, ((start, end), shift) in enumerate(
                zip(bounds, accumulate((0, *deltas)))
            ):
                layout[f"start_{part}"], layout[f"end_{part}"] = start, end
                layout[f"shift_{part}"] = shift if start < end else 0
            yield layout


def _build_layout_table(spark: SparkSession, edits: int) -> DataFrame:
    layouts = [
        layout
        for intact in INTACT_SEGMENTS.values()
        for layout in _generate_segment_layouts(intact, edits)
    ]
    unique_layouts = {tuple(layout.values()): layout for layout in layouts}
    return create_literal_df(
        spark, unique_layouts.values(), ", ".join(f"{col} INT" for col in layouts[0])
    )


def _signature(edits: int) -> Column:
    base_length = "(length - growth)"

    def build_offset_sql(segment_col: str) -> str:
        return f"int({base_length} * {segment_col} div (intact + {edits}))"

    def extract_substring(part: int) -> Column:
        start = build_offset_sql(f"start_{part}")
        end = build_offset_sql(f"end_{part}")
        return F.expr(f"substr(text, 1 + {start} + shift_{part}, {end} - {start})")

    return F.xxhash64(
        "mask", F.expr(base_length), *map(extract_substring, range(edits + 1))
    )


def _generate_signatures(texts: DataFrame, edits: int) -> DataFrame:
    """Generate each text's probe signatures; ``is_filed`` marks those that also index the text."""
    # Safe to broadcast: the layouts depend only on the edit count (a few hundred rows for two).
    layouts_df = F.broadcast(_build_layout_table(texts.sparkSession, edits))
    delta_cols = ["growth", *(f"shift_{part}" for part in range(edits + 1))]
    is_indexed = F.expr(" AND ".join(f"{col} = 0" for col in delta_cols)).alias(
        "is_filed"
    )
    return (
        texts.withColumn("length", F.length("text"))
        .join(layouts_df, "intact")
        .select(
            "block", "text", "growth", _signature(edits).alias("signature"), is_indexed
        )
    )


def _meetings_in_place(texts: DataFrame, edits: int) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partitioned_df = texts.repartition(
        max(texts.count() // TEXTS_PER_TASK, parallelism), "block"
    )
    indexed_texts = F.collect_set(F.when(F.col("is_filed"), F.col("text")))
    return (
        _generate_signatures(partitioned_df, edits)
        .withColumn(
            "others", indexed_texts.over(Window.partitionBy("signature", "block"))
        )
        .withColumn("other", F.explode("others"))
        .filter(_CANONICAL_PAIR_FILTER)
        .select("block", "text", "other")
    )


def _find_candidates_by_signature(texts: DataFrame, edits: int) -> DataFrame:
    signatures_df = _generate_signatures(texts, edits)
    index_df = signatures_df.filter("is_filed").select(
        "block", "signature", F.col("text").alias("other")
    )
    candidates_df = skew_aware_join(
        signatures_df,
        index_df,
        ["block", "signature"],
        where=F.expr(_CANONICAL_PAIR_FILTER),
    )
    return candidates_df.select("block", "text", "other")


def find_similar_texts(
    df: DataFrame, block_col: str, text: str, max_edits: int
) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` within ``max_edits`` in each block, with ``distance``.

    An edit inserts, deletes or replaces one character. Texts are deduplicated before comparison.
    Each text has many signatures, so they are generated after the shuffle, except in large blocks.
    """
    texts = (
        df.select(F.col(block_col).alias("block"), F.col(text).alias("text"))
        .dropna()
        .distinct()
    )
    threshold_cases = [
        F.when(F.count("*") >= min_size, intact)
        for min_size, intact in INTACT_SEGMENTS.items()
    ]
    blocks_df = texts.groupBy("block").agg(
        F.coalesce(*reversed(threshold_cases)).alias("intact"),
        (F.count("*") >= CROWDED_BLOCK).alias("is_crowded"),
    )
    texts = materialize(skew_aware_join(texts, blocks_df.dropna(), ["block"]), "texts")

    candidates_df = _meetings_in_place(texts.filter("NOT is_crowded"), max_edits)
    candidates_df = candidates_df.union(
        _find_candidates_by_signature(texts.filter("is_crowded"), max_edits)
    )
    pairs_df = candidates_df.select(
        F.col("block").alias(block_col),
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
        F.levenshtein("text", "other", max_edits).alias("distance"),
    )
    return pairs_df.filter("distance > 0").distinct()

"""Document quality scoring with a factorisation machine trained on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.arrays import Batches, list_offsets, to_list_array, rebatch
from starloom.llm.corpus import doc_id, stored, sanitize_text
from starloom.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from starloom.llm.text_features import NUM_BUCKETS, NUM_STATISTICS, Features, Featuriser
from starloom.operators.joins import skew_aware_join

_MAX_BATCH_BYTES = 2**19
# Statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 8
_MIN_STDDEV = 0.05
_EXAMPLES_SCHEMA = (
    "draw BIGINT, label DOUBLE, buckets ARRAY<SMALLINT>, values ARRAY<FLOAT>,"
    " statistics ARRAY<DOUBLE>"
)


class QualityModel(NamedTuple):
    """A trained factorisation machine with its standardisation parameters and metadata columns."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    steps: int = 400,
) -> QualityModel:
    """Fit a model to at most ``max_examples`` labelled documents, sampled by the hash of their id.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for good and 0 for bad. Rows with a null in
    either are ignored, and multiple labels for an id are averaged. ``metadata_cols`` lists
    categorical columns of ``docs``, where null is its own category. Each example uses at most
    26 kB, regardless of text length. A model trained on no examples scores every text 0.5.
    """
    valid_labels = labels.select(doc_id(), F.col("label").cast("double")).dropna()
    matched_labels = skew_aware_join(
        valid_labels, docs.select(doc_id()).distinct(), ["doc_id"], "left_semi"
    )
    sampled_labels = matched_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(doc_id(), sanitize_text(), _hash_metadata(metadata_cols))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    with_sample_key = labelled.withColumn(
        "draw", F.xxhash64("doc_id", "text", "metadata")
    )
    featurised = stored(
        with_sample_key.mapInArrow(_featurise_examples, _EXAMPLES_SCHEMA), "examples"
    )
    if featurised.count() > max_examples:
        featurised = featurised.orderBy("draw").limit(max_examples)
    examples = featurised.toArrow().sort_by("draw")

    def flatten_column(column: str) -> np.ndarray:
        return examples[column].combine_chunks().flatten().to_numpy()

    statistics = flatten_column("statistics").reshape(-1, NUM_STATISTICS)
    scaling_data = statistics if len(statistics) else np.zeros((1, NUM_STATISTICS))
    means = scaling_data.mean(axis=0)
    stddevs = np.maximum(scaling_data.std(axis=0), _MIN_STDDEV)
    offsets = list_offsets(examples["buckets"].combine_chunks())
    rows = _rows(
        Features(
            flatten_column("buckets"), flatten_column("values"), offsets, statistics
        ),
        means,
        stddevs,
    )
    machine = fit_factorisation_machine(
        rows, examples["label"].to_numpy(), NUM_BUCKETS + NUM_STATISTICS, rank, steps
    )
    return QualityModel(machine, means, stddevs, tuple(metadata_cols))


def score_quality(
    docs: DataFrame, model: QualityModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``score``: the probability that the row's text is good.

    Each row is scored independently from its full text and metadata; null text is treated as
    empty. Requires one scan and no shuffle.
    """

    def score_batches(batches: Batches) -> Batches:
        featuriser = Featuriser()
        for batch in rebatch(batches, _MAX_BATCH_BYTES):
            features = featuriser.describe(batch["text"], batch["metadata"])
            scores = model.machine.probabilities(
                _rows(features, model.means, model.deviations)
            )
            yield pa.record_batch({"kept": batch["kept"], "score": scores})

    inputs = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        sanitize_text(),
        _hash_metadata(model.metadata),
    )
    output_schema = StructType(
        [inputs.schema["kept"], StructField("score", DoubleType())]
    )
    return inputs.mapInArrow(score_batches, output_schema).select("kept.*", "score")


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_cols
    ]
    return F.array(*hashes).cast("array<bigint>").alias("metadata")


def _featurise_examples(batches: Batches) -> Batches:
    featuriser = Featuriser()
    for batch in rebatch(batches, _MAX_BATCH_BYTES):
        features = featuriser.describe(batch["text"], batch["metadata"])
        columns = {
            "draw": batch["draw"],
            "label": batch["label"],
            "buckets": to_list_array(features.buckets, features.offsets),
            "values": to_list_array(features.values, features.offsets),
            "statistics": to_list_array(
                features.statistics.ravel(), NUM_STATISTICS * np.arange(len(batch) + 1)
            ),
        }
        yield pa.record_batch(columns)


def _rows(features: Features, means: np.ndarray, stddevs: np.ndarray) -> SparseRows:
    """Build one sparse row per text: its hashed features, then its standardised statistics."""
    z_scores = np.clip(
        (features.statistics - means) / stddevs, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    row_ends = np.repeat(features.offsets[1:], NUM_STATISTICS)
    statistic_indices = np.tile(NUM_BUCKETS + np.arange(NUM_STATISTICS), len(z_scores))
    return SparseRows(
        np.insert(features.buckets, row_ends, statistic_indices),
        np.insert(features.values, row_ends, z_scores.ravel()),
        features.offsets + NUM_STATISTICS * np.arange(len(features.offsets)),
    )

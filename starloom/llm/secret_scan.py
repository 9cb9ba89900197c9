"""Detect and redact secrets, using a random forest to filter out false positives.

A high-recall regex finds candidates. The forest is trained with MLlib and compiled to a single SQL
expression, so that a scan is one projection with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import string_literal
from starloom.llm.corpus import unique_column_name, stored
from starloom.llm.expressions import let, running_sums
from starloom.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    DICTIONARY,
    features,
)

REDACTION = "[SECRET]"

_FINDING_TEXT_COLUMNS = ("path", "before", "candidate", "after")
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over the feature array ``x``, with the feature dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self) -> str:
        """Build SQL for the fraction of trees that classify a finding as a secret."""
        vote_fraction = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return let(vote_fraction, x=features(self.dictionary))


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train a forest on at most ``max_findings`` distinct labelled findings, sampled by hash.

    ``findings`` has the text columns ``path``, ``before``, ``candidate`` and ``after``, and the
    label ``is_secret``. Null text is treated as empty and rows with null labels are dropped. With
    no training data, the forest classifies every candidate as a secret.
    """
    text_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in _FINDING_TEXT_COLUMNS
    ]
    labelled = findings.select(
        *text_columns, F.col("is_secret").cast("double").alias("label")
    ).dropna()
    sample = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    train_df = stored(
        sample.selectExpr("label", f"{features(dictionary)} AS x"), "findings"
    )
    if train_df.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=0,
    )
    model = classifier.fit(
        train_df.select("label", array_to_vector(F.col("x")).alias("features"))
    )
    nodes = _NODE.finditer(model.toDebugString)
    return SecretForest(
        tuple(_tree_sql(nodes) for _ in range(n_trees)), tuple(dictionary)
    )


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    """Consume one tree from a preorder node iterator and compile it to SQL."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return str(int(float(prediction)))
    return f"if(x[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: Column, min_score: float = 0.5
) -> DataFrame:
    """Add a ``findings`` column and a ``redacted`` copy of the text with secrets masked.

    Each finding has the candidate's ``start`` (zero-based) and ``end`` in code points, its
    ``score``, and ``is_secret`` (``score >= min_score``); it never contains the matched value.
    ``path`` identifies the text's source and may be null. Null text has no findings and stays null.
    Rows are scanned independently. Input columns are preserved, except that existing ``findings``
    and ``redacted`` columns are overwritten.
    """
    temp_col = unique_column_name(docs, "scan")
    inputs = F.struct(
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
    )
    # A long name like ``database_password`` is both a candidate and context for the next one.
    preceding_sql = "concat_ws('', get(gaps, i - 1), get(candidates, i - 1), gaps[i])"
    score_sql = let(
        f"if(candidate = {string_literal(REDACTION)}, 0, {forest.score()})",
        path=f"{temp_col}.path",
        before=f"right({preceding_sql}, {CONTEXT_CHARS})",
        after=f"left(gaps[i + 1], {CONTEXT_CHARS})",
    )
    result_sql = let(
        f"""named_struct(
            'findings', transform(scores, (score, i) -> named_struct(
                'start', ends[i] - length(candidates[i]), 'end', ends[i],
                'score', score, 'is_secret', score >= {min_score}
            )),
            'redacted', concat(gaps[0], concat_ws('', transform(scores, (score, i) -> concat(
                if(score >= {min_score}, {string_literal(REDACTION)}, candidates[i]), gaps[i + 1]
            ))))
        )""",
        whole=f"{temp_col}.text",
        candidates=f"regexp_extract_all(coalesce(whole, ''), {string_literal(CANDIDATE_PATTERN)}, 0)",
        gaps=f"if(size(candidates) = 0, array(whole), split(whole, {string_literal(CANDIDATE_PATTERN)}))",
        scores=f"transform(candidates, (candidate, i) -> {score_sql})",
        ends=running_sums(
            "transform(candidates, (found, i) -> length(gaps[i]) + length(found))"
        ),
    )
    # A generator (explode) is evaluated once per row, however often its fields are used downstream.
    scanned = docs.withColumn(temp_col, inputs).withColumn(
        temp_col, F.explode(F.array(F.expr(result_sql)))
    )
    output_columns = {name: F.col(temp_col)[name] for name in ("findings", "redacted")}
    return scanned.withColumns(output_columns).drop(temp_col)

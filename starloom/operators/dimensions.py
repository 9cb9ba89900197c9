"""Dimensional modelling: source integration, and surrogate key assignment and lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.joins import SizeEstimator, lookup_join, measure_rows
from starloom.operators.ordering import add_row_number
from starloom.sources.scratch import materialize


class DimensionLookup(NamedTuple):
    """Join specification for resolving a fact column to a dimension's surrogate key."""

    dimension: DataFrame
    fact_column: str
    natural_key: str
    surrogate_key: str
    measure: SizeEstimator = measure_rows


def lookup_attributes(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    cols: Sequence[str],
    estimator: SizeEstimator = measure_rows,
) -> DataFrame:
    """Left join ``cols`` from ``lookup``; ``on`` maps join keys in ``df`` to those in ``lookup``.

    Unmatched rows are kept, with nulls. A row with several matches is repeated for each.
    """
    keys = [F.col(right_key).alias(left_key) for left_key, right_key in on.items()]
    return lookup_join(df, lookup.select(*keys, *cols), list(on), estimator).select(
        *df.columns, *cols
    )


def integrate_sources(
    master: DataFrame, key: str, sources: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Enrich ``master`` with the attributes of ``sources``, each given with its join key."""
    for source, source_key in sources:
        attributes = [col for col in source.columns if col != source_key]
        master = lookup_attributes(master, source, {key: source_key}, attributes)
    return master


def coalesce_sources(
    df: DataFrame, output_col: str, cols: Sequence[str], unknown: str = UNKNOWN
) -> DataFrame:
    """Set ``output_col`` to the first of ``cols`` that is neither null nor ``unknown``."""
    candidates = [F.nullif(F.col(col), F.lit(unknown)) for col in cols]
    return df.withColumn(output_col, F.coalesce(*candidates, F.lit(unknown)))


def project_business_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in the mapping's order."""
    return df.select(*mapping).toDF(*mapping.values())


def assign_surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Prepend a gap-free surrogate key, starting at ``after + 1`` in the given order.

    The keyed rows are materialized, so every later use of the result sees the same keys.
    """
    return add_row_number(df, order_by, name).select(
        (F.col(name) + after).alias(name), *df.columns
    )


def resolve_surrogate_keys(
    fact: DataFrame, lookups: Iterable[DimensionLookup]
) -> DataFrame:
    """Replace each natural key with its dimension's surrogate key, or null if unmatched."""
    for spec in lookups:
        out_cols = [
            spec.surrogate_key if col == spec.fact_column else col
            for col in fact.columns
        ]
        on = {spec.fact_column: spec.natural_key}
        joined = lookup_attributes(
            fact, spec.dimension, on, [spec.surrogate_key], spec.measure
        )
        fact = joined.select(*out_cols)
    return fact


def upsert_dimension(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    natural_key: str,
    order_by: Sequence[str],
    high_water_mark: int = 0,
) -> DataFrame:
    """Upsert ``incoming`` into a dimension (SCD Type 1), preserving every surrogate ``key``.

    ``incoming`` has one row per natural key, matched to the existing row with the highest key.
    The added ``status`` is unchanged, updated, retired if absent from ``incoming``, or inserted for
    new members. New keys are assigned in the given order, above both the existing keys and
    ``high_water_mark``, the highest key ever assigned. Other existing rows, whose natural key is
    null or a duplicate, are kept with a null status for the facts that reference them.
    """
    attributes = F.struct(*incoming.columns)
    latest = (
        existing.dropna(subset=[natural_key])
        .groupBy(natural_key)
        .agg(F.max(key).alias(key))
    )
    updates = incoming.select(natural_key, attributes.alias("_new"))
    joined = materialize(latest.join(updates, natural_key, "full"), "members")

    old, new = F.col("_old"), F.col("_new")
    status = (
        F.when(new.isNull(), "retired")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    merged = (
        existing.select(key, attributes.alias("_old"))
        .join(joined, key, "left")
        .withColumn("status", F.when(F.isnotnull(natural_key), status))
        .withColumn("_new", F.coalesce(new, old))
        .select(key, "_new.*", "status")
    )
    max_key = existing.agg(F.greatest(F.max(key), F.lit(high_water_mark))).first()[0]
    new_members = joined.filter(F.isnull(key)).select("_new.*")
    inserted = assign_surrogate_key(new_members, key, order_by, after=max_key)
    return merged.unionByName(inserted.withColumn("status", F.lit("inserted")))

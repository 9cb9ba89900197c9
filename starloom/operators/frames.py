"""Helpers for creating, labelling and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend constant columns, such as the name of the source table."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    records = F.from_json(
        rows_json, ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))

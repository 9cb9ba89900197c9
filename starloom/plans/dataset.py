"""Common interface for reading job input, regardless of storage location or layer."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.cleansing import VERSIONED_TABLES, cleanse_table
from starloom.plans.loads import get_latest_load_time
from starloom.plans.schemas import (
    BRONZE_SCHEMAS,
    FEED_SCHEMAS,
    GOLD_SCHEMAS,
    SILVER_SCHEMAS,
    SNAPSHOT_TIME,
    column_names,
)
from starloom.plans.star import DerivedStar, Star, StoredStar
from starloom.session import run_concurrently, get_sized_session
from starloom.sources.files import Folder
from starloom.sources.layers import Layer, Snapshot, Warehouse
from starloom.sources.scratch import materialize


def _input_bytes(spark: SparkSession, source_dir: str) -> int:
    folder = Folder(spark, str(source_dir))
    source_bytes = sum(
        folder.size(f"{table}.parquet") for table in BRONZE_SCHEMAS | FEED_SCHEMAS
    )
    return source_bytes + Warehouse(spark, source_dir).largest_table_bytes()


@dataclass(frozen=True)
class Dataset:
    """The sales tables in a warehouse or a directory of ``NAME.parquet`` files.

    Stored warehouse tables are read from snapshots taken when the dataset is opened. Other tables
    are derived from the raw tables, whose files are listed once to keep all reads consistent.
    """

    spark: SparkSession
    source_dir: str
    as_of: datetime
    bronze: Snapshot
    silver: Snapshot
    gold: Snapshot
    _raw: dict[str, DataFrame] = field(default_factory=dict, init=False)
    _derived: dict[str, DataFrame] = field(default_factory=dict, init=False)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        as_of: datetime | None = None,
        sized: bool = True,
    ) -> Dataset:
        """Open the current contents of ``source_dir`` for a job with run time ``as_of``.

        ``as_of`` defaults to the warehouse's latest load time, falling back to ``SNAPSHOT_TIME``.
        With ``sized``, tables are read in a session tuned to the input size.
        """
        if sized:
            spark = get_sized_session(spark, _input_bytes(spark, source_dir))
        warehouse = Warehouse(spark, source_dir)
        bronze, silver, gold = map(
            Layer.snapshot, (warehouse.bronze, warehouse.silver, warehouse.gold)
        )
        as_of = (
            as_of
            or get_latest_load_time(silver)
            or get_latest_load_time(bronze)
            or SNAPSHOT_TIME
        )
        return cls(spark, source_dir, as_of, bronze, silver, gold)

    def raw(self, table: str) -> DataFrame:
        """Read a full extract or feed with its schema applied and no cleansing."""
        if table in self.bronze:
            return self.bronze.read(table)
        if table not in self._raw:
            reader = self.spark.read.schema((BRONZE_SCHEMAS | FEED_SCHEMAS)[table])
            self._raw[table] = reader.parquet(f"{self.source_dir}/{table}.parquet")
        return self._raw[table]

    def cleansed(self, table: str) -> DataFrame:
        """Return the business columns of a cleansed table."""
        if table in self._derived:
            return self._derived[table]
        if table in self.silver:
            return self.silver.read(table).select(*column_names(SILVER_SCHEMAS[table]))
        return self._derived.setdefault(
            table, cleanse_table(table, self.raw(table), self.as_of)
        )

    def with_cleansed(self, table: str, df: DataFrame) -> Dataset:
        """Return a copy of the dataset with one cleansed table replaced by ``df``."""
        dataset_copy = replace(self)
        dataset_copy._raw.update(self._raw)
        dataset_copy._derived.update(self._derived | {table: df})
        return dataset_copy

    def pin_cleansed(self) -> None:
        """Resolve all cleansed tables up front so that concurrent steps read the same data.

        Versioned tables that are not stored in silver are eagerly materialized once.
        """

        def pin_table(table: str) -> None:
            cleansed_df = self.cleansed(table)
            if table in VERSIONED_TABLES and table not in self.silver:
                self._derived[table] = materialize(cleansed_df, table)

        run_concurrently(
            self.spark, [partial(pin_table, table) for table in SILVER_SCHEMAS]
        )

    @cached_property
    def star(self) -> Star:
        """The star schema, read from gold if complete and otherwise derived from cleansed tables."""
        if self.gold.has_all(GOLD_SCHEMAS):
            return StoredStar(self.gold)
        return DerivedStar(self.spark, self.cleansed)

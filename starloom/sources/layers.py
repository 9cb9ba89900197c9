"""Warehouse layers: sets of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table's files before writing the new ones, so a failed job loses
the data, and two tables cannot be swapped atomically. Instead, every write here goes to a new
directory, and a small versioned manifest lists the parts of each table in the layer. Changes
become visible to readers only when the next manifest is created. Files are never modified or
deleted, and every read is a plain Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import quoted
from starloom.operators.conform import (
    REJECT_REASON_COLUMN,
    conform_schema,
    get_schema_ddl,
)
from starloom.operators.frames import create_literal_df, union_by_name
from starloom.operators.joins import get_plan_size_bytes, semi_join_keys, without_keys
from starloom.session import TASK_BYTES
from starloom.sources.files import Folder
from starloom.sources.scratch import scratch_path

# Maximum rows per file, which limits how much is rewritten when a single key changes.
PART_ROWS = 10_000_000
# Approximate size of a sales line in Parquet.
STORED_ROW_BYTES = 12

_commit_lock = Lock()


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the layer."""


class ConcurrentUpdateError(RuntimeError):
    """Raised when a concurrent update has already committed a change to the same table."""


def side_table_name(table: str, purpose: str) -> str:
    """Return the name of a side table, which is dropped along with its parent ``table``."""
    return f"{table}__{purpose}"


def parent_table_name(name: str) -> str:
    """Return the name of a side table's parent, or ``name`` itself for any other table."""
    return name.partition("__")[0]


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return side_table_name(table, "rejects")


def _get_write_dir(part: str) -> str:
    """Return the output directory of the write that produced ``part``."""
    return "/".join(part.split("/")[:2])


def _relative_part_path(uri: str, table: str) -> str:
    """Convert a data file's URI to a path relative to the layer."""
    path = unquote(uri)
    return path[path.rindex(f"/{table}/write=") + 1 :]


def _sort_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Use the source partition ID as the last sort key so that a skewed key can span several tasks.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *columns, "_origin"
    )
    return sorted_df.drop("_origin")


@dataclass(frozen=True)
class Table:
    """Manifest entry for a table. ``parts`` lists directories or files relative to the layer."""

    schema: str
    partition_by: Sequence[str] = ()
    purpose: str = ""
    # Columns added by schema evolution since the table was created; older parts lack them.
    added_columns: Sequence[str] = ()
    parts: Sequence[str] = ()
    rows: int = 0
    # Identifies the write that last changed the data.
    revision: str = ""

    def plus(self, write_dir: str, rows: int) -> Table:
        """Return this entry with ``write_dir`` and its row count added, unless it has no rows."""
        if not rows:
            return self
        return replace(
            self,
            parts=[*self.parts, write_dir],
            rows=self.rows + rows,
            revision=write_dir,
        )

    def widened_for(self, df: DataFrame) -> Table:
        """Return this entry with any new columns in ``df`` added to its schema."""
        new_columns_df = df.drop(*StructType.fromDDL(self.schema).names)
        if not new_columns_df.columns:
            return self
        added_columns = [*self.added_columns, *new_columns_df.columns]
        return replace(
            self,
            schema=f"{self.schema}, {get_schema_ddl(new_columns_df)}",
            added_columns=added_columns,
        )


class Snapshot:
    """A point-in-time view of a layer's tables and job progress metadata (``notes``)."""

    def __init__(self, layer: Layer):
        self.layer, self.spark = layer, layer.spark
        self.version, manifest = layer.read_manifest()
        self.tables = {
            name: Table(**entry) for name, entry in manifest["tables"].items()
        }
        self.notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def has_all(self, names: Iterable[str]) -> bool:
        """Return whether all the given tables exist."""
        return all(name in self for name in names)

    def read(self, name: str, if_missing: str | None = None) -> DataFrame:
        """Read a table. If ``if_missing`` gives a schema, a missing table is read as empty."""
        if name not in self and if_missing is None:
            raise TableNotFoundError(f"{self.layer.path} has no table {name}")
        return self._scan(name, self.tables.get(name) or Table(if_missing))

    def row_count(self, name: str) -> int:
        """Return the table's row count from the manifest, or 0 if it does not exist."""
        return self.tables[name].rows if name in self else 0

    def revision(self, name: str) -> str:
        """Return a token that changes with the table's data; empty if it has never had rows."""
        return self.tables[name].revision if name in self else ""

    def files(self, name: str) -> list[str]:
        """Return the table's data file paths, relative to the layer."""
        return sorted(
            _relative_part_path(uri, name) for uri in self.read(name).inputFiles()
        )

    def _scan(self, name: str, table: Table, *metadata_columns: str) -> DataFrame:
        if not table.parts:
            return create_literal_df(self.spark, [], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.layer.path}/{name}")
        df = reader.parquet(*[f"{self.layer.path}/{part}" for part in table.parts])
        return df.select(
            *map(quoted, StructType.fromDDL(table.schema).names), *metadata_columns
        )


class Update(Snapshot):
    """A transaction on a layer. Its changes are isolated until they are committed atomically."""

    def __init__(self, layer: Layer):
        super().__init__(layer)
        self._tables_before, self._notes_before = dict(self.tables), dict(self.notes)

    def drop(self, name: str) -> None:
        """Remove a table and its side tables from the manifest, if they exist."""
        for table_name in list(self.tables):
            if name in (table_name, parent_table_name(table_name)):
                del self.tables[table_name]

    def create(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        purpose: str = "",
    ) -> None:
        """Create an empty table, replacing any existing one regardless of its schema."""
        self.drop(name)
        self.tables[name] = Table(schema, partition_by, purpose)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, cast to the table's schema. A missing table is created from ``df``."""
        table = self.tables.get(name) or Table(get_schema_ddl(df))
        conformed_df = conform_schema(df, table.schema, optional=table.added_columns)
        write_dir, metrics = self._write(name, conformed_df, table.partition_by)
        self.tables[name] = table.plus(write_dir, metrics["rows"])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Recreate the table with the schema and rows of ``df`` (a full refresh)."""
        self.create(name, get_schema_ddl(df), partition_by)
        self.append(name, df)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's rows and add any new columns, keeping its definition and side tables."""
        evolved_table = self.tables[name].widened_for(df)
        self.tables[name] = replace(evolved_table, parts=(), rows=0, revision="")
        self.append(name, df)

    def append_screened(
        self, name: str, df: DataFrame, quarantine_columns: Sequence[str]
    ) -> None:
        """Append rows with a null reject reason to an unpartitioned table and quarantine the rest.

        The quarantine stores the reject reason and ``quarantine_columns``. One pass writes both.
        """
        table = self.tables[name]
        quarantine_name = quarantine_table_name(name)
        table_columns = StructType.fromDDL(table.schema).names
        is_rejected = F.isnotnull(REJECT_REASON_COLUMN)
        extra_columns = {
            col: F.when(is_rejected, F.col(col))
            for col in quarantine_columns
            if col not in table_columns
        }
        extra_columns["is_rejected"] = is_rejected
        flagged_df = df.withColumns(extra_columns)
        conformed_df = conform_schema(
            flagged_df,
            table.schema,
            [*extra_columns, REJECT_REASON_COLUMN],
            table.added_columns,
        )
        write_dir, metrics = self._write(
            name, conformed_df, ["is_rejected"], bad=F.count_if(is_rejected)
        )
        quarantine_table = self.tables.get(quarantine_name) or Table(
            get_schema_ddl(
                conformed_df.select(*quarantine_columns, REJECT_REASON_COLUMN)
            )
        )
        valid_count = metrics["rows"] - metrics["bad"]
        rejected_count = metrics["bad"]
        self.tables[name] = table.plus(f"{write_dir}/is_rejected=false", valid_count)
        self.tables[quarantine_name] = quarantine_table.plus(
            f"{write_dir}/is_rejected=true", rejected_count
        )

    def upsert(
        self, name: str, rows: DataFrame, keys: DataFrame, *delete_key_dfs: DataFrame
    ) -> None:
        """Replace all rows matching ``keys`` with ``rows``; keys with no new rows are deleted.

        ``keys`` must include every key in ``rows``, and ``rows`` may add new columns. Existing rows
        that match any DataFrame in ``delete_key_dfs`` on its columns are also deleted.

        Only files containing matched rows are rewritten (copy-on-write). New rows are sorted by key
        so that later changes to adjacent keys also touch few files. Retained rows are copied
        without a shuffle, unless there are too few to justify separate files.
        """
        table = self.tables[name] = self.tables.get(
            name, Table(get_schema_ddl(rows))
        ).widened_for(rows)
        key_dfs = [keys, *delete_key_dfs]
        affected_files = self._files_with(name, key_dfs)
        existing_df = self._scan(name, replace(table, parts=sorted(affected_files)))
        retained_df = (
            reduce(without_keys, key_dfs, existing_df)
            if affected_files
            else existing_df
        )
        sort_columns = [*table.partition_by, *keys.columns]
        if affected_files and get_plan_size_bytes(existing_df) > TASK_BYTES:
            merged_df = union_by_name(
                [retained_df, _sort_for_write(rows, sort_columns)]
            )
        else:
            merged_df = _sort_for_write(
                union_by_name([retained_df, rows]), sort_columns
            )
        merged_df = conform_schema(merged_df, table.schema)
        write_dir, metrics = self._write(name, merged_df, table.partition_by)
        if affected_files:
            affected_dirs = set(map(_get_write_dir, affected_files))
            parts = [
                part
                for part in table.parts
                if _get_write_dir(part) not in affected_dirs
            ]
            parts += [
                f
                for f in self.files(name)
                if _get_write_dir(f) in affected_dirs and f not in affected_files
            ]
            table = replace(
                table,
                parts=parts,
                rows=table.rows - existing_df.count(),
                revision=write_dir,
            )
        self.tables[name] = table.plus(write_dir, metrics["rows"])

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by appends or upserts into evenly sized files."""
        revision = self.revision(name)
        # Spark packs small files into one task. Avoiding a shuffle preserves key clustering.
        self.overwrite(name, self.read(name))
        self.tables[name] = replace(self.tables[name], revision=revision)

    def _files_with(self, name: str, key_dfs: Sequence[DataFrame]) -> set[str]:
        """Return the files that contain any of the keys, reading only the key columns."""
        if not self.tables[name].parts:
            return set()
        table_df = self._scan(name, self.tables[name], "_metadata")
        file_path = F.col("_metadata.file_path").alias("file")
        matched_files_df = union_by_name(
            semi_join_keys(table_df.select(*keys.columns, file_path), keys).select(
                "file"
            )
            for keys in key_dfs
        )
        return {
            _relative_part_path(row.file, name)
            for row in matched_files_df.distinct().collect()
        }

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **counts: Column,
    ) -> tuple[str, dict[str, int]]:
        write_dir = f"{name}/write=v{self.version}-{uuid4().hex}"
        observation = Observation()
        metrics = [
            count.alias(label)
            for label, count in {"rows": F.count("*"), **counts}.items()
        ]
        writer = df.observe(observation, *metrics).write.partitionBy(*partition_by)
        writer = writer.options(maxRecordsPerFile=PART_ROWS, compression="zstd")
        writer.parquet(f"{self.layer.path}/{write_dir}")
        return write_dir, observation.get

    def commit(self) -> None:
        """Commit all changes atomically, preserving concurrent commits to other tables."""
        base_tables = self._tables_before
        base_notes = self._notes_before
        all_tables = base_tables | self.tables
        changed_tables = [
            name
            for name in all_tables
            if base_tables.get(name) != self.tables.get(name)
        ]
        changed_notes = {
            key: note for key, note in self.notes.items() if base_notes.get(key) != note
        }
        if not changed_tables and not changed_notes:
            return
        with _commit_lock:
            latest = Snapshot(self.layer)
            for name in changed_tables:
                if latest.tables.pop(name, None) != base_tables.get(name):
                    raise ConcurrentUpdateError(
                        f"{name} in {self.layer.path} changed meanwhile"
                    )
                if name in self:
                    latest.tables[name] = self.tables[name]
            entries = {name: asdict(table) for name, table in latest.tables.items()}
            manifest = {"tables": entries, "notes": latest.notes | changed_notes}
            self.layer.write_manifest(latest.version + 1, manifest)


class Layer:
    """A directory of tables that supports concurrent readers and a single writer application."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, name: str):
        self.spark, self.name = spark, name
        self._folder = Folder(spark, f"{str(warehouse_dir).rstrip('/')}/{name}")
        self.path = self._folder.path

    def read_manifest(self) -> tuple[int, dict]:
        """Return the latest manifest's version and contents. A new layer is at version 0."""
        latest_file = self._folder.last_name("_manifests/*.json")
        if latest_file is None:
            return 0, {"tables": {}, "notes": {}}
        manifest = json.loads(self._folder.read_text(f"_manifests/{latest_file}"))
        return int(latest_file.removesuffix(".json")), manifest

    def write_manifest(self, version: int, manifest: dict) -> None:
        """Write the manifest for ``version``, which must not already exist."""
        self._folder.create_text(
            f"_manifests/{version:09}.json", json.dumps(manifest, indent=1)
        )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a multi-table transaction that commits on exit unless the block raises."""
        update = Update(self)
        yield update
        update.commit()

    def full_refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and return the stored result."""
        with self.update() as update:
            update.replace(name, df)
        return update.read(name)

    def compact(self) -> None:
        """Compact every table that spans more than one write directory."""
        for name, table in self.snapshot().tables.items():
            if len(set(map(_get_write_dir, table.parts))) > 1:
                with self.update() as update:
                    update.compact(name)

    def unused_paths(self) -> list[str]:
        """List directories and files not referenced by the latest manifest, for a retention job.

        Readers of older snapshots and in-progress updates may still be using them.
        """
        parts = {
            part for table in self.snapshot().tables.values() for part in table.parts
        }
        referenced_dirs = set(map(_get_write_dir, parts))
        write_dirs = [
            f"{table}/{dir_name}"
            for table in self._folder.names()
            for dir_name in self._folder.names(f"{table}/write=*")
        ]
        unreferenced_paths = [
            write_dir for write_dir in write_dirs if write_dir not in referenced_dirs
        ]
        for write_dir in sorted(
            {_get_write_dir(part) for part in parts if part.endswith(".parquet")}
        ):
            for file in self._folder.files(write_dir):
                if file.endswith(".parquet") and file not in parts:
                    unreferenced_paths += (
                        [] if file.rpartition("/")[0] in parts else [file]
                    )
        return [f"{self.path}/{path}" for path in unreferenced_paths]


class Warehouse:
    """The layers under a root directory, which defaults to a temporary scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "warehouse")
        self.bronze = Layer(spark, self.path, "bronze")
        self.silver = Layer(spark, self.path, "silver")
        self.gold = Layer(spark, self.path, "gold")
        self.quality = Layer(spark, self.path, "quality")
        self.audit = Layer(spark, self.path, "audit")
        # Data that cannot be recovered from extracts, kept apart from the layers a rebuild replaces.
        self.history = Layer(spark, self.path, "history")
        # Gold view definitions and the keys assigned for them.
        self.published = Layer(spark, self.path, "published")
        self.layers = tuple(
            layer for layer in vars(self).values() if isinstance(layer, Layer)
        )

    def largest_table_bytes(self) -> int:
        """Estimate the size of the largest bronze, silver or gold table from manifest row counts."""
        snapshots = map(Layer.snapshot, (self.bronze, self.silver, self.gold))
        row_counts = [
            table.rows for snapshot in snapshots for table in snapshot.tables.values()
        ]
        return max(row_counts, default=0) * STORED_ROW_BYTES

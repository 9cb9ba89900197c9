"""Layer load orchestration with per-table timing, audit logging and resumable runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame

from starloom.operators.frames import create_literal_df
from starloom.session import run_concurrently
from starloom.sources.layers import Layer, Snapshot, Update, Warehouse

AUDIT_TABLE = "loads"
AUDIT_SCHEMA = (
    "layer STRING, run_no INT, as_of TIMESTAMP_NTZ, table_name STRING, status STRING,"
    " row_count BIGINT, seconds DOUBLE, error STRING"
)

_PENDING_PREFIX = "pending:"

log = logging.getLogger(__name__)


class LoadRun:
    """Context manager that tracks one load of a layer and appends its outcome to the audit table.

    Writes one audit row per table, plus a run summary row with a null table name. A table's status
    is ``loaded``, ``failed``, ``not_run`` (skipped after another table failed), ``discarded``
    (written, but shared a commit with a failed table) or ``kept`` (loaded by the run being resumed).
    Exceptions are recorded and then propagated to the caller.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: Layer,
        tables: Iterable[str],
        as_of: datetime,
        resume: bool = False,
    ):
        self._audit = warehouse.audit
        self._layer = layer
        self._tables = list(tables)
        self._started = perf_counter()
        self._seconds: dict[str, float] = {}
        self._errors: dict[str, str] = {}
        with layer.update() as update:
            self.run_no = update.notes["run_no"] = update.notes.get("run_no", 0) + 1
            self._pending = get_pending_tables(update) if resume else []
            if not self._pending:
                self._pending = self._tables
                update.notes["as_of"] = as_of.isoformat()
                update.notes.update(
                    {_PENDING_PREFIX + table: True for table in self._tables}
                )
        # A resumed load reuses the original run time to match the tables already committed.
        self.as_of = get_latest_load_time(update)

    def __enter__(self) -> LoadRun:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        snapshot = self._layer.snapshot()
        table_rows = [
            {
                "table_name": table,
                "status": self._status(table, snapshot),
                "row_count": snapshot.row_count(table),
                "seconds": self._seconds.get(table),
                "error": self._errors.get(table),
            }
            for table in self._tables
        ]
        summary_row = {
            "status": "failed" if error else "loaded",
            "row_count": sum(row["row_count"] for row in table_rows),
            "seconds": perf_counter() - self._started,
            "error": _format_error(error) if error else None,
        }
        run_metadata = {
            "layer": self._layer.name,
            "run_no": self.run_no,
            "as_of": self.as_of,
        }
        audit_rows = [run_metadata | row for row in (*table_rows, summary_row)]
        with self._audit.update() as update:
            update.append(
                AUDIT_TABLE,
                create_literal_df(self._audit.spark, audit_rows, AUDIT_SCHEMA),
            )
        log.info(
            "%s: %s after %.1f s",
            self._layer.name,
            summary_row["status"],
            summary_row["seconds"],
        )

    def _status(self, table: str, layer: Snapshot) -> str:
        if table in self._errors:
            return "failed"
        if table not in self._pending:
            return "kept"
        if not layer.notes[_PENDING_PREFIX + table]:
            return "loaded"
        return "discarded" if table in self._seconds else "not_run"

    @contextmanager
    def step(self, update: Update, table: str) -> Iterator[None]:
        """Time one table's write. The table stays pending until ``update`` is committed."""
        start_time = perf_counter()
        try:
            yield
            update.notes[_PENDING_PREFIX + table] = False
        except Exception as error:
            self._errors[table] = _format_error(error)
            raise
        finally:
            self._seconds[table] = perf_counter() - start_time
            log.info("%s.%s took %.1f s", self._layer.name, table, self._seconds[table])

    def load_each(
        self, load_fn: Callable[[Update, str], None], max_workers: int | None = None
    ) -> None:
        """Load and commit each pending table independently, up to ``max_workers`` at a time.

        No new table loads start after a failure.
        """

        def load_table(table: str) -> None:
            if not self._errors:
                with self._layer.update() as update, self.step(update, table):
                    load_fn(update, table)

        tasks = [partial(load_table, table) for table in self._pending]
        run_concurrently(self._layer.spark, tasks, max_workers)


def _format_error(error: BaseException) -> str:
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"


def get_latest_load_time(layer: Snapshot) -> datetime | None:
    """Return the ``as_of`` time of the layer's latest load, or None if no load has started."""
    return (
        datetime.fromisoformat(layer.notes["as_of"]) if "as_of" in layer.notes else None
    )


def get_pending_tables(layer: Snapshot) -> list[str]:
    """Return the tables that the layer's latest load has not committed."""
    pending_keys = [
        key
        for key, is_set in layer.notes.items()
        if key.startswith(_PENDING_PREFIX) and is_set
    ]
    return [key.removeprefix(_PENDING_PREFIX) for key in pending_keys]


def read_audit(warehouse: Warehouse) -> DataFrame:
    """Read the load audit history for all layers."""
    return warehouse.audit.snapshot().read(AUDIT_TABLE, if_missing=AUDIT_SCHEMA)

"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.files import Folder
from starloom.sources.layers import Layer, Snapshot, Update


def reset_stream_progress(update: Update, table: str) -> None:
    """Assign a new checkpoint location so the table's stream restarts from the beginning."""
    update.notes[f"checkpoint:{table}"] = f"_streams/{table}-{uuid4().hex}"
    update.notes[f"last_batch:{table}"] = -1
    update.notes[f"streamed:{table}"] = ""


def has_only_streamed_rows(layer: Snapshot, table: str) -> bool:
    """Return True if no other job has modified the table since its stream last wrote to it."""
    return layer.revision(table) == layer.notes.get(f"streamed:{table}", "")


class TableSink:
    """An idempotent sink from one stream to a table, which is created with ``schema`` if missing.

    Each batch ID is committed together with the batch's changes, so a batch that Spark retries
    after a crash is skipped if it was already applied. Progress is tied to the table's lifetime:
    dropping the table restarts the stream from the beginning.
    """

    def __init__(self, layer: Layer, table: str, schema: str):
        self._layer = layer
        self._table = table
        self._last_batch = f"last_batch:{table}"
        checkpoint_key = f"checkpoint:{table}"
        with layer.update() as update:
            if table not in update or checkpoint_key not in update.notes:
                reset_stream_progress(update, table)
            if table not in update:
                update.create(table, schema)
        checkpoint = update.notes[checkpoint_key]
        has_commits = update.notes[self._last_batch] >= 0
        self._checkpoint = f"{layer.path}/{checkpoint}"
        if has_commits and not Folder(layer.spark, layer.path).exists(checkpoint):
            raise FileNotFoundError(
                f"the progress of {table} is gone from {self._checkpoint}"
            )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Update, DataFrame], None],
        interval: str | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query that applies each micro-batch to the layer.

        With a trigger ``interval``, such as ``"1 minute"``, the query keeps running; without one
        it processes the available data and stops.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._layer.update() as update:
                if batch_id > update.notes[self._last_batch]:
                    process_batch(update, batch_df)
                    update.notes[self._last_batch] = batch_id
                    update.notes[f"streamed:{self._table}"] = update.revision(
                        self._table
                    )
                else:
                    # Stateful operators save their state only if the batch is computed.
                    batch_df.write.format("noop").mode("append").save()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self._checkpoint)
        )

"""Backfill a streaming job's target table by replaying stored tables through the job."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.extracts import read_line_stream
from starloom.sources.files import Folder
from starloom.sources.landing import write_extract_files
from starloom.sources.layers import Layer
from starloom.streaming.sinks import reset_stream_progress, has_only_streamed_rows

NUM_REPLAY_BATCHES = 3
# Cap the micro-batch size in bytes so that a restart reprocesses little of a backlog.
BATCH_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` or its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **BATCH_OPTIONS
    )
    return reader.parquet(path)


class ReplayConflictError(RuntimeError):
    """Raised when continuing a replay would mix its rows with other data or skip some of them."""


def _compute_checksum(rows: DataFrame) -> str:
    hashes = F.xxhash64("*", *map(F.isnull, rows.columns)).cast("decimal(28, 0)")
    return str(tuple(rows.agg(F.count("*"), F.sum(hashes).cast("string")).first()))


class Replay:
    """Replays tables into stream input directories in a few batches, ignoring event-time order.

    An interrupted replay resumes where it stopped, and rerunning a finished one is a no-op. If
    ``table`` holds rows from another job or from different ``sources``, ``ReplayConflictError`` is
    raised unless ``restart`` is set, which empties the table first.
    """

    def __init__(
        self, layer: Layer, table: str, sources: list[DataFrame], restart: bool = False
    ):
        folder_key = f"replay_folder:{table}"
        sources_key = f"replay_sources:{table}"
        checksums = list(map(_compute_checksum, sources))
        with layer.update() as update:
            owns_table = folder_key in update.notes and has_only_streamed_rows(
                update, table
            )
            if restart or not owns_table or update.notes[sources_key] != checksums:
                if update.row_count(table) and not restart:
                    writer = (
                        "a replay of other source rows" if owns_table else "another job"
                    )
                    raise ReplayConflictError(
                        f"{layer.name}.{table} holds rows from {writer};"
                        " pass restart=True to empty it and replay from the start"
                    )
                update.drop(table)
                reset_stream_progress(update, table)
                update.notes |= {
                    folder_key: f"_replays/{table}-{uuid4().hex}",
                    sources_key: checksums,
                }
        self._spark = layer.spark
        self._path = f"{layer.path}/{update.notes[folder_key]}"
        self._feeds: list[Folder] = []

    def _prepare(self, write: Callable[[str], None]) -> str:
        feed = Folder(self._spark, f"{self._path}/feed-{len(self._feeds)}")
        self._feeds.append(feed)
        if not feed.exists("waiting"):
            staging_dir = f"draft-{uuid4().hex}"
            write(f"{feed.path}/{staging_dir}")
            feed.rename(staging_dir, "waiting")
        feed.make("inbox")
        return f"{feed.path}/inbox"

    def rows(self, table: DataFrame, schema: str) -> DataFrame:
        """Stage the rows of ``table`` for replay and return the stream that reads them."""
        batched_df = table.withColumn(
            "delivery", F.pmod(F.xxhash64("*"), F.lit(NUM_REPLAY_BATCHES))
        )
        input_dir = self._prepare(batched_df.write.partitionBy("delivery").parquet)
        return read_parquet_stream(self._spark, input_dir, schema)

    def files(self, lines: DataFrame) -> DataFrame:
        """Stage archived lines as complete CSV files and return the stream that reads them."""
        batched_df = lines.withColumn(
            "delivery", F.pmod("file_id", F.lit(NUM_REPLAY_BATCHES))
        )
        input_dir = self._prepare(
            lambda path: write_extract_files(batched_df, path, by=["delivery"])
        )
        return read_line_stream(self._spark, input_dir, **BATCH_OPTIONS)

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Publish each batch, then run the query from its checkpoint until it terminates."""
        for batch_index in range(NUM_REPLAY_BATCHES):
            partition_dir = f"delivery={batch_index}"
            for feed in self._feeds:
                if feed.exists(f"waiting/{partition_dir}"):
                    feed.rename(f"waiting/{partition_dir}", f"inbox/{partition_dir}")
            start_query().awaitTermination()

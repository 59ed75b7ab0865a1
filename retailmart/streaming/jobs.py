"""Shared building blocks for streaming jobs: file sources, checkpoints and sinks.

An inbox has the same layout as a source folder. New files arrive in ``INBOX/TABLE.parquet/``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailmart.operators.frames import transient
from retailmart.session import defaults
from retailmart.sinks.partitioned import Combine, PartitionedTable
from retailmart.sinks.snapshots import read_snapshots
from retailmart.sources.schemas import get_table_schema
from retailmart.sources.tables import Source, Tables, open_tables, table_path
from retailmart.storage import child_path, read_file

# Process a backlog in micro-batches of this size, which bounds the data per key in each batch.
BATCH_BYTES = 16 * 1024**3

# Use RocksDB: late data is never dropped, so join and deduplication state outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_start_lock = Lock()


class CheckpointError(RuntimeError):
    """Raised when a table or its checkpoint is lost, so resuming would skip or double-count rows."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a function to read its output."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process the files that arrived since the job last ran, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that processes new files every ``interval``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query with the state store defaults, which it captures at startup."""
        with _start_lock, defaults(self.spark, STATE_SETTINGS):
            return self.writer.trigger(**trigger).start()


def with_streams(
    spark: SparkSession,
    source: Source,
    inbox: str,
    *streaming_tables: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> Tables:
    """Open the tables of ``source``, reading ``streaming_tables`` as streams from the inbox."""

    def read_stream(table: str) -> DataFrame:
        reader = spark.readStream.schema(get_table_schema(table))
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(table_path(inbox, table))

    return open_tables(spark, source).replacing(
        **{table: read_stream(table) for table in streaming_tables}
    )


def first_of_each(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, keeping the first row however late a duplicate arrives.

    Streaming deduplication has no map-side reduction, so all duplicates of a row would be shuffled
    to one task. To limit skew, each input task first deduplicates within its Arrow batches.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(key_columns)


def build_checkpointed_writer(
    rows: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints next to its output table, so the two stay together."""
    return rows.writeStream.option("checkpointLocation", _checkpoint_path(output, name))


def build_append_job(rows: DataFrame, output: str, name: str) -> StreamJob:
    """Build a job that appends each row exactly once to a Parquet table partitioned by tenant."""
    spark = rows.sparkSession
    folder = child_path(output, name)
    writer = (
        build_checkpointed_writer(rows, output, name)
        .format("parquet")
        .option("path", folder)
    )
    return StreamJob(
        spark,
        writer.partitionBy("tenant"),
        lambda: read_snapshots(spark, folder, rows.schema),
    )


def build_upsert_job(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    combine: Combine,
    partition: Column,
    output: str,
    name: str,
) -> StreamJob:
    """Build a job that aggregates each micro-batch and upserts it by ``keys`` using ``combine``.

    Aggregates that any late row may change can never be evicted from a state store, so the table is
    the only state. The batch ID is committed with the data, and a replayed batch is skipped.
    """
    spark = rows.sparkSession
    table = PartitionedTable(
        spark, child_path(output, name), aggregate(rows).schema, partition
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_file(spark, child_path(_checkpoint_path(output, name), "metadata"))
        )["id"]
        last_commit = table.last_commit().notes or {"stream": query_id, "batch": -1}
        if last_commit["stream"] != query_id or batch_id - last_commit["batch"] not in (
            0,
            1,
        ):
            raise CheckpointError(f"{table.path} does not belong with its checkpoint")
        # Fully consume even a skipped batch, so upstream stateful operators commit their state.
        with transient(aggregate(batch_df), spark) as changes:
            if batch_id > last_commit["batch"]:
                table.merge(changes, keys, combine, stream=query_id, batch=batch_id)

    return StreamJob(
        spark,
        build_checkpointed_writer(rows, output, name).foreachBatch(upsert_batch),
        table.read,
    )


def _checkpoint_path(output: str, name: str) -> str:
    return child_path(output, f"{name}.checkpoint")

"""Helpers for reading file streams and running streaming queries over all available input.

Each query stores its checkpoint in its target table's folder, so the two stay in sync. Rerunning a job
resumes from that checkpoint.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripyard.errors import SourceError
from tripyard.session import scoped_settings
from tripyard.sinks.catalog import resolve_backing_table
from tripyard.sinks.lake import LakeTable, PartitionedTable
from tripyard.sinks.snapshots import list_snapshots, stream_snapshot
from tripyard.storage import Storage, escape_glob

MAX_FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest one, which could skip late deliveries.
UNLIMITED_FILE_AGE = "36500d"

# RocksDB keeps state on executor disks instead of the heap. Changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session's settings when it starts, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream, with up to ``max_files`` files per micro-batch."""
    storage = Storage(spark)
    pattern = escape_glob(source.rstrip("/"))
    if not storage.exists(source):
        raise SourceError(f"{source} does not exist")
    if not storage.is_folder(source):
        # The file source treats a plain path as a folder, so use a glob pattern to match a single file.
        folder, _, file_name = pattern.rpartition("/")
        pattern = f"{folder or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=max_files
    )
    return reader.parquet(pattern)


def run_available_now(
    writer: DataStreamWriter,
    table: LakeTable | PartitionedTable,
    large_state: bool = False,
) -> None:
    """Run the query with the ``availableNow`` trigger and block until all available input is processed."""
    query_writer = writer.option(
        "checkpointLocation", f"{table.folder}/_checkpoint"
    ).trigger(availableNow=True)
    with _QUERY_START_LOCK, scoped_settings(
        table.spark, LARGE_STATE_SETTINGS if large_state else {}
    ):
        query = query_writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream_df: DataFrame, table: LakeTable) -> None:
    """Append a stream to a table exactly once, using the commit log of Spark's file sink."""
    location = stream_snapshot(table.spark, table.folder).path
    table.lake.register(table.name, location, stream_df.schema)
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", location), table
    )
    table.spark.catalog.refreshTable(resolve_backing_table(table.spark, table.name))


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across replays and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"batch{batch_id}_{query_id[:8]}"


def apply_batches_once(
    stream_df: DataFrame,
    table: LakeTable | PartitionedTable,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``write_batch(batch_df, label)`` for each micro-batch of a stateless stream, skipping committed batches.

    The callback must write one snapshot with that label. Spark replays a batch if the query stopped
    before checkpointing it as complete, and the label shows whether the table already contains it.
    Only batches from an earlier run can be replayed, so the labels are listed once at startup.
    """
    committed_labels = {
        snapshot.label for snapshot in list_snapshots(table.spark, table.folder)
    }

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        if label not in committed_labels:
            write_batch(batch_df, label)

    run_available_now(stream_df.writeStream.foreachBatch(write_if_uncommitted), table)

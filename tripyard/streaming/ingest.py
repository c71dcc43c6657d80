"""Incremental ingestion of CSV deliveries from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripyard.datasets import TEXT, get_dataset, build_schema
from tripyard.errors import SourceError, require_settings
from tripyard.jobs.loading import LoadReport, LoadTimer
from tripyard.sinks.lake import Lake, PartitionedTable
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import read_delivery
from tripyard.storage import Storage, escape_glob
from tripyard.streaming.runner import (
    UNLIMITED_FILE_AGE,
    MAX_FILES_PER_BATCH,
    apply_batches_once,
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def arrivals_table(
    lake: Lake, kind: str, table_name: str | None = None
) -> PartitionedTable:
    """Return the target table of :func:`ingest_arrivals`, which has one ``load_batch`` partition per micro-batch."""
    return lake.partitioned_table(table_name or get_dataset(kind).table, "load_batch")


def ingest_arrivals(
    spark: SparkSession,
    kind: str,
    folder: str,
    lake: Lake,
    table_name: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> list[LoadReport]:
    """Load the unprocessed plain and gzipped CSV files under ``folder`` and return one report per micro-batch.

    Files must appear atomically, for example through a rename. The stream only tracks their paths, at
    most ``max_files`` per micro-batch. Their contents go through the regular batch reader, so a large
    file is still split across tasks. A rejected file is logged and does not stop the stream.
    """
    require_settings(kind=kind, folder=folder, lake=lake)
    schema = get_dataset(kind).schema
    if not Storage(spark).is_folder(folder):
        raise SourceError(f"{folder} is not a folder")
    target = arrivals_table(lake, kind, table_name)
    target.open(
        StructType(
            [*build_schema(file_name=TEXT), *schema, *build_schema(load_batch=TEXT)]
        )
    )
    reports = []

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        timer = LoadTimer()
        if paths := [escape_glob(path) for (path,) in batch_df.collect()]:
            scan = scan_csv(read_delivery(spark, paths, base=folder), schema)
            records_df = scan.rows().selectExpr("*", f"'{label}' AS load_batch")
            reports.append(
                timer.finish(
                    target, target.replace_partitions(records_df, label), scan.files
                )
            )

    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(escape_glob(folder))
    )
    apply_batches_once(files_df.select("path"), target, ingest_batch)
    return reports

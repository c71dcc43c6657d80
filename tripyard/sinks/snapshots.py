"""Atomic overwrites of Parquet datasets using versioned snapshots.

Spark's overwrite mode deletes the old files first, so a failed write loses the dataset. Instead, each
write goes to a new versioned subdirectory and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is ever deleted, so in-flight queries on older snapshots can finish.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from tripyard.errors import SPARK_ERRORS, SettingsError, SourceError
from tripyard.functions.sql import aliased_columns
from tripyard.storage import Storage, escape_glob

# About 200 MB of trip records.
MAX_FILE_ROWS = 10_000_000

# About a million trip records. Row groups set the granularity of input splits and data skipping.
ROW_GROUP_BYTES = 16 * 2**20

# Label for a snapshot that contains the entire dataset rather than a subset of its partitions.
FULL = "full"

# Label for a snapshot that a streaming query appends files to.
STREAM = "stream"

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/v(?P<number>\d+)-(?P<label>\w+)-[0-9a-f]+)/_SUCCESS"
)


@dataclass(frozen=True)
class Snapshot:
    path: str
    number: int
    label: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def list_snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """List a dataset's committed snapshots, oldest first."""
    markers = (
        _SUCCESS_MARKER_PATTERN.fullmatch(entry.path)
        for entry in Storage(spark).find(folder, "v*/_SUCCESS")
    )
    return [
        Snapshot(marker["path"], int(marker["number"]), marker["label"])
        for marker in markers
        if marker
    ]


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer a dataset's partition columns from its directory names."""
    storage, columns = Storage(spark), []
    while entries := storage.find(
        folder, "/".join(["v*", *["*=*"] * (len(columns) + 1)])
    ):
        columns.append(entries[-1].path.rsplit("/", 1)[-1].partition("=")[0])
    return columns


def write_snapshot(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    label: str = FULL,
    max_file_rows: int = MAX_FILE_ROWS,
    extra_files: Iterable[tuple[str, bytes]] = (),
) -> tuple[Snapshot, int]:
    """Write the dataset's next snapshot, including any small ``extra_files``, and return it with its row count."""
    storage = Storage(frame.sparkSession)
    version = _allocate_snapshot_number(frame.sparkSession, folder)
    path = f"{storage.qualify(folder)}/v{version:08d}-{label}-{uuid.uuid4().hex[:8]}"
    for name, content in extra_files:
        storage.write(f"{path}/{name}", content)
    observation = Observation()
    (
        frame.observe(observation, *aliased_columns(rows="count(*)"))
        .write.partitionBy(*partition_by)
        .option("maxRecordsPerFile", max_file_rows)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, mode="append")
    )
    return Snapshot(path, version, label), observation.get["rows"]


def _allocate_snapshot_number(spark: SparkSession, folder: str) -> int:
    """Allocate the next snapshot number. A counter file stores the last one to avoid listing all snapshots."""
    storage = Storage(spark)
    counter_path = f"{folder}/_last_number"
    try:
        last_version = (
            int(storage.read(counter_path)) if storage.exists(counter_path) else None
        )
    except (ValueError, *SPARK_ERRORS):
        last_version = None
    if last_version is None:
        last_version = max(
            (snapshot.number for snapshot in list_snapshots(spark, folder)), default=0
        )
    storage.write(counter_path, str(last_version + 1).encode())
    return last_version + 1


def stream_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Get or create the single snapshot that a streaming query appends to.

    Spark reads only the files in the stream's commit log, so the directory cannot be shared with batch writes.
    """
    snapshot = Snapshot(
        f"{Storage(spark).qualify(folder)}/v00000001-{STREAM}-0", 1, STREAM
    )
    existing = list_snapshots(spark, folder)
    if not existing:
        Storage(spark).touch(f"{snapshot.path}/_SUCCESS")
    elif existing != [snapshot]:
        raise SettingsError(
            f"{folder} was written by a batch job, so a stream cannot append to it"
        )
    return snapshot


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of a dataset that is only written by full overwrites."""
    snapshots = list_snapshots(spark, folder)
    if not snapshots:
        raise SourceError(f"{folder} holds no complete snapshot")
    if snapshots[-1].label != FULL:
        raise SourceError(
            f"{folder} is updated in parts; read it as a table of its lake"
        )
    return spark.read.parquet(escape_glob(snapshots[-1].path), mergeSchema=True)

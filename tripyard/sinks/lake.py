"""Lake tables: Parquet snapshots under a root directory, registered as external tables in one catalog database.

The files are the source of truth; the catalog only points to them. If a table is missing from the
session's catalog, or a previous run stopped between writing and registering, it is recovered from its directory.
A table supports concurrent readers, but only one writer at a time.
"""

import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tripyard.datasets import TEXT
from tripyard.errors import SettingsError, SourceError, require_settings
from tripyard.functions.sql import aliased_columns
from tripyard.operators.unions import conform_to_schema, empty_frame
from tripyard.sinks import catalog
from tripyard.sinks.base import validate_name, create_table_statement
from tripyard.sinks.snapshots import (
    FULL,
    MAX_FILE_ROWS,
    STREAM,
    Snapshot,
    list_snapshots,
    partition_columns,
    write_snapshot,
)
from tripyard.storage import Storage, escape_glob
from tripyard.workspace import scratch_folder

# Subdirectories of the lake root: RAW holds published datasets, TABLES holds all other tables.
RAW, TABLES = "raw", "tables"

# Tombstone file. In a snapshot's top-level partition directory, it invalidates that partition in all earlier snapshots.
_CLEARED = "_cleared"


class Lake:
    """A root directory and the catalog database for its tables. The database is created on the first write."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        require_settings(lake_root=root, database=database)
        self.spark = spark
        self.root = Storage(spark).qualify(root)
        self.database = validate_name(database)

    def table(self, name: str, area: str = TABLES) -> "LakeTable":
        """Return the table stored under ``<root>/<area>/<name>``."""
        return LakeTable(
            self, f"{self.database}.{validate_name(name)}", f"{self.root}/{area}/{name}"
        )

    def partitioned_table(self, name: str, *partition_by: str) -> "PartitionedTable":
        """Return a table partitioned by the given columns, which must be non-null strings."""
        folder = f"{self.root}/{TABLES}/{name}"
        return PartitionedTable(
            self, f"{self.database}.{validate_name(name)}", folder, partition_by
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, first registering it from its files if it is not in the catalog."""
        table = self.table(name)
        if self.spark.catalog.tableExists(table.name):
            return table.read()
        if partition_by := partition_columns(self.spark, table.folder):
            return self.partitioned_table(name, *partition_by).open(StructType())
        if table.recover() or self.table(name, RAW).recover():
            return table.read()
        raise SourceError(f"the lake at {self.root} has no table {name}")

    def superseded(self, name: str) -> list[str]:
        """List the directories that table ``name`` no longer references, for any table type."""
        if partition_by := partition_columns(self.spark, self.table(name).folder):
            return self.partitioned_table(name, *partition_by).superseded()
        return self.table(name).superseded() + self.table(name, RAW).superseded()

    def register(
        self,
        table: str,
        location: str,
        schema: StructType | None = None,
        **partitioning,
    ) -> None:
        """Register ``table`` as an external Parquet table; see :func:`tripyard.sinks.catalog.register_external`."""
        catalog.create_database(self.spark, self.database, f"{self.root}/managed")
        catalog.register_external(
            self.spark,
            table,
            Storage(self.spark).qualify(location),
            schema,
            **partitioning,
        )


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in shared scratch space."""
    return Lake(
        spark, scratch_folder(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}"
    )


class LakeTable:
    """An unpartitioned table that supports full overwrites and appends. See :class:`tripyard.sinks.base.Table`."""

    def __init__(self, lake: Lake, name: str, folder: str):
        self.lake = lake
        self.name = name
        self.folder = folder
        self.spark = lake.spark

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def open(self, schema: StructType) -> DataFrame:
        if not self._exists():
            self.replace(empty_frame(self.spark, schema))
        return self.read()

    def replace(self, frame: DataFrame, label: str = FULL) -> int:
        snapshot, row_count = write_snapshot(frame, self.folder, label=label)
        self.lake.register(self.name, snapshot.path, frame.schema)
        return row_count

    def append(self, frame: DataFrame) -> int:
        if not self._exists():
            return self.replace(frame)
        if [snapshot.label for snapshot in list_snapshots(self.spark, self.folder)] == [
            STREAM
        ]:
            raise SettingsError(
                f"{self.name} is read by a stream's commit log, which would hide appended rows"
            )
        catalog.add_missing_columns(self.spark, self.name, frame.schema)
        backing_table = catalog.resolve_backing_table(self.spark, self.name)
        observation = Observation()
        conformed_df = conform_to_schema(frame, self.spark.table(backing_table).schema)
        conformed_df.observe(
            observation, *aliased_columns(rows="count(*)")
        ).write.insertInto(backing_table)
        return observation.get["rows"]

    def definition(self, schema: StructType) -> str:
        return create_table_statement(self.name.partition(".")[2], schema)

    def recover(self) -> bool:
        """Point the catalog at the latest committed snapshot and return whether one exists."""
        snapshots = list_snapshots(self.spark, self.folder)
        if snapshots and not (
            catalog.get_table_location(self.spark, self.name) or ""
        ).endswith(snapshots[-1].name):
            self.lake.register(self.name, snapshots[-1].path)
        return bool(snapshots)

    def superseded(self) -> list[str]:
        """List the directories the table no longer references. They are safe to delete once older queries finish."""
        return [
            snapshot.path for snapshot in list_snapshots(self.spark, self.folder)[:-1]
        ]

    def _exists(self) -> bool:
        return self.recover() or self.spark.catalog.tableExists(self.name)


class PartitionedTable:
    """A table that supports per-partition overwrites. Each partition is read from the latest snapshot containing it."""

    def __init__(self, lake: Lake, name: str, folder: str, partition_by: Sequence[str]):
        self.lake = lake
        self.name = name
        self.folder = folder
        self.partition_by = list(partition_by)
        self.spark = lake.spark
        self._registered: dict[str, str] | None = None

    def read(self) -> DataFrame:
        """Read the table, restoring the empty-string partition values that Spark writes to the null partition."""
        return self.spark.table(self.name).fillna("", self.partition_by)

    def open(self, schema: StructType) -> DataFrame:
        """Sync the catalog with the table's files and read the table, creating it empty if it does not exist."""
        if self._registered is None:
            snapshots = list_snapshots(self.spark, self.folder)
            partitions = self._current_partitions(snapshots)
            # The table location identifies the last snapshot registered in the catalog.
            if not (
                snapshots
                and (catalog.get_table_location(self.spark, self.name) or "").endswith(
                    snapshots[-1].name
                )
            ):
                location = snapshots[-1].path if snapshots else self.folder
                self._register(
                    self._stored_schema(partitions) if partitions else schema,
                    location,
                    partitions,
                )
            self._registered = partitions
        return self.read()

    def replace(self, frame: DataFrame, max_file_rows: int = MAX_FILE_ROWS) -> int:
        """Overwrite all rows and the schema. A failure leaves the table unchanged."""
        self._registered = None
        snapshot, row_count = write_snapshot(
            frame, self.folder, self.partition_by, FULL, max_file_rows
        )
        self._register(frame.schema, snapshot.path, self._partitions_of(snapshot))
        return row_count

    def replace_partitions(
        self, frame: DataFrame, label: str = "partial", clear: Iterable[str] = ()
    ) -> int:
        """Overwrite or add the partitions present in ``frame``, leaving other partitions' files untouched.

        ``clear`` lists values of the first partition column whose existing rows are all removed in the same commit.
        """
        self.open(frame.schema)
        catalog.add_missing_columns(self.spark, self.name, frame.schema)
        old_partitions, self._registered = self._registered, None
        tombstones = self._clearing_files(frame, clear)
        snapshot, row_count = write_snapshot(
            frame, self.folder, self.partition_by, label, extra_files=tombstones
        )
        new_partitions = self._updated(old_partitions, snapshot)
        if old_partitions.items() <= new_partitions.items():
            catalog.set_table_location(
                self.spark,
                self.name,
                snapshot.path,
                dict(new_partitions.items() - old_partitions.items()),
            )
            self._registered = new_partitions
        else:
            self._register(self.read().schema, snapshot.path, new_partitions)
        return row_count

    def superseded(self) -> list[str]:
        """List the directories the table no longer references. They are safe to delete once older queries finish."""
        snapshots = list_snapshots(self.spark, self.folder)
        all_paths = {
            path
            for snapshot in snapshots
            for path in self._partitions_of(snapshot).values()
        }
        return sorted(all_paths - set(self._current_partitions(snapshots).values()))

    def _clearing_files(
        self, frame: DataFrame, values: Iterable[str]
    ) -> Iterator[tuple[str, bytes]]:
        """Yield a tombstone per value: an empty Parquet file for a leaf partition, or a marker file for a parent."""
        storage = Storage(self.spark)
        empty_parquet = io.BytesIO()
        for value in values:
            folder = storage.partition_folder(self.partition_by[0], value)
            if len(self.partition_by) > 1:
                yield f"{folder}/{_CLEARED}", b""
                continue
            if not empty_parquet.tell():
                pq.write_table(
                    to_arrow_schema(
                        frame.drop(*self.partition_by).schema
                    ).empty_table(),
                    empty_parquet,
                )
            yield f"{folder}/part-empty.parquet", empty_parquet.getvalue()

    def _current_partitions(self, snapshots: list[Snapshot]) -> dict[str, str]:
        last_full_index = max(
            (i for i, snapshot in enumerate(snapshots) if snapshot.label == FULL),
            default=0,
        )
        return reduce(self._updated, snapshots[last_full_index:], {})

    def _updated(
        self, partitions: dict[str, str], snapshot: Snapshot
    ) -> dict[str, str]:
        tombstones = (
            Storage(self.spark).find(snapshot.path, f"*=*/{_CLEARED}")
            if len(self.partition_by) > 1
            else []
        )
        cleared = {tombstone.path.split("/")[-2] for tombstone in tombstones}
        retained = {
            name: path
            for name, path in partitions.items()
            if name.partition("/")[0] not in cleared
        }
        return retained | self._partitions_of(snapshot)

    def _partitions_of(self, snapshot: Snapshot) -> dict[str, str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        paths = [
            entry.path for entry in Storage(self.spark).find(snapshot.path, pattern)
        ]
        return {
            "/".join(path.split("/")[-len(self.partition_by) :]): path for path in paths
        }

    def _stored_schema(self, partitions: dict[str, str]) -> StructType:
        paths = map(escape_glob, partitions.values())
        data_schema = self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
        return StructType(
            [*data_schema, *(StructField(column, TEXT) for column in self.partition_by)]
        )

    def _register(
        self, schema: StructType, location: str, partitions: dict[str, str]
    ) -> None:
        self.lake.register(
            self.name,
            location,
            schema,
            partition_by=self.partition_by,
            partitions=partitions,
        )
        self._registered = partitions

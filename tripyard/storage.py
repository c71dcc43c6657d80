"""File system operations missing from the PySpark API, for any storage that Spark can read."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder returned by a listing. ``modified`` is in seconds since the epoch."""

    path: str
    modified: float


@dataclass(frozen=True)
class ListedFile:
    """A file's escaped ``uri`` and size. ``hidden`` is true if it or a parent folder starts with ``_`` or ``.``."""

    uri: str
    size: int
    hidden: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop FileSystem API that uses the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including the scheme."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        file_system, hadoop_path = self._resolve(path)
        return file_system.isDirectory(hadoop_path)

    def find(self, folder: str, pattern: str) -> list[Entry]:
        """Return the entries under ``folder`` that match a glob pattern, sorted by path."""
        file_system, hadoop_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        statuses = file_system.globStatus(hadoop_path) or []
        entries = [
            Entry(status.getPath().toString(), status.getModificationTime() / 1000)
            for status in statuses
        ]
        return sorted(entries, key=lambda entry: entry.path)

    def parquet_schema(self, uri: str) -> str:
        """Return a file's native Parquet schema, which is more detailed than its Spark schema."""
        parquet = self._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(
            self._path_class(self._jvm.java.net.URI(uri)), self._settings
        )
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def walk(self, pattern: str) -> Iterator[ListedFile]:
        """Recursively list the files at or under a glob pattern's matches, including hidden files that Spark skips."""
        file_system, hadoop_path = self._resolve(pattern)

        def list_files(
            statuses: Iterable, parent_hidden: bool, is_root: bool
        ) -> Iterator[ListedFile]:
            for status in statuses:
                path = status.getPath()
                is_hidden = parent_hidden or path.getName().startswith(("_", "."))
                if status.isDirectory():
                    yield from list_files(
                        file_system.listStatus(path),
                        is_hidden and not is_root,
                        is_root=False,
                    )
                else:
                    yield ListedFile(
                        path.toUri().toString(), status.getLen(), is_hidden
                    )

        return list_files(
            file_system.globStatus(hadoop_path) or [], parent_hidden=False, is_root=True
        )

    def partition_folder(self, column: str, value: str) -> str:
        """Return the folder name that Spark uses for a partition value."""
        catalog_utils = (
            self._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return catalog_utils.getPartitionPathString(column, value)

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        file_system, hadoop_path = self._resolve(path)
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Write a small file. Its modification time comes from the storage system's clock."""
        file_system, hadoop_path = self._resolve(path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(content)

    def touch(self, path: str) -> None:
        self.write(path, b"")

    @contextmanager
    def temporary_path(self, folder: str) -> Iterator[str]:
        """Yield a unique path in ``folder`` and delete it recursively on exit."""
        path = f"{self.qualify(folder)}/{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            file_system, hadoop_path = self._resolve(path)
            file_system.delete(hadoop_path, True)

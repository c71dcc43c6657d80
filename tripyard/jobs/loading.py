"""Write DataFrames to tables and report load metrics."""

import logging
import time
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from tripyard.functions.sql import literal
from tripyard.functions.values import nan_to_null
from tripyard.sinks.base import Table
from tripyard.sources.csv_scan import CsvScan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """A load's target table, row count and duration. For CSV loads, ``files`` has each source file's status."""

    table: Table
    rows: int
    seconds: float
    files: DataFrame | None = None


class LoadTimer:
    """Timer that starts on construction; :meth:`finish` logs and returns the load report."""

    def __init__(self) -> None:
        self._started = time.monotonic()

    def finish(
        self, table: Table, row_count: int, files: DataFrame | None = None
    ) -> LoadReport:
        report = LoadReport(table, row_count, time.monotonic() - self._started, files)
        log.info(
            "finished loading %s: %d rows in %.3f seconds",
            table.name,
            row_count,
            report.seconds,
        )
        return report


def append_rows(df: DataFrame, table: Table) -> LoadReport:
    """Append ``df``, storing NaN as null. Not idempotent: reloading the same rows creates duplicates."""
    timer = LoadTimer()
    return timer.finish(table, table.append(nan_to_null(df)))


def replace_rows(df: DataFrame, table: Table) -> LoadReport:
    """Overwrite the table's data and schema with ``df``, storing NaN as null."""
    timer = LoadTimer()
    return timer.finish(table, table.replace(nan_to_null(df)))


def replace_with_snapshots(
    scan: CsvScan, table: Table, timer: LoadTimer, index: Literal["file"] | None = None
) -> LoadReport:
    """Overwrite ``table`` with each accepted file in ``scan`` in name order, and report the final row count.

    Each snapshot is written separately, so it is visible to readers and in the table history. If no
    file is accepted, the table is left unchanged, or created empty if it does not exist.
    """
    row_count = None
    for (file_name,) in (
        scan.accepted.frame.select("file_name").orderBy("file_name").toLocalIterator()
    ):
        row_count = table.replace(scan.only(file_name).rows(index).drop("file_name"))
        log.info("%s replaced %s with %d rows", file_name, table.name, row_count)
    if row_count is None:
        table.open(scan.rows(index).drop("file_name").schema)
    return timer.finish(table, row_count or 0, scan.files)


def reset_table(template_df: DataFrame, table: Table) -> LoadReport:
    """Replace the table with an empty one that has the schema of ``template_df``, ready for appends."""
    return replace_rows(template_df.limit(0), table)


def describe_table(table: Table) -> DataFrame:
    """Return one row per column in the table's current schema, each with the table's row count."""
    df = table.read()
    column_structs = ", ".join(
        f"struct({position}, {literal(name)}, {literal(data_type)})"
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    count_df = df.selectExpr("count(*) AS table_rows")
    return count_df.selectExpr(
        f"inline(array({column_structs})) AS (column_no, column_name, data_type)",
        "table_rows",
    )

"""Ingest CSV files into data lake or relational database tables.

``source`` can be any input supported by :func:`tripyard.sources.lines.read_delivery`: plain or
gzipped files, directories, URLs, or a Parquet table of raw lines.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import get_dataset
from tripyard.errors import require_settings
from tripyard.jobs.loading import LoadReport, LoadTimer, replace_with_snapshots
from tripyard.operators.partitioning import repartition_if_small
from tripyard.operators.unions import union_all
from tripyard.session import run_concurrently
from tripyard.sinks.base import Store
from tripyard.sources import csv_records
from tripyard.sources.csv_columns import ColumnMapping
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import Source, read_delivery

log = logging.getLogger(__name__)

TRIAL_RECORDS = 100
PREVIEW_RECORDS = 5


def ingest_csv(
    spark: SparkSession,
    kind: str,
    source: Source,
    store: Store,
    table: str | None = None,
    index: bool = True,
    lenient: bool = False,
) -> LoadReport:
    """Append the files in ``source`` to the dataset's table, creating it if needed.

    A file with an invalid record is rejected entirely; other files still load. Rows include their
    ``file_name`` and, if ``index`` is true, their position in that file. ``lenient`` mode also
    accepts formats written by other tools; see :func:`tripyard.sources.csv_scan.scan_csv`.
    """
    require_settings(kind=kind, source=source, store=store)
    dataset = get_dataset(kind)
    target = store.table(table or dataset.table)
    timer = LoadTimer()
    scan = scan_csv(read_delivery(spark, source), dataset.schema, lenient=lenient)
    return timer.finish(
        target, target.append(scan.rows(index="file" if index else None)), scan.files
    )


def ingest_all(
    spark: SparkSession, sources: Mapping[str, Source], store: Store, index: bool = True
) -> DataFrame:
    """Ingest one source per dataset kind concurrently and return each file's status, tagged with its ``dataset``."""

    def ingest_dataset(kind: str) -> DataFrame:
        report = ingest_csv(spark, kind, sources[kind], store, index=index)
        return report.files.selectExpr(f"'{kind}' AS dataset", "*")

    return union_all(
        run_concurrently(
            spark, ingest_dataset, [get_dataset(kind).kind for kind in sources]
        )
    )


def reload_table(
    spark: SparkSession,
    kind: str,
    source: Source,
    store: Store,
    table: str,
    trial: bool = True,
    lenient: bool = False,
) -> LoadReport:
    """Overwrite a table with all accepted files in ``source``, adding a global row ``index``.

    If ``trial`` is true, first write a small sample and log the DDL and a preview, so that a target
    that does not support the schema fails before the full write. The table contains only the sample
    until the full write succeeds, so disable ``trial`` for tables that are in use.
    """
    require_settings(kind=kind, source=source, store=store, table=table)
    dataset = get_dataset(kind)
    target, timer = store.table(table), LoadTimer()
    scan = scan_csv(read_delivery(spark, source), dataset.schema, lenient=lenient)
    if trial:
        sample_df = scan.head(TRIAL_RECORDS).drop("file_name")
        log.info("table definition:\n%s", target.definition(sample_df.schema))
        target.replace(sample_df)
        preview = (
            target.read()
            .orderBy("index")
            .selectExpr("to_json(struct(*))")
            .take(PREVIEW_RECORDS)
        )
        log.info("first records:\n%s", "\n".join(text for (text,) in preview))
    return timer.finish(
        target, target.replace(scan.rows(index="load").drop("file_name")), scan.files
    )


def reload_snapshots(
    spark: SparkSession, kind: str, source: Source, store: Store, table: str
) -> LoadReport:
    """Overwrite a lookup table, such as the zones, with each snapshot in file name order.

    Rejected snapshots are reported and leave the table unchanged.
    """
    require_settings(kind=kind, source=source, store=store, table=table)
    dataset = get_dataset(kind)
    target, timer = store.table(table), LoadTimer()
    return replace_with_snapshots(
        scan_csv(read_delivery(spark, source), dataset.schema),
        target,
        timer,
        index="file",
    )


def ingest_with_quarantine(
    spark: SparkSession,
    kind: str,
    source: Source,
    store: Store,
    table: str | None = None,
) -> tuple[LoadReport, LoadReport]:
    """Append valid records and route invalid ones to ``<table>_quarantine`` instead of rejecting their files.

    The quarantine table stores the raw line, the ``reason`` (``garbled`` or ``malformed``) and
    the ``column_name`` of the first malformed value. An unreadable file gets a single quarantine
    row with reason ``damaged`` or ``hidden``. Returns the load reports for both tables.
    """
    require_settings(kind=kind, source=source, store=store)
    dataset = get_dataset(kind)
    table_name = table or dataset.table
    timer = LoadTimer()
    target = store.table(table_name)
    quarantine = store.table(f"{table_name}_quarantine")
    delivery = read_delivery(spark, source)
    headers = csv_records.read_headers(delivery, dataset.schema)
    columns = ColumnMapping.find(headers.frame, dataset.schema)
    layouts = headers.narrowed(
        lambda files: files.selectExpr("* EXCEPT (positions)", columns.positions)
    )
    records = csv_records.validate_records(
        repartition_if_small(delivery.lines, "file_name", "line_no"),
        layouts,
        dataset.schema,
    )
    valid_df = columns.read(records.filter("NOT bad"), keep=["file_name", "line_no"])
    invalid_df = records.filter("bad").selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "if(garbled, 'garbled', 'malformed') AS reason",
        "if(garbled, NULL, names[malformed_at]) AS column_name",
    )
    unreadable_df = headers.frame.filter("unread IS NOT NULL").selectExpr(
        "file_name", "NULL", "NULL", "unread", "NULL"
    )
    return timer.finish(target, target.append(valid_df)), timer.finish(
        quarantine, quarantine.append(invalid_df.union(unreadable_df))
    )

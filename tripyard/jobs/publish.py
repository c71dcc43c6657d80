"""Publish the three datasets under ``raw/`` in the lake, each with its own external table.

Each run is a full refresh from the current source data. Runs are idempotent, and one that fails or
is killed leaves the last successful snapshot in place, so any scheduler can trigger them daily.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import GREEN, YELLOW, ZONE, Dataset
from tripyard.errors import (
    SPARK_ERRORS,
    SourceError,
    TripyardError,
    get_error_message,
    require_settings,
)
from tripyard.functions.values import nan_to_null
from tripyard.jobs.loading import LoadReport, LoadTimer, replace_with_snapshots
from tripyard.operators.unions import union_by_name, union_strict
from tripyard.session import run_concurrently
from tripyard.sinks.lake import RAW, Lake, LakeTable
from tripyard.sinks.lease import acquire_lease
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import Source, read_delivery
from tripyard.sources.monthly import (
    expand_months,
    report_unreadable_months,
    read_months,
    nanoseconds_as_long,
)

log = logging.getLogger(__name__)

MAX_RETRIES = 1

_RUN_ERRORS = (TripyardError, *SPARK_ERRORS)


class SnapshotRejectedError(SourceError):
    """Raised when zone lookup snapshots cannot be converted. ``report`` has the status of every snapshot."""

    def __init__(
        self, file_name: str, reason: str, rejected_count: int, report: LoadReport
    ):
        suffix = f" (and {rejected_count - 1} more)" if rejected_count > 1 else ""
        super().__init__(f"the zone list {file_name}{suffix} is refused: {reason}")
        self.report = report


@dataclass(frozen=True)
class RefreshOutcome:
    """The result of a dataset refresh. On ``error``, the table retains its last successful snapshot, if any."""

    table: LakeTable
    error: Exception | None = None


def get_published_table(
    spark: SparkSession, dataset: Dataset, lake_root: str, database: str
) -> LakeTable:
    return Lake(spark, lake_root, database).table(dataset.lake_name, RAW)


def refresh_snapshot(
    table: LakeTable, rebuild: Callable[[], LoadReport], retries: int = MAX_RETRIES
) -> LoadReport:
    """Run ``rebuild`` under an exclusive lease on ``table``, retrying on failure."""
    with acquire_lease(table.spark, table.folder):
        for _ in range(retries):
            try:
                return rebuild()
            except _RUN_ERRORS as error:
                log.warning(
                    "refreshing %s failed and is tried again: %s",
                    table.name,
                    get_error_message(error),
                )
        return rebuild()


def publish_yellow_year(
    spark: SparkSession, template: str, year: int, lake_root: str, database: str
) -> LoadReport:
    """Publish twelve monthly yellow taxi inputs unchanged. Each must match January's schema exactly."""
    require_settings(
        template=template, year=year, lake_root=lake_root, database=database
    )
    table = get_published_table(spark, YELLOW, lake_root, database)
    return publish_months(expand_months(template, year), table, union_strict)


def publish_green_year(
    spark: SparkSession, template: str, year: int, lake_root: str, database: str
) -> LoadReport:
    """Publish twelve monthly green taxi inputs, unioned by name to allow schema drift, storing NaN as null."""
    require_settings(
        template=template, year=year, lake_root=lake_root, database=database
    )
    table = get_published_table(spark, GREEN, lake_root, database)
    return publish_months(expand_months(template, year), table)


def publish_months(
    sources: Mapping[str, str],
    table: LakeTable,
    union_fn: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None,
) -> LoadReport:
    """Overwrite ``table`` with one Parquet input per ``source_month``, regardless of timestamp precision.

    Unless ``union_fn`` is given, inputs are unioned by column name and NaN is stored as null. The
    session configuration is restored afterwards.
    """
    timer = LoadTimer()

    def rebuild() -> LoadReport:
        monthly_dfs = read_months(table.spark, sources)
        with report_unreadable_months(monthly_dfs):
            return timer.finish(
                table,
                table.replace(
                    union_fn(monthly_dfs)
                    if union_fn
                    else nan_to_null(union_by_name(monthly_dfs))
                ),
            )

    with nanoseconds_as_long(table.spark):
        return refresh_snapshot(table, rebuild)


def publish_zone_lookup(
    spark: SparkSession, source: Source, lake_root: str, database: str
) -> LoadReport:
    """Parse the zone lookup in strict mode and publish it.

    ``source`` contains one or more snapshots, processed in file name order. Each accepted snapshot
    overwrites the dataset. Rejected snapshots leave it unchanged and cause
    :class:`SnapshotRejectedError` to be raised after the others have been processed.
    """
    require_settings(source=source, lake_root=lake_root, database=database)
    table = get_published_table(spark, ZONE, lake_root, database)
    timer = LoadTimer()

    def rebuild() -> LoadReport:
        return replace_with_snapshots(
            scan_csv(read_delivery(spark, source), ZONE.schema, strict=True),
            table,
            timer,
        )

    report = refresh_snapshot(table, rebuild)
    rejected_df = report.files.filter("status = 'refused'")
    first_rejection, rejected_count = rejected_df.selectExpr(
        "min(struct(file_name, reason))", "count(*)"
    ).first()
    if rejected_count:
        raise SnapshotRejectedError(*first_rejection, rejected_count, report)
    return report


def refresh_all(
    spark: SparkSession,
    yellow_template: str,
    green_template: str,
    zone_source: Source,
    year: int,
    lake_root: str,
    database: str,
) -> dict[str, RefreshOutcome]:
    """Publish all three datasets concurrently. Failures are logged and returned without stopping the other jobs."""
    publish_jobs = {
        YELLOW: partial(publish_yellow_year, spark, yellow_template, year),
        GREEN: partial(publish_green_year, spark, green_template, year),
        ZONE: partial(publish_zone_lookup, spark, zone_source),
    }

    def refresh_dataset(dataset: Dataset) -> tuple[str, RefreshOutcome]:
        table = get_published_table(spark, dataset, lake_root, database)
        try:
            publish_jobs[dataset](lake_root, database)
        except _RUN_ERRORS as error:
            log.error("refreshing %s failed: %s", table.name, get_error_message(error))
            return dataset.kind, RefreshOutcome(table, error)
        return dataset.kind, RefreshOutcome(table)

    return dict(run_concurrently(spark, refresh_dataset, publish_jobs))


def describe_dataset(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a one-row summary for validating a published dataset: row count, distinct zone count and pickup range."""
    pickup_expr = dataset.pickup or "CAST(NULL AS TIMESTAMP_NTZ)"
    return df.selectExpr(
        f"'{dataset.kind}' AS dataset",
        "count(*) AS n_rows",
        f"count(DISTINCT {'PULocationID' if dataset.pickup else 'LocationID'}) AS location_ids",
        f"min({pickup_expr}) AS first_pickup",
        f"max({pickup_expr}) AS last_pickup",
    )

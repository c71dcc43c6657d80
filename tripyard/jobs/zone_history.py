"""Track the zone lookup as a type 2 slowly changing dimension (SCD) for point-in-time trip labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import ZONE
from tripyard.errors import require_settings
from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.values import zone_label
from tripyard.jobs.loading import LoadReport, LoadTimer, replace_rows
from tripyard.operators.joins import Lookup, join_lookup, join_roles
from tripyard.sinks.lake import Lake
from tripyard.sources.csv_scan import CsvScan, scan_csv
from tripyard.sources.lines import Source, read_delivery

_SNAPSHOT_NAME_PATTERN = literal(
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/taxi_zone_lookup\.csv\z"
)
_SNAPSHOT_DATE = (
    f"try_cast(regexp_extract(file_name, {_SNAPSHOT_NAME_PATTERN}, 1) AS DATE)"
)

_LOCATION_COLUMNS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


@dataclass(frozen=True)
class ZoneHistory:
    """Load reports for the zone ``versions`` table and the labelled ``trips`` table."""

    versions: LoadReport
    trips: LoadReport


def write_zone_history(
    spark: SparkSession,
    snapshots: Source,
    trips: DataFrame,
    lake: Lake,
    history_table: str = "zone_history",
    trips_table: str = "trips_with_dated_zones",
) -> ZoneHistory:
    """Overwrite ``history_table`` with zone versions and ``trips_table`` with trips and their point-in-time labels.

    Snapshots are files named ``yyyy-MM-dd/taxi_zone_lookup.csv``; other files and rejected ones are ignored.
    A version spans consecutive snapshots in which an ID has the same label, and is valid from the first
    until the snapshot after the last. Each trip is written once, with a null label if no version applies.
    """
    require_settings(editions=snapshots, lake=lake)
    history = lake.table(history_table)
    timer = LoadTimer()
    scan = scan_csv(
        read_delivery(spark, snapshots).only(f"{_SNAPSHOT_DATE} IS NOT NULL"),
        ZONE.schema,
    )
    versions_report = timer.finish(
        history, history.replace(_build_zone_versions(scan)), scan.files
    )
    return ZoneHistory(
        versions_report,
        replace_rows(label_as_of(trips, history.read()), lake.table(trips_table)),
    )


def label_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Add point-in-time pickup and drop-off labels and their effective dates.

    Versions are collected into one row per zone so that the join cannot duplicate trips.
    """
    versions_by_zone = versions.groupBy("LocationID").agg(
        *aliased_columns(versions="collect_list(struct(valid_from, valid_to, label))")
    )
    roles = {
        location_column: f"{role}_versions"
        for role, location_column in _LOCATION_COLUMNS.items()
    }
    label_exprs = {}
    for role in _LOCATION_COLUMNS:
        is_effective = f"date({role}_datetime) >= v.valid_from AND (v.valid_to IS NULL OR date({role}_datetime) < v.valid_to)"
        version = f"get(filter({role}_versions, v -> {is_effective}), 0)"
        label_exprs |= {
            f"{role}_label": f"{version}.label",
            f"{role}_label_since": f"{version}.valid_from",
        }
    joined_df = join_roles(
        trips,
        Lookup.computed(versions_by_zone),
        "LocationID",
        "versions",
        roles,
        "left",
    )
    return joined_df.select(*trips.columns, *aliased_columns(**label_exprs))


def count_trips_by_version(history: ZoneHistory) -> DataFrame:
    """Return each zone version with its ``pickups`` and ``dropoffs`` counts from the labelled trips table."""
    stack_args = ", ".join(
        f"'{role}', {location_column}, {role}_label_since"
        for role, location_column in _LOCATION_COLUMNS.items()
    )
    counts = (
        history.trips.table.read()
        .selectExpr(f"stack(2, {stack_args}) AS (trip_end, LocationID, valid_from)")
        .groupBy("LocationID", "valid_from")
        .agg(
            *aliased_columns(
                pickups="count_if(trip_end = 'pickup')",
                dropoffs="count_if(trip_end = 'dropoff')",
            )
        )
    )
    joined_df = history.versions.table.read().join(
        counts, ["LocationID", "valid_from"], "left"
    )
    return joined_df.fillna(0, ["pickups", "dropoffs"])


def _build_zone_versions(scan: CsvScan) -> DataFrame:
    # There is at most one snapshot per day, so a single-partition window is safe.
    date_exprs = (
        f"{_SNAPSHOT_DATE} AS issued",
        f"lead({_SNAPSHOT_DATE}) OVER (ORDER BY file_name) AS replaced",
    )
    snapshots = scan.accepted.narrowed(
        lambda files: files.selectExpr("file_name", *date_exprs)
    )
    zone_window = "OVER (PARTITION BY LocationID ORDER BY issued)"
    return (
        join_lookup(
            scan.rows().select("file_name", *ZONE.columns), snapshots, ["file_name"]
        )
        .filter("LocationID IS NOT NULL")
        .groupBy("LocationID", "issued", "replaced")
        .agg(*aliased_columns(label=f"min({zone_label()})"))
        .selectExpr(
            "*",
            f"lag(replaced) {zone_window} <=> issued AND lag(label) {zone_window} <=> label AS continues",
        )
        .selectExpr("*", f"count_if(NOT continues) {zone_window} AS version")
        .groupBy("LocationID", "version", "label")
        .agg(
            *aliased_columns(
                valid_from="min(issued)", valid_to="max_by(replaced, issued)"
            )
        )
        .select("LocationID", "valid_from", "valid_to", "label")
    )

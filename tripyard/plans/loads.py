"""Plans that load the archived CSV files into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import DATASETS, GREEN, YELLOW, ZONE, Dataset
from tripyard.jobs import inferred, ingest, publish, questions, zone_history
from tripyard.plans.sql_parts import (
    ALL_TRIPS,
    NULL_MARKERS,
    column_list_sql,
    csv_ctes,
    matches_type_sql,
)
from tripyard.plans.tips import DEFAULT_ZONE, max_tip_sql
from tripyard.session import run_concurrently
from tripyard.sinks.lake import scratch_lake
from tripyard.sources.tables import read_all_trips, table_path

log = logging.getLogger(__name__)


def _archive_path(data_dir: str, dataset: Dataset) -> str:
    return table_path(data_dir, f"{dataset.kind}_csv_lines")


def _run_ingest(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    report = ingest.ingest_csv(
        spark, dataset.kind, _archive_path(data_dir, dataset), scratch_lake(spark)
    )
    return report.table.read().select("file_name", "index", *dataset.columns)


def _ingested_sql(dataset: Dataset) -> str:
    return f'WITH {csv_ctes(dataset)} SELECT file_name, "index", {column_list_sql(dataset)} FROM {dataset.kind}_loaded'


def ingest_yellow_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the yellow CSV files to a new table, and return it."""
    return _run_ingest(spark, data_dir, YELLOW)


INGESTED_YELLOW_SQL = _ingested_sql(YELLOW)


def ingest_green_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the green CSV files to a new table, and return the columns defined in the dataset schema."""
    return _run_ingest(spark, data_dir, GREEN)


INGESTED_GREEN_SQL = _ingested_sql(GREEN)


def ingest_zone_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every zone lookup snapshot to a new table, and return it."""
    return _run_ingest(spark, data_dir, ZONE)


INGESTED_ZONES_SQL = _ingested_sql(ZONE)


def _run_reload(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    source = _archive_path(data_dir, dataset)
    table_name = f"{dataset.kind}_taxi_data"
    report = ingest.reload_table(
        spark, dataset.kind, source, scratch_lake(spark), table_name
    )
    return report.table.read().select("index", *dataset.columns)


def _reloaded_sql(dataset: Dataset) -> str:
    return f"""WITH {csv_ctes(dataset)}
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS "index", {column_list_sql(dataset)}
FROM {dataset.kind}_loaded"""


def reload_green_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of a few green records, then overwrite it with a full load indexed sequentially across files."""
    return _run_reload(spark, data_dir, GREEN)


RELOADED_GREEN_SQL = _reloaded_sql(GREEN)


def reload_yellow_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load and full reload of the yellow files. The input is skewed: one file has most of the lines."""
    return _run_reload(spark, data_dir, YELLOW)


RELOADED_YELLOW_SQL = _reloaded_sql(YELLOW)


def reload_zone_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the zone table from its snapshots and return it. The latest accepted snapshot supersedes the rest."""
    source = _archive_path(data_dir, ZONE)
    report = ingest.reload_snapshots(
        spark, "zone", source, scratch_lake(spark), "taxi_zone_lookup"
    )
    return report.table.read().select("index", *ZONE.columns)


RELOADED_ZONES_SQL = (
    f'WITH {csv_ctes(ZONE)} SELECT "index", {column_list_sql(ZONE)} FROM zone_latest'
)


def zone_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the zone table. If a snapshot is rejected, log the error and keep the last valid one."""
    lake = scratch_lake(spark)
    try:
        report = publish.publish_zone_lookup(
            spark, _archive_path(data_dir, ZONE), lake.root, lake.database
        )
    except publish.SnapshotRejectedError as exc:
        log.error("%s", exc)
        report = exc.report
    return report.table.read().select(*ZONE.columns)


PUBLISHED_ZONES_SQL = f"WITH {csv_ctes(ZONE, strict=True)} SELECT {column_list_sql(ZONE)} FROM zone_latest"


def csv_to_max_tip_job(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Load green trips and zones from CSV, then query the drop-off zones of trips matching the zone's maximum tip."""
    lake = scratch_lake(spark)
    load_tasks = [
        lambda: ingest.reload_table(
            spark,
            "green",
            _archive_path(data_dir, GREEN),
            lake,
            "green_taxi_data",
            trial=False,
        ),
        lambda: ingest.reload_snapshots(
            spark, "zone", _archive_path(data_dir, ZONE), lake, "taxi_zone_lookup"
        ),
    ]
    trips_table, zones_table = run_concurrently(
        spark, lambda task: task().table.name, load_tasks
    )
    return questions.show_max_tip_dropoffs(spark, trips_table, zones_table, zone)


MAX_TIP_FROM_CSV_SQL = f"WITH {csv_ctes(GREEN)}, {csv_ctes(ZONE)} {max_tip_sql('green_loaded', 'zone_latest')}"


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three datasets and return record counts and load status for each file."""
    sources = {
        kind: _archive_path(data_dir, dataset) for kind, dataset in DATASETS.items()
    }
    return ingest.ingest_all(spark, sources, scratch_lake(spark), index=False).drop(
        "reason"
    )


def _metrics_sql(kind: str) -> str:
    return f"""
SELECT '{kind}' AS dataset, file_name, count(line_no) AS records, count(*) FILTER (short) AS short_records,
       count(*) FILTER (bad) AS bad_records, if(bad_records > 0, 'refused', 'loaded') AS status,
       if(bad_records > 0, 0, records) AS rows_loaded
FROM (SELECT DISTINCT file_name FROM {kind}_csv_lines) LEFT JOIN {kind}_records USING (file_name)
GROUP BY file_name"""


LOAD_METRICS_SQL = f"""WITH {", ".join(map(csv_ctes, DATASETS.values()))}
{" UNION ALL ".join(map(_metrics_sql, DATASETS))}"""


def csv_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid yellow records and return the quarantine table of invalid records."""
    _, quarantined = ingest.ingest_with_quarantine(
        spark, "yellow", _archive_path(data_dir, YELLOW), scratch_lake(spark)
    )
    return quarantined.table.read()


QUARANTINE_SQL = f"""WITH {csv_ctes(YELLOW)}
SELECT file_name, line_no, line_text, if(garbled, 'garbled', 'malformed') AS reason,
       if(garbled, NULL, malformed) AS column_name
FROM yellow_records WHERE bad"""


def inferred_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green CSV files with schema inference and profile each column of the resulting table."""
    source = _archive_path(data_dir, GREEN)
    time_columns = [GREEN.pickup, GREEN.dropoff]
    return inferred.profile_columns(
        inferred.load_inferred(
            spark, source, scratch_lake(spark), "green_data", time_columns
        )
    )


_IS_TIMESTAMP_COLUMN = f"column_name IN ('{GREEN.pickup}', '{GREEN.dropoff}')"

INFERRED_TABLE_SQL = f"""WITH {csv_ctes(GREEN)},
cells AS (
    SELECT * FROM (SELECT file_name, unnest(names) AS column_name, unnest(fields) AS field FROM green_records)
    WHERE field NOT IN {NULL_MARKERS}
),
usable AS (
    SELECT file_name FROM green_headers
    EXCEPT SELECT file_name FROM green_records WHERE garbled
    EXCEPT SELECT file_name FROM cells WHERE {_IS_TIMESTAMP_COLUMN} AND NOT {matches_type_sql("field", "TIMESTAMP")}
),
measured AS (
    SELECT column_name, count(field) AS n_values,
           CASE WHEN {_IS_TIMESTAMP_COLUMN} THEN 1 WHEN bool_and({matches_type_sql("field", "BIGINT")}) THEN 2
                WHEN bool_and({matches_type_sql("field", "DOUBLE")}) IS NOT FALSE THEN 3 ELSE 4 END AS kind,
           [count(DISTINCT field), count(DISTINCT TRY_CAST(field AS BIGINT)),
            count(DISTINCT TRY_CAST(field AS DOUBLE)), count(DISTINCT field)] AS distinct_values,
           round(sum(TRY_CAST(field AS DOUBLE)), 2) AS total
    FROM (SELECT file_name, unnest(names) AS column_name FROM green_headers SEMI JOIN usable USING (file_name))
    LEFT JOIN cells USING (file_name, column_name) GROUP BY column_name
)
SELECT column_name, ['timestamp_ntz', 'bigint', 'double', 'string'][kind] AS data_type,
       ['TIMESTAMP WITHOUT TIME ZONE', 'BIGINT', 'FLOAT(53)', 'TEXT'][kind] AS sql_type,
       (SELECT count(*) FROM green_records SEMI JOIN usable USING (file_name)) - n_values AS n_null, n_values,
       distinct_values[kind] AS n_distinct, if(kind IN (2, 3), total, NULL) AS value_sum
FROM measured"""


def zone_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 zone history from archived snapshots and count pickups and drop-offs per version."""
    trips = read_all_trips(spark, data_dir)
    lake = scratch_lake(spark)
    history = zone_history.write_zone_history(
        spark, _archive_path(data_dir, ZONE), trips, lake
    )
    return zone_history.count_trips_by_version(history)


def _version_trip_count_sql(zone_column: str, time_column: str) -> str:
    in_validity_period = f"{time_column}::DATE >= valid_from AND coalesce({time_column}::DATE < valid_to, true)"
    return f"(SELECT count(*) FROM all_trips WHERE {zone_column} = LocationID AND {in_validity_period})"


ZONE_VERSIONS_SQL = rf"""WITH {ALL_TRIPS}, {csv_ctes(ZONE)},
editions AS (
    SELECT file_name, TRY_CAST(left(file_name, 10) AS DATE) AS issued, row_number() OVER (ORDER BY file_name) AS n
    FROM zone_accepted
    WHERE regexp_full_match(file_name, '\d{{4}}-\d\d-\d\d/taxi_zone_lookup\.csv') AND issued >= '0001-01-01'
),
listed AS (
    SELECT LocationID, n, issued, min(concat(Borough, '/', Zone)) AS label
    FROM zone_records JOIN editions USING (file_name) WHERE LocationID IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT LocationID, label, min(issued) AS valid_from, max(n) + 1 AS n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY LocationID, label ORDER BY n) AS run FROM listed)
    GROUP BY LocationID, label, run
)
SELECT *, {_version_trip_count_sql("PULocationID", "pickup_datetime")} AS pickups,
       {_version_trip_count_sql("DOLocationID", "dropoff_datetime")} AS dropoffs
FROM (SELECT LocationID, valid_from, issued AS valid_to, label FROM runs LEFT JOIN editions USING (n))"""

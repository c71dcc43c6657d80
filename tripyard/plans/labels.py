"""Plans that enrich trips with zone labels and audit the zone lookup table."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import YELLOW, ZONE, Dataset
from tripyard.jobs.marts import write_labelled_trips
from tripyard.jobs.questions import show_labelled_trips
from tripyard.plans.sql_parts import ALL_TRIPS, csv_ctes, nan_to_null_sql
from tripyard.reports import labels
from tripyard.sinks.lake import scratch_lake
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.tables import read_all_trips, read_table, register_table


def labelled_trips_sql(dataset: Dataset, select_prefix: str = "") -> str:
    return f"""
WITH labels AS (SELECT LocationID, concat(Borough, '/', Zone) AS label FROM taxi_zone_lookup)
SELECT {select_prefix} {dataset.pickup}, {dataset.dropoff}, {nan_to_null_sql("total_amount")},
       origin.label AS pickup_loc, destination.label AS dropoff_loc
FROM {dataset.lake_name}
JOIN labels AS origin ON origin.LocationID = PULocationID
JOIN labels AS destination ON destination.LocationID = DOLocationID"""


def trip_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary yellow trips with pickup and drop-off zone labels."""
    trips_table, zones_table = (
        register_table(spark, data_dir, name)
        for name in ("yellow_tripdata", "taxi_zone_lookup")
    )
    return show_labelled_trips(spark, trips_table, zones_table)


def labelled_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all yellow trips with their zone labels and return the resulting table."""
    trips = read_table(spark, data_dir, "yellow_tripdata")
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    table = write_labelled_trips(trips, zones, YELLOW, scratch_lake(spark)).table
    return table.read().selectExpr("source_month", "* EXCEPT (source_month)")


LABELLED_TRIPS_SQL = labelled_trips_sql(YELLOW, "source_month,")


def zone_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, unmatched or duplicate join keys that make the zone lookup join drop or duplicate trips."""
    return labels.audit_zone_keys(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zone_lookup")
    )


ZONE_KEY_PROBLEMS_SQL = f"""
WITH {ALL_TRIPS},
uses AS (
    SELECT service, 'pickup' AS zone_role, PULocationID AS location_id FROM all_trips
    UNION ALL SELECT service, 'dropoff', DOLocationID FROM all_trips
),
looked_up AS (
    SELECT *, (SELECT count(*) FROM taxi_zone_lookup WHERE LocationID = location_id) AS lookup_rows FROM uses
)
SELECT *, CASE WHEN location_id IS NULL THEN 'null_id' WHEN lookup_rows = 0 THEN 'unlisted' ELSE 'repeated' END
       AS problem, count(*) AS trips
FROM looked_up WHERE lookup_rows <> 1 GROUP BY ALL"""


def zone_label_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the database's zone labels against the latest valid snapshot and count the affected yellow trips."""
    snapshots = scan_csv(
        read_table(spark, data_dir, "zone_csv_lines"), ZONE.schema, strict=True
    )
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    trips = read_table(spark, data_dir, "yellow_tripdata")
    return labels.compare_zone_labels(zones, snapshots.latest().rows(), trips)


LABEL_DIFFERENCES_SQL = f"""
WITH {csv_ctes(ZONE, strict=True)},
both_sides AS (
    SELECT LocationID, min(database_label) AS database_label, min(lake_label) AS lake_label FROM (
        SELECT LocationID, concat(Borough, '/', Zone) AS database_label FROM taxi_zone_lookup
        UNION ALL BY NAME SELECT LocationID, concat(Borough, '/', Zone) AS lake_label FROM zone_latest
    ) WHERE LocationID IS NOT NULL GROUP BY 1
)
SELECT *, (SELECT count(*) FROM yellow_tripdata WHERE LocationID IN (PULocationID, DOLocationID)) AS trips
FROM both_sides WHERE database_label IS DISTINCT FROM lake_label"""

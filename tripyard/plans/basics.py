"""Standalone plans for the building blocks of common queries: projections, filters, aggregations and joins."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import ROUTE_COLUMNS, YELLOW
from tripyard.functions.values import zone_label
from tripyard.operators import extremes
from tripyard.operators.joins import Lookup, join_roles
from tripyard.plans.tips import DEFAULT_ZONE, zone_id_sql
from tripyard.reports.tips import filter_by_pickup_zone, with_dropoff_zone
from tripyard.sources.tables import read_table, standardize_trip_columns


def _read_green_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "green_tripdata"), read_table(
        spark, data_dir, "taxi_zone_lookup"
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the timestamps, zone IDs and total amount of yellow trips, with descriptive column aliases."""
    trips = standardize_trip_columns(
        read_table(spark, data_dir, "yellow_tripdata"), YELLOW
    )
    return trips.selectExpr(
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID AS pickup_id",
        "DOLocationID AS dropoff_id",
        "total_amount",
    )


RENAMED_COLUMNS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_id, DOLocationID AS dropoff_id, total_amount
FROM yellow_tripdata"""


def filter_equals(spark: SparkSession, data_dir: str, flag: str = "Y") -> DataFrame:
    """Filter yellow trips by the store-and-forward flag. The match is exact, including case and whitespace."""
    trips = read_table(spark, data_dir, "yellow_tripdata")
    return trips.filter(trips["store_and_fwd_flag"] == flag)


FORWARDED_TRIPS_SQL = "SELECT * FROM yellow_tripdata WHERE store_and_fwd_flag = 'Y'"


def filter_by_lookup(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Filter green trips by pickup zone name."""
    return filter_by_pickup_zone(*_read_green_and_zones(spark, data_dir), zone)


ZONE_PICKUPS_SQL = f"SELECT * FROM green_tripdata WHERE PULocationID = {zone_id_sql()}"


def global_max(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return a single row with the maximum tip among green trips picked up in ``zone``."""
    return extremes.global_max(
        filter_by_lookup(spark, data_dir, zone), "tip_amount", "max_tip"
    )


ZONE_MAX_TIP_SQL = f"SELECT max(tip_amount) AS max_tip FROM ({ZONE_PICKUPS_SQL}) WHERE NOT isnan(tip_amount)"


def filter_by_aggregate(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return green trips from any pickup zone whose tip equals the maximum tip in ``zone``."""
    trips, zones = _read_green_and_zones(spark, data_dir)
    return extremes.filter_by_max_of(
        trips, filter_by_pickup_zone(trips, zones, zone), "tip_amount"
    )


MAX_TIP_TRIPS_SQL = (
    f"SELECT * FROM green_tripdata WHERE tip_amount = ({ZONE_MAX_TIP_SQL})"
)


def filter_conjunction(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return green trips that were picked up in ``zone`` and have its maximum tip."""
    zone_trips = filter_by_lookup(spark, data_dir, zone)
    return extremes.filter_by_max_of(zone_trips, zone_trips, "tip_amount")


MAX_TIP_TRIPS_IN_ZONE_SQL = f"{MAX_TIP_TRIPS_SQL} AND PULocationID = {zone_id_sql()}"


def cte_chain(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the zone's maximum tip and the number of trips with that tip, using chained CTEs in Spark SQL."""
    trips, zones = _read_green_and_zones(spark, data_dir)
    query = """
        WITH tips AS (SELECT PULocationID, tip_amount FROM {trips} WHERE NOT isnan(tip_amount)),
        local_tips AS (
            SELECT tip_amount FROM tips WHERE PULocationID = (SELECT LocationID FROM {zones} WHERE Zone = :zone)
        )
        SELECT max(tip_amount) AS max_tip, count(*) AS trips
        FROM tips WHERE tip_amount = (SELECT max(tip_amount) FROM local_tips)
    """
    return spark.sql(query, args={"zone": zone}, trips=trips, zones=zones)


MAX_TIP_TRIP_COUNT_SQL = (
    f"SELECT max(tip_amount) AS max_tip, count(*) AS trips FROM ({MAX_TIP_TRIPS_SQL})"
)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join green trips to the zone lookup to add the drop-off zone name."""
    trips, zones = _read_green_and_zones(spark, data_dir)
    return with_dropoff_zone(trips, zones).select(*trips.columns, "Zone")


DROPOFF_ZONES_SQL = "SELECT t.*, Zone FROM green_tripdata AS t JOIN taxi_zone_lookup ON LocationID = DOLocationID"


def role_playing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each green trip's route with both boroughs, using the zone lookup as a role-playing dimension."""
    trips, zones = _read_green_and_zones(spark, data_dir)
    roles = {"PULocationID": "pickup_borough", "DOLocationID": "dropoff_borough"}
    return join_roles(
        trips, Lookup.stored(zones), "LocationID", "Borough", roles
    ).select(*ROUTE_COLUMNS, *roles.values())


ROUTE_BOROUGHS_SQL = """
SELECT PULocationID, DOLocationID, origin.Borough AS pickup_borough, destination.Borough AS dropoff_borough
FROM green_tripdata
JOIN taxi_zone_lookup AS origin ON origin.LocationID = PULocationID
JOIN taxi_zone_lookup AS destination ON destination.LocationID = DOLocationID"""


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each green trip's pickup location as ``Borough/Zone``, leaving null parts empty."""
    trips, zones = _read_green_and_zones(spark, data_dir)
    labelled = join_roles(
        trips,
        Lookup.stored(zones),
        "LocationID",
        zone_label(),
        {"PULocationID": "pickup_loc"},
    )
    return labelled.select("lpep_pickup_datetime", "PULocationID", "pickup_loc")


PICKUP_LABELS_SQL = """
SELECT lpep_pickup_datetime, PULocationID, concat(Borough, '/', Zone) AS pickup_loc
FROM green_tripdata JOIN taxi_zone_lookup ON LocationID = PULocationID"""


def limit_rows(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Preview up to ``rows`` arbitrary yellow trips. The scan stops once the limit is reached."""
    return read_table(spark, data_dir, "yellow_tripdata").limit(rows)

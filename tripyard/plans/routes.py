"""Plans for route statistics and graph analysis of the zone network."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import YELLOW
from tripyard.plans.sql_parts import ALL_TRIPS, TRIP_SECONDS
from tripyard.plans.tips import DEFAULT_ZONE
from tripyard.reports import estimates, network, routes
from tripyard.sources.tables import read_all_trips, read_table

_HAS_ROUTE = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"


def top_dropoffs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common drop-off zones per service and pickup zone."""
    return routes.top_dropoffs_per_zone(read_all_trips(spark, data_dir))


TOP_DROPOFFS_SQL = f"""
WITH {ALL_TRIPS},
routes AS (SELECT service, PULocationID, DOLocationID, count(*) AS trips FROM all_trips WHERE {_HAS_ROUTE} GROUP BY ALL)
SELECT service, PULocationID,
       CAST(rank() OVER (PARTITION BY service, PULocationID ORDER BY trips DESC, DOLocationID) AS INTEGER) AS place,
       DOLocationID, trips, trips / sum(trips) OVER (PARTITION BY service, PULocationID) AS share
FROM routes QUALIFY place <= 3"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum trip duration for each route."""
    return routes.route_duration_percentiles(read_all_trips(spark, data_dir))


ROUTE_DURATIONS_SQL = f"""
WITH {ALL_TRIPS},
routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS trips, list_sort(list({TRIP_SECONDS})) AS seconds
    FROM all_trips WHERE {_HAS_ROUTE} AND dropoff_datetime > pickup_datetime GROUP BY ALL
)
SELECT PULocationID, DOLocationID, trips, seconds[(trips + 1) // 2] AS median_seconds,
       seconds[(9 * trips + 9) // 10] AS p90_seconds, seconds[trips] AS max_seconds
FROM routes"""


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips whose fare is more than twice their route's median."""
    return routes.fare_outliers_by_route(
        read_table(spark, data_dir, "yellow_tripdata"), YELLOW
    )


FARE_OUTLIERS_SQL = f"""
WITH fares AS (SELECT * FROM yellow_tripdata WHERE {_HAS_ROUTE} AND isfinite(fare_amount) AND fare_amount > 0),
routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips,
           list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare
    FROM fares GROUP BY 1, 2
)
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, route_trips, median_fare
FROM fares JOIN routes USING (PULocationID, DOLocationID) WHERE route_trips >= 5 AND fare_amount > 2 * median_fare"""


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of yellow trips."""
    return estimates.find_frequent_routes(
        read_table(spark, data_dir, "yellow_tripdata")
    )


HEAVY_ROUTES_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS estimated_trips, CAST(sum(count(*)) OVER () AS BIGINT) AS all_trips
FROM yellow_tripdata WHERE {_HAS_ROUTE} GROUP BY 1, 2 QUALIFY estimated_trips >= 0.002 * all_trips"""


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the pickup-to-drop-off graph."""
    return network.zone_pagerank(read_all_trips(spark, data_dir))


def zone_fastest_paths(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the shortest-path travel time from ``zone`` to every other zone."""
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return network.zone_fastest_paths(read_all_trips(spark, data_dir), zones, zone)


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into connected components by linking each to its most common destination other than itself."""
    return network.zone_catchments(read_all_trips(spark, data_dir))


CATCHMENTS_SQL = f"""
WITH RECURSIVE {ALL_TRIPS},
routes AS (SELECT PULocationID AS a, DOLocationID AS b, count(*) AS n FROM all_trips WHERE {_HAS_ROUTE} GROUP BY ALL),
main AS (SELECT a, first(b ORDER BY n DESC, b) AS b FROM routes WHERE a <> b GROUP BY a),
links AS (SELECT a, b FROM main UNION ALL SELECT b, a FROM main),
connected(zone, other) AS (
    SELECT a, a FROM (SELECT a FROM routes UNION ALL SELECT b FROM routes)
    UNION SELECT zone, b FROM connected JOIN links ON a = other
)
SELECT zone AS LocationID, b AS main_dropoff, min(other) AS catchment_id, count(*) AS catchment_zones
FROM connected LEFT JOIN main ON a = zone GROUP BY ALL"""

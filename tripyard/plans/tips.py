"""Plans for maximum-tip queries and tipping statistics."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import GREEN
from tripyard.jobs.questions import show_max_tip_dropoffs
from tripyard.plans.sql_parts import ALL_TRIPS, nan_to_null_sql
from tripyard.reports import tips
from tripyard.sources.tables import read_all_trips, read_table, register_table

DEFAULT_ZONE = "Astoria"


def zone_id_sql(zones_table: str = "taxi_zone_lookup") -> str:
    return f"(SELECT LocationID FROM {zones_table} WHERE Zone = '{DEFAULT_ZONE}')"


def max_tip_sql(trips_table: str, zones_table: str) -> str:
    return f"""
SELECT tip_amount, Zone, PULocationID, DOLocationID
FROM {trips_table} JOIN {zones_table} ON LocationID = DOLocationID
WHERE tip_amount = (
    SELECT max(tip_amount) FROM {trips_table} WHERE NOT isnan(tip_amount) AND PULocationID = {zone_id_sql(zones_table)}
)"""


def max_tip_dropoffs(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_ZONE,
    within_zone: bool = False,
) -> DataFrame:
    """Return the drop-off zone of each green trip whose tip equals the maximum tip for pickups in ``zone``.

    Matching trips can have any pickup zone unless ``within_zone`` is set.
    """
    trips_table, zones_table = (
        register_table(spark, data_dir, name)
        for name in ("green_tripdata", "taxi_zone_lookup")
    )
    return show_max_tip_dropoffs(spark, trips_table, zones_table, zone, within_zone)


MAX_TIP_DROPOFFS_SQL = max_tip_sql("green_tripdata", "taxi_zone_lookup")


def max_tip_dropoffs_in_zone(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the highest-tipped green trips picked up in ``zone``, with their drop-off zones."""
    return max_tip_dropoffs(spark, data_dir, zone, within_zone=True)


MAX_TIP_DROPOFFS_IN_ZONE_SQL = (
    f"{MAX_TIP_DROPOFFS_SQL} AND PULocationID = {zone_id_sql()}"
)


def window_max(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each green trip picked up in ``zone`` with the zone's maximum tip as an extra column."""
    trips = read_table(spark, data_dir, "green_tripdata")
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return tips.tips_with_zone_max(trips, zones, zone, GREEN)


TIPS_BESIDE_MAX_SQL = f"""
SELECT *, max(tip_amount) OVER () AS max_tip FROM (
    SELECT lpep_pickup_datetime, PULocationID, DOLocationID, {nan_to_null_sql("tip_amount")}
    FROM green_tripdata WHERE PULocationID = {zone_id_sql()}
)"""


def max_tip_dropoffs_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-tipped trips per service and pickup zone, with their drop-off zones."""
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return tips.max_tip_dropoffs_all_zones(read_all_trips(spark, data_dir), zones)


MAX_TIP_DROPOFFS_ALL_ZONES_SQL = f"""
WITH {ALL_TRIPS},
best AS (
    SELECT * FROM all_trips WHERE PULocationID IS NOT NULL AND NOT isnan(tip_amount)
    QUALIFY rank() OVER (PARTITION BY service, PULocationID ORDER BY tip_amount DESC) = 1
)
SELECT service, tip_amount, Zone, PULocationID, DOLocationID
FROM best JOIN taxi_zone_lookup ON LocationID = DOLocationID"""


def max_tip_matches_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's maximum green trip tip and the number of trips with the same tip amount."""
    trips = read_table(spark, data_dir, "green_tripdata")
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return tips.max_tip_matches_all_zones(trips, zones)


MAX_TIP_MATCHES_SQL = """
WITH maxima AS (
    SELECT PULocationID, max(tip_amount) AS max_tip FROM green_tripdata
    WHERE PULocationID IS NOT NULL AND NOT isnan(tip_amount) GROUP BY 1
),
matches AS (
    SELECT tip_amount, PULocationID AS origin, DOLocationID
    FROM green_tripdata JOIN taxi_zone_lookup ON LocationID = DOLocationID
)
SELECT PULocationID, max_tip, count(tip_amount) AS n_matches,
       count(*) FILTER (origin = PULocationID) AS n_matches_in_zone, count(DISTINCT DOLocationID) AS dropoff_zones
FROM maxima LEFT JOIN matches ON tip_amount = max_tip GROUP BY ALL"""


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tipping statistics by service, pickup zone and payment type."""
    return tips.tip_rate_by_zone(read_all_trips(spark, data_dir))


TIP_RATES_SQL = f"""
WITH {ALL_TRIPS}
SELECT service, PULocationID, payment_type, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       avg(tip_amount) AS mean_tip, max(tip_amount) AS max_tip, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM all_trips
WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL"""

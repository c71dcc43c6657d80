"""Revenue and demand plans for the yellow and green taxi services."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans.sql_parts import ALL_TRIPS, TRIP_SECONDS, sum_amount_sql
from tripyard.reports import demand, revenue
from tripyard.sources.tables import read_all_trips, read_table


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by service, pickup month and pickup zone."""
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return revenue.monthly_zone_revenue(read_all_trips(spark, data_dir), zones)


MONTHLY_ZONE_REVENUE_SQL = f"""
WITH {ALL_TRIPS},
named AS (
    SELECT *, (SELECT min(Zone) FROM taxi_zone_lookup WHERE LocationID = PULocationID) AS pickup_zone FROM all_trips
)
SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, PULocationID, pickup_zone,
       count(*) AS trips, {sum_amount_sql("fare_amount")}, {sum_amount_sql("tip_amount")}, {sum_amount_sql("total_amount")}
FROM named GROUP BY 1, 2, 3, 4"""


def borough_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by pickup and drop-off borough, with subtotals and a grand total."""
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    return revenue.borough_flow_totals(read_all_trips(spark, data_dir), zones)


BOROUGH_FLOWS_SQL = f"""
WITH {ALL_TRIPS},
placed AS (
    SELECT *,
        coalesce((SELECT min(Borough) FROM taxi_zone_lookup WHERE LocationID = PULocationID), '(none)') AS origin,
        coalesce((SELECT min(Borough) FROM taxi_zone_lookup WHERE LocationID = DOLocationID), '(none)') AS destination,
        unnest(['pair', 'pickup', 'dropoff', 'all']) AS breakdown
    FROM all_trips
)
SELECT breakdown, if(breakdown IN ('pair', 'pickup'), origin, NULL) AS pickup_borough,
       if(breakdown IN ('pair', 'dropoff'), destination, NULL) AS dropoff_borough,
       count(*) AS trips, count(*) FILTER (service = 'green') AS green_trips, {sum_amount_sql("total_amount")}
FROM placed GROUP BY 1, 2, 3"""


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by service and day, with a rolling 7-day count and the count from a week earlier."""
    return demand.daily_trip_summary(read_all_trips(spark, data_dir))


DAILY_SUMMARY_SQL = f"""
WITH {ALL_TRIPS},
days AS (
    SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
           count(*) FILTER (CAST(dropoff_datetime AS DATE) = CAST(pickup_datetime AS DATE)) AS same_day_trips,
           max(trip_distance) FILTER (isfinite(trip_distance)) AS longest_distance
    FROM all_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT today.*,
       CAST(sum(if(today.pickup_date - earlier.pickup_date < 7, earlier.trips, 0)) AS BIGINT) AS trips_7_days,
       CAST(sum(if(today.pickup_date - earlier.pickup_date = 7, earlier.trips, 0)) AS BIGINT) AS trips_week_before
FROM days AS today JOIN days AS earlier
  ON earlier.service = today.service AND today.pickup_date - earlier.pickup_date BETWEEN 0 AND 7
GROUP BY ALL"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts, mean duration and speed by service, weekday and hour."""
    return demand.hourly_demand_profile(read_all_trips(spark, data_dir))


HOURLY_DEMAND_SQL = f"""
WITH {ALL_TRIPS},
judged AS (
    SELECT *, {TRIP_SECONDS} AS seconds,
           seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 AS timed
    FROM all_trips WHERE pickup_datetime IS NOT NULL
)
SELECT service, CAST(isodow(pickup_datetime) AS INTEGER) AS pickup_weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips, count(*) FILTER (timed) AS timed_trips,
       avg(seconds / 60) FILTER (timed) AS mean_minutes,
       sum(trip_distance) FILTER (timed) / sum(seconds / 3600) FILTER (timed) AS miles_per_hour
FROM judged GROUP BY ALL"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily net flow (arrivals minus departures)."""
    return demand.zone_net_flow(read_all_trips(spark, data_dir))


NET_FLOW_SQL = f"""
WITH {ALL_TRIPS},
moves AS (
    SELECT PULocationID AS LocationID, CAST(pickup_datetime AS DATE) AS flow_date, -1 AS cabs FROM all_trips
    UNION ALL SELECT DOLocationID, CAST(dropoff_datetime AS DATE), 1 FROM all_trips
)
SELECT LocationID, flow_date, count(*) FILTER (cabs < 0) AS departures, count(*) FILTER (cabs > 0) AS arrivals,
       CAST(sum(cabs) AS BIGINT) AS net_flow,
       CAST(sum(sum(cabs)) OVER (PARTITION BY LocationID ORDER BY flow_date) AS BIGINT) AS running_net_flow
FROM moves WHERE LocationID IS NOT NULL AND flow_date IS NOT NULL GROUP BY 1, 2"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return demand.peak_concurrent_trips(read_all_trips(spark, data_dir))


DAILY_PEAKS_SQL = f"""
WITH {ALL_TRIPS},
rides AS (SELECT * FROM all_trips WHERE dropoff_datetime > pickup_datetime),
levels AS (
    SELECT *, CAST(sum(step) OVER (ORDER BY instant) AS BIGINT) AS under_way
    FROM (SELECT pickup_datetime AS instant, 1 AS step FROM rides UNION ALL SELECT dropoff_datetime, -1 FROM rides)
)
SELECT CAST(instant AS DATE) AS pickup_date, count(*) AS trips, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels WHERE step = 1 GROUP BY 1"""

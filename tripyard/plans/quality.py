"""Plans that run data quality checks on the stored trips."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import BIGINT, CHARGE_COLUMNS, DOUBLE, YELLOW
from tripyard.plans.sql_parts import ALL_TRIPS, TRIP_SECONDS
from tripyard.reports import estimates, quality
from tripyard.sources.tables import read_all_trips, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the yellow trips per source month."""
    return quality.profile_columns(read_table(spark, data_dir, "yellow_tripdata"))


_NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT source_month, '{column.name}' AS column_name, CAST({column.name} AS DOUBLE) AS v FROM yellow_tripdata"
    for column in YELLOW.schema
    if column.dataType in (BIGINT, DOUBLE)
)

COLUMN_PROFILE_SQL = f"""
SELECT source_month, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(v) - count(usable) AS n_not_finite, count(DISTINCT usable) AS n_distinct,
       min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value
FROM (SELECT *, if(isfinite(v), v, NULL) AS usable FROM ({_NUMERIC_VALUES})) GROUP BY ALL"""


def trip_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that fail each validation rule, per service and source month."""
    return quality.trip_rule_audit(read_all_trips(spark, data_dir))


BROKEN_RULES_SQL = f"""
WITH {ALL_TRIPS},
judged AS (
    SELECT service, source_month, [
        {TRIP_SECONDS} IS NULL, PULocationID IS NULL OR DOLocationID IS NULL, {TRIP_SECONDS} <= 0,
        {TRIP_SECONDS} > 86400, passenger_count <= 0, trip_distance <= 0, total_amount < 0
    ] AS broken FROM all_trips
)
SELECT service, source_month, count(*) AS trips,
       count(*) FILTER (broken[1]) AS missing_time, count(*) FILTER (broken[2]) AS missing_zone,
       count(*) FILTER (broken[3]) AS not_after_pickup, count(*) FILTER (broken[4]) AS over_a_day,
       count(*) FILTER (broken[5]) AS no_passengers, count(*) FILTER (broken[6]) AS no_distance,
       count(*) FILTER (broken[7]) AS negative_total, count(*) FILTER (list_contains(broken, true)) AS any_rule
FROM judged GROUP BY ALL"""


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup month for each service and source month."""
    return quality.out_of_month_trips(read_all_trips(spark, data_dir))


DELIVERY_TIMING_SQL = f"""
WITH {ALL_TRIPS},
counted AS (
    SELECT service, source_month, strftime(pickup_datetime, '%Y-%m') AS began, count(*) AS trips
    FROM all_trips GROUP BY ALL
)
SELECT service, source_month, coalesce(began, 'unknown') AS pickup_month,
       CASE WHEN began = source_month THEN 'in_month' WHEN began < source_month THEN 'late'
            WHEN began > source_month THEN 'future' ELSE 'undated' END AS timing,
       trips, trips / sum(trips) OVER (PARTITION BY service, source_month) AS share
FROM counted"""


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips whose total differs from the sum of their charges, per source month and vendor."""
    return quality.reconcile_fare_totals(read_table(spark, data_dir, "yellow_tripdata"))


BILLING_GAPS_SQL = f"""
WITH gaps AS (
    SELECT *, if(isfinite(total_amount), total_amount, NULL)
              - ({" + ".join(f"if(isfinite({charge}), {charge}, 0)" for charge in CHARGE_COLUMNS)}) AS gap
    FROM yellow_tripdata
)
SELECT source_month, VendorID, count(*) AS trips, count(gap) AS checked,
       count(*) FILTER (abs(gap) > 0.005) AS mismatched,
       count(*) FILTER (abs(gap) > 0.005 AND abs(gap + congestion_surcharge) <= 0.005) AS surcharge_twice,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM gaps GROUP BY ALL"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match yellow trip reversals to the charges they cancel."""
    return quality.match_reversals(
        read_table(spark, data_dir, "yellow_tripdata"), YELLOW
    )


REVERSALS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, abs(total_amount) AS amount,
       count(*) FILTER (total_amount > 0) AS charges, count(*) FILTER (total_amount < 0) AS reversals,
       greatest(reversals - charges, 0) AS unmatched
FROM yellow_tripdata WHERE isfinite(total_amount) AND total_amount <> 0
GROUP BY 1, 2, 3, 4, 5, 6 HAVING reversals > 0"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the billed amount per service and source month."""
    return estimates.estimate_amount_quantiles(read_all_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of yellow trips and routes, per source month and overall."""
    return estimates.estimate_distinct_trips(
        read_table(spark, data_dir, "yellow_tripdata"), YELLOW
    )

"""Table maintenance plans that deduplicate, merge, upsert and repartition the stored trips."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import GREEN, YELLOW
from tripyard.jobs import convert, maintenance, marts
from tripyard.jobs.loading import replace_rows
from tripyard.plans.sql_parts import (
    ALL_TRIPS,
    LATEST_ISSUES,
    TRIP_SECONDS,
    column_list_sql,
    columns_nan_to_null_sql,
    sum_amount_sql,
    nan_to_null_sql,
)
from tripyard.reports.quality import reconcile_months
from tripyard.sinks.lake import scratch_lake
from tripyard.sources.tables import (
    REISSUES_SCHEMA,
    read_all_trips,
    read_table,
    table_path,
)


def parquet_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the yellow trips partitioned by actual pickup month, and summarize each partition's file layout."""
    source = table_path(data_dir, "yellow_tripdata")
    report = convert.consolidate(
        spark, "yellow", source, scratch_lake(spark), "yellow_by_pickup_month"
    )
    return convert.describe_layout(report.table.read(), "yellow")


# Covers every column except the file count, which is an implementation detail of the job.
PICKUP_MONTHS_SQL = f"""
SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month, count(*) AS trips,
       count(DISTINCT source_month) AS source_months, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup, {sum_amount_sql("total_amount")}
FROM yellow_tripdata GROUP BY 1"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated yellow trips with their occurrence counts, and return the table."""
    trips = read_table(spark, data_dir, "yellow_tripdata")
    return maintenance.dedupe_trips(
        trips, YELLOW, scratch_lake(spark).table("distinct_trips")
    ).table.read()


DISTINCT_TRIPS_SQL = f"""
SELECT min(source_month) AS source_month, {column_list_sql(YELLOW)}, count(*) AS copies
FROM (SELECT source_month, {columns_nan_to_null_sql(YELLOW)} FROM yellow_tripdata) GROUP BY ALL"""


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green trips, merge the revisions into that table, and return the newly inserted trips."""
    table = replace_rows(
        read_table(spark, data_dir, "green_tripdata"),
        scratch_lake(spark).table("green_trips"),
    ).table
    return maintenance.merge_new_trips(
        read_table(spark, data_dir, "green_reissues"), GREEN, table
    )


NEW_TRIPS_SQL = f"""
SELECT * FROM (SELECT source_month, issued_at, {columns_nan_to_null_sql(GREEN)} FROM green_reissues) AS offered
ANTI JOIN (SELECT {columns_nan_to_null_sql(GREEN)} FROM green_tripdata) AS held
  ON {" AND ".join(f"offered.{column} IS NOT DISTINCT FROM held.{column}" for column in GREEN.columns)}
QUALIFY row_number() OVER (PARTITION BY {column_list_sql(GREEN)} ORDER BY issued_at, source_month) = 1"""


def month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green trips partitioned by source month, upsert the revisions, and return the table."""
    table = scratch_lake(spark).partitioned_table("green_trips", "source_month")
    maintenance.load_initial_revisions(
        read_table(spark, data_dir, "green_tripdata"), table
    )
    maintenance.upsert_months(read_table(spark, data_dir, "green_reissues"), table)
    return table.read().select(*REISSUES_SCHEMA.names)


CURRENT_MONTHS_SQL = f"""
WITH {LATEST_ISSUES} SELECT source_month, issued_at, {columns_nan_to_null_sql(GREEN)} FROM newest_issues"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips that are added, removed or have a different occurrence count in the latest revisions."""
    trips = read_table(spark, data_dir, "green_tripdata")
    revisions = read_table(spark, data_dir, "green_reissues")
    return maintenance.diff_latest_revisions(trips, revisions, GREEN)


REISSUE_DIFF_SQL = f"""
WITH {LATEST_ISSUES},
sides AS (
    SELECT 'before' AS side, source_month, {columns_nan_to_null_sql(GREEN)} FROM green_tripdata
    UNION ALL SELECT 'after', source_month, {columns_nan_to_null_sql(GREEN)} FROM newest_issues
)
SELECT source_month, {column_list_sql(GREEN)},
       count(*) FILTER (side = 'before') AS copies_before, count(*) FILTER (side = 'after') AS copies_after
FROM sides GROUP BY ALL HAVING copies_before <> copies_after"""


def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded green trips against the current source data, per source month."""
    trips = read_table(spark, data_dir, "green_tripdata")
    revisions = read_table(spark, data_dir, "green_reissues")
    return reconcile_months(
        trips, maintenance.get_current_rows(trips, revisions), GREEN
    )


MONTH_STATUS_SQL = f"""
WITH {LATEST_ISSUES}
SELECT source_month, coalesce(loaded, 0) AS loaded_trips, source_trips,
       CASE WHEN loaded IS NULL THEN 'missing'
            WHEN source_month IN (SELECT source_month FROM ({REISSUE_DIFF_SQL})) THEN 'changed'
            ELSE 'same' END AS status
FROM (SELECT source_month, count(*) AS source_trips FROM newest_issues GROUP BY 1)
LEFT JOIN (SELECT source_month, count(*) AS loaded FROM green_tripdata GROUP BY 1) USING (source_month)"""


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow and green trips to one table with a common schema, and return it."""
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    green = read_table(spark, data_dir, "green_tripdata")
    table = marts.write_unified_trips(yellow, green, scratch_lake(spark)).table
    return table.read().selectExpr(
        "service", "source_month", "* EXCEPT (service, source_month)"
    )


UNIFIED_TRIPS_SQL = f"""
WITH {ALL_TRIPS}
SELECT service, source_month, {columns_nan_to_null_sql(YELLOW).replace("tpep_", "")}, {nan_to_null_sql("ehail_fee")}, trip_type
FROM all_trips"""


def clean_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated yellow and green trips, excluding invalid and reversed ones, and return the table."""
    return marts.write_clean_trips(
        read_all_trips(spark, data_dir), scratch_lake(spark)
    ).table.read()


CLEAN_TRIPS_SQL = f"""
WITH trips AS (SELECT DISTINCT * EXCLUDE (source_month) FROM ({UNIFIED_TRIPS_SQL}))
SELECT * FROM trips AS t
WHERE {TRIP_SECONDS} > 0 AND {TRIP_SECONDS} <= 86400 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND coalesce(passenger_count, 1) > 0 AND coalesce(trip_distance, 1) > 0 AND coalesce(total_amount, 0) >= 0
  AND NOT EXISTS (
      SELECT 1 FROM trips AS r
      WHERE r.total_amount < 0 AND -r.total_amount = t.total_amount
        AND r.service = t.service AND r.VendorID IS NOT DISTINCT FROM t.VendorID
        AND r.pickup_datetime = t.pickup_datetime AND r.dropoff_datetime = t.dropoff_datetime
        AND r.PULocationID = t.PULocationID AND r.DOLocationID = t.DOLocationID
  )"""

"""Plans that run the streaming jobs over the stored Parquet files and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import GREEN, YELLOW
from tripyard.jobs.maintenance import describe_months, load_initial_revisions
from tripyard.plans.labels import labelled_trips_sql
from tripyard.plans.sql_parts import (
    LATEST_ISSUES,
    columns_nan_to_null_sql,
    sum_amount_sql,
)
from tripyard.sinks.lake import scratch_lake
from tripyard.sources.tables import SCHEMAS, read_table, table_path
from tripyard.streaming import trips as streams
from tripyard.streaming.runner import read_parquet_stream


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def stream_hourly_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the yellow trip stream into trip counts and revenue per pickup hour and zone."""
    table = scratch_lake(spark).partitioned_table("hourly_zone_totals", "pickup_month")
    streams.update_hourly_zone_totals(
        _read_stream(spark, data_dir, "yellow_tripdata"), YELLOW, table
    )
    return table.read().drop("pickup_month")


HOURLY_ZONE_TOTALS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID, count(*) AS trips,
       {sum_amount_sql("total_amount")}
FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""


def stream_trip_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the green trip stream with zone labels."""
    table = scratch_lake(spark).table("labelled_trips")
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    streams.append_labelled_trips(
        _read_stream(spark, data_dir, "green_tripdata"), zones, GREEN, table
    )
    return table.read()


LABELLED_GREEN_TRIPS_SQL = labelled_trips_sql(GREEN)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate green trips across the original and revision streams."""
    table = scratch_lake(spark).partitioned_table("distinct_trips", "load_batch")
    revisions = _read_stream(spark, data_dir, "green_reissues").drop("issued_at")
    streams.append_deduplicated_trips(
        _read_stream(spark, data_dir, "green_tripdata").union(revisions), GREEN, table
    )
    return table.read().drop("load_batch")


DISTINCT_GREEN_TRIPS_SQL = f"""
SELECT {columns_nan_to_null_sql(GREEN)} FROM green_tripdata UNION SELECT {columns_nan_to_null_sql(GREEN)} FROM green_reissues"""


def stream_max_tip_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pickup zone's maximum tip in the green trip stream and the number of trips tied for it."""
    table = scratch_lake(spark).table("max_tip_by_zone")
    streams.update_max_tip_by_zone(
        _read_stream(spark, data_dir, "green_tripdata"), GREEN, table
    )
    return table.read()


MAX_TIP_BY_ZONE_SQL = """
WITH tips AS (
    SELECT *, max(tip_amount) OVER (PARTITION BY PULocationID) AS max_tip
    FROM green_tripdata WHERE PULocationID IS NOT NULL AND NOT isnan(tip_amount)
)
SELECT PULocationID, count(*) AS trips, max_tip, count(*) FILTER (tip_amount = max_tip) AS tied_trips,
       min(lpep_pickup_datetime) FILTER (tip_amount = max_tip) AS first_pickup
FROM tips GROUP BY ALL"""


def stream_month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green trips, upsert the revision stream into that table, and return totals per source month."""
    table = scratch_lake(spark).partitioned_table(
        "green_trips", "source_month", "load_batch"
    )
    load_initial_revisions(read_table(spark, data_dir, "green_tripdata"), table)
    streams.upsert_latest_issues(_read_stream(spark, data_dir, "green_reissues"), table)
    return describe_months(table.read())


CURRENT_MONTH_TOTALS_SQL = f"""
WITH {LATEST_ISSUES}
SELECT source_month, issued_at, count(*) AS trips, {sum_amount_sql("tip_amount")}, {sum_amount_sql("total_amount")}
FROM newest_issues GROUP BY 1, 2"""

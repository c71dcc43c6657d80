"""Plans that process the fleet files recorded in the download response log."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import (
    BIGINT,
    DOUBLE,
    GREEN,
    ROUTE_COLUMNS,
    WALL_CLOCK,
    build_schema,
)
from tripyard.jobs import backfill, fleet_files
from tripyard.sinks.lake import scratch_lake
from tripyard.sources.downloads import replay
from tripyard.sources.tables import read_table
from tripyard.workspace import scratch_folder

# Columns that consumers of the merged fleet trips depend on. Some fleets store counts and codes as double.
FLEET_COLUMNS = build_schema(
    VendorID=BIGINT,
    lpep_pickup_datetime=WALL_CLOCK,
    lpep_dropoff_datetime=WALL_CLOCK,
    PULocationID=BIGINT,
    DOLocationID=BIGINT,
    tip_amount=DOUBLE,
    passenger_count=DOUBLE,
    payment_type=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    booking_fee=DOUBLE,
)


def url_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the file for each logged URL, with one retry, and return the outcome of each download."""
    return replay(
        read_table(spark, data_dir, "fetch_responses"),
        scratch_folder(spark, "downloads"),
    ).drop("path")


FETCH_OUTCOMES_SQL = """
WITH answers AS (
    SELECT url, body, CAST(row_number() OVER (PARTITION BY url ORDER BY attempt) AS INTEGER) AS attempts,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN body IS NULL OR content_length <> octet_length(body) THEN 'truncated'
                ELSE 'ok' END AS outcome
    FROM fetch_responses
)
SELECT url, attempts, outcome,
       if(outcome = 'ok', octet_length(body), NULL) AS n_bytes, if(outcome = 'ok', sha256(body), NULL) AS sha256
FROM answers WHERE attempts <= 2
QUALIFY attempts = coalesce(min(attempts) FILTER (outcome = 'ok') OVER (PARTITION BY url),
                            max(attempts) OVER (PARTITION BY url))"""


def csv_gzip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps, zone IDs and tip of every trip in the intact CSV downloads."""
    trips = fleet_files.scan_csv_downloads(
        read_table(spark, data_dir, "fetch_responses"), GREEN
    ).rows(index="file")
    return trips.selectExpr(
        "file_name AS url",
        "index",
        GREEN.pickup,
        GREEN.dropoff,
        *ROUTE_COLUMNS,
        "tip_amount",
    )


def monthly_scan(
    spark: SparkSession,
    data_dir: str,
    template: str = "green_tripdata_{year}-{month}.parquet",
    year: int = 2022,
) -> DataFrame:
    """Report which months of ``year`` have a readable file for each fleet."""
    return fleet_files.check_months(
        read_table(spark, data_dir, "fetch_responses"), template, year
    )


def fleet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name variants and data types of each column across fleets."""
    return fleet_files.schema_drift(read_table(spark, data_dir, "fetch_responses"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fleets' Parquet files into one dataset, allowing schema drift, and read it back."""
    responses = read_table(spark, data_dir, "fetch_responses")
    merged = fleet_files.merge_by_name(
        responses, FLEET_COLUMNS, scratch_lake(spark).table("fleet_trips")
    ).table
    cast_exprs = (
        f"try_cast({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in FLEET_COLUMNS
    )
    return merged.read().selectExpr("url", *cast_exprs)


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fleets whose files all share one schema, and return each file's validation result."""
    responses = read_table(spark, data_dir, "fetch_responses")
    return fleet_files.merge_matching_folders(
        responses, scratch_lake(spark).table("fleet_trips")
    ).files


def fleet_backfill_job(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the fleet backfill ``runs`` times by replaying the logged responses, and return each URL's status."""
    responses = read_table(spark, data_dir, "fetch_responses")
    tables = backfill.open_backfill(scratch_lake(spark), GREEN)
    fetcher = backfill.make_replay_fetcher(responses)
    for _ in range(runs):
        backfill.run_backfill(tables, responses.select("url"), fetcher)
    return backfill.describe_backfill(tables)

"""Schemas and readers for the tables in a data folder, each stored at ``<folder>/<name>.parquet``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from tripyard.datasets import (
    BIGINT,
    GREEN,
    TEXT,
    WALL_CLOCK,
    YELLOW,
    ZONE,
    Dataset,
    build_schema,
)

CSV_LINES_SCHEMA = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
RESPONSES_SCHEMA = build_schema(
    url=TEXT,
    attempt=BIGINT,
    http_status=BIGINT,
    content_length=BIGINT,
    body=BinaryType(),
)
REISSUES_SCHEMA = StructType(
    [*build_schema(source_month=TEXT, issued_at=WALL_CLOCK), *GREEN.schema]
)

SCHEMAS = {
    "yellow_tripdata": YELLOW.monthly_schema,
    "green_tripdata": GREEN.monthly_schema,
    "green_reissues": REISSUES_SCHEMA,
    "taxi_zone_lookup": ZONE.schema,
    "yellow_csv_lines": CSV_LINES_SCHEMA,
    "green_csv_lines": CSV_LINES_SCHEMA,
    "zone_csv_lines": CSV_LINES_SCHEMA,
    "fetch_responses": RESPONSES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a stored table as a temp view and return the view name, suffixed to avoid shadowing other tables."""
    view_name = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir)).hex[:12]}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name


def standardize_trip_columns(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``service`` column and rename the timestamp columns to ``pickup_datetime`` and ``dropoff_datetime``."""
    renamed = trips.withColumnsRenamed(
        {dataset.pickup: "pickup_datetime", dataset.dropoff: "dropoff_datetime"}
    )
    return renamed.selectExpr(f"'{dataset.kind}' AS service", "*")


def union_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Union yellow and green trips using standardized column names. Green-only columns are null for yellow trips."""
    return standardize_trip_columns(yellow, YELLOW).unionByName(
        standardize_trip_columns(green, GREEN), allowMissingColumns=True
    )


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_services(
        read_table(spark, data_dir, "yellow_tripdata"),
        read_table(spark, data_dir, "green_tripdata"),
    )

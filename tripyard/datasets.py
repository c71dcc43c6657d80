"""Schemas and metadata for the three source datasets: yellow trips, green trips and the zone lookup."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripyard.errors import SettingsError

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()

ROUTE_COLUMNS = ["PULocationID", "DOLocationID"]

# The charges that should add up to total_amount.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """Schema and table metadata for a source dataset.

    ``table`` is the default target for CSV loads, ``lake_name`` is the published dataset's name, and
    ``pickup`` and ``dropoff`` are the timestamp columns of a trip dataset.
    """

    kind: str
    schema: StructType
    table: str
    lake_name: str
    pickup: str | None = None
    dropoff: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def monthly_schema(self) -> StructType:
        """The dataset schema with a leading ``source_month`` column for the month of the source file."""
        return StructType([StructField("source_month", TEXT), *self.schema])


# Column names and order match the source files.
YELLOW = Dataset(
    kind="yellow",
    table="yellow_taxi_trips",
    lake_name="yellow_tripdata",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    schema=build_schema(
        VendorID=BIGINT,
        tpep_pickup_datetime=WALL_CLOCK,
        tpep_dropoff_datetime=WALL_CLOCK,
        passenger_count=BIGINT,
        trip_distance=DOUBLE,
        RatecodeID=BIGINT,
        store_and_fwd_flag=TEXT,
        PULocationID=BIGINT,
        DOLocationID=BIGINT,
        payment_type=BIGINT,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        congestion_surcharge=DOUBLE,
    ),
)

GREEN = Dataset(
    kind="green",
    table="green_taxi_trips",
    lake_name="green_tripdata",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    schema=build_schema(
        VendorID=BIGINT,
        lpep_pickup_datetime=WALL_CLOCK,
        lpep_dropoff_datetime=WALL_CLOCK,
        store_and_fwd_flag=TEXT,
        RatecodeID=BIGINT,
        PULocationID=BIGINT,
        DOLocationID=BIGINT,
        passenger_count=BIGINT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        ehail_fee=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=BIGINT,
        trip_type=BIGINT,
        congestion_surcharge=DOUBLE,
    ),
)

ZONE = Dataset(
    kind="zone",
    table="taxi_zones",
    lake_name="taxi_zone_lookup",
    schema=build_schema(LocationID=BIGINT, Borough=TEXT, Zone=TEXT, service_zone=TEXT),
)

DATASETS = {dataset.kind: dataset for dataset in (YELLOW, GREEN, ZONE)}


def get_dataset(kind: str) -> Dataset:
    """Return the dataset for ``kind``."""
    if kind not in DATASETS:
        raise SettingsError(
            f"unknown dataset kind {kind!r}; expected one of {', '.join(DATASETS)}"
        )
    return DATASETS[kind]


def get_trip_dataset(kind: str) -> Dataset:
    """Return the dataset for ``kind``, raising ``SettingsError`` if it is not a trip dataset."""
    if get_dataset(kind).pickup is None:
        raise SettingsError(f"the {kind} dataset holds no trips")
    return DATASETS[kind]

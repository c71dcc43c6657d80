"""Denormalized trip tables, materialized so that analysts do not need to repeat the joins."""

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS, Dataset
from tripyard.functions.values import nan_to_null
from tripyard.jobs.loading import LoadReport, replace_rows
from tripyard.reports.labels import label_trips
from tripyard.reports.quality import VIOLATES_ANY_RULE
from tripyard.sinks.lake import Lake
from tripyard.sources.tables import union_services


def write_unified_trips(
    yellow: DataFrame, green: DataFrame, lake: Lake, table: str = "trips"
) -> LoadReport:
    """Overwrite ``table`` with trips from both services, partitioned by ``service`` and ``source_month``."""
    return replace_rows(
        union_services(yellow, green),
        lake.partitioned_table(table, "service", "source_month"),
    )


def write_labelled_trips(
    trips: DataFrame,
    zones: DataFrame,
    dataset: Dataset,
    lake: Lake,
    table: str = "labelled_trips",
) -> LoadReport:
    """Overwrite ``table`` with trips and their pickup and drop-off labels, partitioned by ``source_month``."""
    labelled_df = label_trips(trips, zones, dataset, keep=["source_month"])
    return replace_rows(labelled_df, lake.partitioned_table(table, "source_month"))


def write_clean_trips(
    trips: DataFrame, lake: Lake, table: str = "clean_trips"
) -> LoadReport:
    """Overwrite ``table`` with the output of :func:`clean_trips`."""
    return replace_rows(clean_trips(trips), lake.table(table))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Return valid, deduplicated trips from both services.

    Drops duplicates, trips that violate a data quality rule, and trips cancelled by a reversal.
    Deduplication runs first to keep the per-charge window partitions small.
    """
    charge_key = ", ".join(
        [
            "service",
            "VendorID",
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE_COLUMNS,
            "abs(total_amount)",
        ]
    )
    is_valid = f"({VIOLATES_ANY_RULE}) IS NOT TRUE"
    deduped_df = (
        nan_to_null(trips)
        .drop("source_month")
        .filter(f"{is_valid} OR total_amount < 0")
        .distinct()
    )
    flagged_df = deduped_df.selectExpr(
        "*", f"min(total_amount) OVER (PARTITION BY {charge_key}) < 0 AS cancelled"
    )
    return flagged_df.filter(f"{is_valid} AND cancelled IS NOT TRUE").drop("cancelled")

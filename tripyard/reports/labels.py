"""Zone label enrichment and data quality checks for the zone lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS, Dataset
from tripyard.functions.sql import aliased_columns
from tripyard.functions.values import null_if_nan, zone_label
from tripyard.operators.joins import Lookup, join_roles


def label_trips(
    trips: DataFrame, zones: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by each trip's timestamps, total, ``pickup_loc`` and ``dropoff_loc``.

    Uses inner joins: an unmatched zone id drops the trip and a duplicate lookup key duplicates it.
    :func:`audit_zone_keys` finds such ids. ``trips`` may be a streaming DataFrame.
    """
    timestamp_columns = [dataset.pickup, dataset.dropoff]
    projected = trips.select(
        *keep,
        *timestamp_columns,
        *ROUTE_COLUMNS,
        *aliased_columns(total_amount=null_if_nan("total_amount")),
    )
    roles = {"PULocationID": "pickup_loc", "DOLocationID": "dropoff_loc"}
    labelled = join_roles(
        projected, Lookup.stored(zones), "LocationID", zone_label(), roles
    )
    return labelled.select(*keep, *timestamp_columns, "total_amount", *roles.values())


def deduplicate_zones(zones: DataFrame, **columns: str) -> DataFrame:
    """Return one row per zone id with the minimum of each expression, so joins to it cannot fan out."""
    min_exprs = {name: f"min({expression})" for name, expression in columns.items()}
    return (
        zones.filter("LocationID IS NOT NULL")
        .groupBy("LocationID")
        .agg(*aliased_columns(**min_exprs))
    )


def audit_zone_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone ids in ``trips`` that do not match exactly one lookup row, with affected trip counts."""
    trip_counts = (
        trips.selectExpr(
            "service",
            "stack(2, 'pickup', PULocationID, 'dropoff', DOLocationID) AS (zone_role, location_id)",
        )
        .groupBy("service", "zone_role", "location_id")
        .agg(*aliased_columns(trips="count(*)"))
    )
    lookup_counts = zones.groupBy(*aliased_columns(location_id="LocationID")).agg(
        *aliased_columns(listed="count(*)")
    )
    problem_expr = "CASE WHEN location_id IS NULL THEN 'null_id' WHEN listed IS NULL THEN 'unlisted' ELSE 'repeated' END"
    return (
        trip_counts.join(lookup_counts, "location_id", "left")
        .filter("listed IS DISTINCT FROM 1")
        .select(
            "service",
            "zone_role",
            "location_id",
            *aliased_columns(lookup_rows="coalesce(listed, 0)", problem=problem_expr),
            "trips",
        )
    )


def compare_zone_labels(
    database_zones: DataFrame, lake_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the zone ids labelled differently in the two lookups or missing from one, with counts of trips to or from each."""
    mismatches = (
        deduplicate_zones(database_zones, database_label=zone_label())
        .join(
            deduplicate_zones(lake_zones, lake_label=zone_label()), "LocationID", "full"
        )
        .filter("database_label IS DISTINCT FROM lake_label")
    )
    trip_counts = (
        trips.selectExpr(
            "explode(array(PULocationID, nullif(DOLocationID, PULocationID))) AS LocationID"
        )
        .groupBy("LocationID")
        .agg(*aliased_columns(trips="count(*)"))
    )
    return mismatches.join(trip_counts, "LocationID", "left").fillna(0, ["trips"])

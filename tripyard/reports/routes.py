"""Route reports. A route is an ordered pair of a pickup zone and a drop-off zone."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS, Dataset
from tripyard.functions.sql import aliased_columns
from tripyard.functions.trips import HAS_ROUTE, TRIP_SECONDS
from tripyard.functions.values import is_finite
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.quantiles import MEDIAN, exact_quantiles


def route_counts(trips: DataFrame, *group_columns: str) -> DataFrame:
    """Count trips per route and any additional ``group_columns``."""
    return (
        trips.filter(HAS_ROUTE)
        .groupBy(*group_columns, *ROUTE_COLUMNS)
        .agg(*aliased_columns(trips="count(*)"))
    )


def top_dropoffs_per_zone(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most common drop-off zones per service and pickup zone, breaking ties by lowest zone id."""
    zone_window = "PARTITION BY service, PULocationID"
    return (
        route_counts(trips, "service")
        .selectExpr(
            "service",
            "PULocationID",
            f"row_number() OVER ({zone_window} ORDER BY trips DESC, DOLocationID) AS place",
            "DOLocationID",
            "trips",
            f"trips / sum(trips) OVER ({zone_window}) AS share",
        )
        .filter(f"place <= {top_n}")
    )


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum duration of each route, in seconds."""
    valid_trips = trips.filter(f"{HAS_ROUTE} AND dropoff_datetime > pickup_datetime")
    percentiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    duration_stats = exact_quantiles(
        valid_trips, ROUTE_COLUMNS, TRIP_SECONDS, percentiles
    )
    return duration_stats.selectExpr(
        *ROUTE_COLUMNS, "n_rows AS trips", *percentiles, "max_value AS max_seconds"
    )


def fare_outliers_by_route(
    trips: DataFrame, dataset: Dataset, factor: float = 2, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the route's exact median, on routes with at least ``min_trips`` trips."""
    valid_trips = trips.filter(
        f"{HAS_ROUTE} AND {is_finite('fare_amount')} AND fare_amount > 0"
    )
    fares = valid_trips.select(dataset.pickup, *ROUTE_COLUMNS, "fare_amount")
    routes_with_outliers = Lookup.computed(
        exact_quantiles(fares, ROUTE_COLUMNS, "fare_amount", {"median_fare": MEDIAN})
        .filter(f"n_rows >= {min_trips} AND max_value > {factor} * median_fare")
        .selectExpr(*ROUTE_COLUMNS, "n_rows AS route_trips", "median_fare")
    )
    outliers = join_lookup(fares, routes_with_outliers, ROUTE_COLUMNS).filter(
        f"fare_amount > {factor} * median_fare"
    )
    return outliers.select(*fares.columns, "route_trips", "median_fare")

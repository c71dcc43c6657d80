"""Low-cost profiling of loaded trips: one scan, shuffling only aggregates whose size does not grow with the trip count."""

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS, Dataset
from tripyard.functions.sql import aliased_columns
from tripyard.functions.trips import HAS_ROUTE
from tripyard.functions.values import is_finite, row_hash, normalize_floats
from tripyard.reports.routes import route_counts

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_amount_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``total_amount`` per service and source month."""
    quantiles_expr = (
        f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        trips.filter(is_finite("total_amount"))
        .groupBy("service", "source_month")
        .agg(*aliased_columns(trips="count(*)", found=quantiles_expr))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def estimate_distinct_trips(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Estimate distinct trips and routes per source month, plus a grand total with a null ``source_month``.

    A distinct trip count far below the row count indicates a month that was loaded twice. The grand
    total merges the monthly sketches instead of rescanning the trips.
    """
    route_hash_expr = f"if({HAS_ROUTE}, xxhash64({', '.join(ROUTE_COLUMNS)}), NULL)"
    return (
        normalize_floats(trips)
        .select(
            "source_month",
            *aliased_columns(trip=row_hash(dataset.columns), route=route_hash_expr),
        )
        .groupBy("source_month")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                trips=f"hll_sketch_agg(trip, {SKETCH_BITS})",
                routes=f"hll_sketch_agg(route, {SKETCH_BITS})",
            )
        )
        .selectExpr(
            "explode(array(source_month, NULL)) AS source_month",
            "n_rows",
            "trips",
            "routes",
        )
        .union(trips.sparkSession.sql("SELECT NULL, 0, NULL, NULL"))
        .groupBy("source_month")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                distinct_trips="hll_sketch_estimate(hll_union_agg(trips, true))",
                distinct_routes="hll_sketch_estimate(hll_union_agg(routes, true))",
            )
        )
    )


def find_frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of all trips with a route.

    One counter per route takes about as much space as a sketch would, so the counts are exact.
    """
    routes = route_counts(trips)
    with_total = routes.withColumn(
        "all_trips", routes.selectExpr("sum(trips)").scalar()
    )
    return with_total.filter(
        f"trips * {support_denominator} >= all_trips"
    ).withColumnRenamed("trips", "estimated_trips")

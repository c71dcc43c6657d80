"""Graph analysis of zones. Trips are aggregated to routes once, and the iterative algorithms read only the routes."""

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS
from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.trips import TRIP_SECONDS
from tripyard.operators.graph import pagerank, pointer_components, shortest_paths
from tripyard.operators.quantiles import MEDIAN, exact_quantiles
from tripyard.reports.routes import route_counts

MIN_EDGE_SECONDS = 60
MIN_EDGE_TRIPS = 3

_ROUTE_AS_EDGE = ["PULocationID AS source", "DOLocationID AS target"]


def zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank ``score`` on the route graph, with edges weighted by trip count."""
    edges = route_counts(trips).selectExpr(*_ROUTE_AS_EDGE, "trips AS weight")
    return pagerank(edges).selectExpr(
        "node AS LocationID", "out_weight AS departures", "score"
    )


def zone_fastest_paths(
    trips: DataFrame, zones: DataFrame, start_zone: str
) -> DataFrame:
    """Compute the shortest travel time from ``start_zone`` to every reachable zone, allowing multi-hop paths.

    Each route with at least ``MIN_EDGE_TRIPS`` trips is an edge whose cost is its median duration.
    """
    durations = trips.selectExpr(
        *ROUTE_COLUMNS, f"floor({TRIP_SECONDS}) AS seconds"
    ).filter(f"PULocationID <> DOLocationID AND seconds >= {MIN_EDGE_SECONDS}")
    edges = (
        exact_quantiles(durations, ROUTE_COLUMNS, "seconds", {"median_seconds": MEDIAN})
        .filter(f"n_rows >= {MIN_EDGE_TRIPS}")
        .selectExpr(*_ROUTE_AS_EDGE, "bigint(median_seconds) AS cost")
    )
    start_nodes = zones.filter(
        f"Zone = {literal(start_zone)} AND LocationID IS NOT NULL"
    ).selectExpr("LocationID AS node")
    paths = shortest_paths(edges, start_nodes)
    return paths.selectExpr(
        "node AS LocationID", "total_cost AS travel_seconds", "hops AS legs"
    )


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into catchment areas by linking each to ``main_dropoff``, its most common destination other than itself."""
    # Each route emits a candidate target for its pickup zone, and a null candidate so its drop-off zone is also a node.
    candidate_expr = "if(PULocationID = DOLocationID, NULL, struct(-trips AS rank, DOLocationID AS target))"
    pointers = (
        route_counts(trips)
        .selectExpr(
            f"stack(2, PULocationID, {candidate_expr}, DOLocationID, NULL) AS (node, choice)"
        )
        .groupBy("node")
        .agg(*aliased_columns(target="min(choice).target"))
    )
    node_components = pointer_components(pointers)
    catchments = node_components.groupBy("component").agg(
        *aliased_columns(catchment_id="min(node)", catchment_zones="count(*)")
    )
    zones = node_components.join(catchments, "component")
    return zones.selectExpr(
        "node AS LocationID",
        "target AS main_dropoff",
        "catchment_id",
        "catchment_zones",
    )

"""Peer-group anomaly scoring, to detect meter faults that pass every static validation rule.

Ten miles is a normal distance and five dollars a normal fare, but not on the same trip. Each check
compares one measure of a trip with the same measure on comparable trips.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.trips import TRAFFIC_HOUR, TRIP_MINUTES
from tripyard.functions.values import finite_or_null
from tripyard.operators.joins import Lookup, join_lookup, join_roles
from tripyard.reports.quality import BILLING_DISCREPANCY
from tripyard.workspace import materialize


class AnomalyCheck(NamedTuple):
    """A ``measure``, its minimum log-scale spread, and the ``peers`` keys that define successively narrower groups."""

    measure: str
    least_spread: float
    peers: tuple[str, ...]


def _log_bucket(expr: str, buckets_per_unit: int) -> str:
    return f"floor({buckets_per_unit} * ln(1 + abs({finite_or_null(expr)})))"


_DISTANCE_BUCKETS = _log_bucket("trip_distance", 2), _log_bucket("trip_distance", 6)

# Use absolute amounts so that a reversal gets the same score as the trip it cancels.
CHECKS = {
    "distance_for_route": AnomalyCheck(
        "trip_distance", 0.15, ("PULocationID", "DOLocationID")
    ),
    "duration_for_distance": AnomalyCheck(
        TRIP_MINUTES, 0.2, (*_DISTANCE_BUCKETS, f"({TRAFFIC_HOUR}) DIV 6")
    ),
    "fare_for_distance": AnomalyCheck(
        "abs(fare_amount)", 0.1, (*_DISTANCE_BUCKETS, "service", "RatecodeID")
    ),
    "tip_for_fare": AnomalyCheck(
        "abs(tip_amount)", 0.5, ("payment_type", _log_bucket("fare_amount", 1))
    ),
    "total_for_charges": AnomalyCheck(
        f"abs({BILLING_DISCREPANCY})", 0.5, ("service", "VendorID")
    ),
}

# Quartiles of smaller groups are unreliable, so their trips fall back to the next wider peer group.
MIN_PEERS = 8

_BINS_PER_UNIT = 50
_IQR_IN_SIGMAS = 1.349


def score_trips(trips: DataFrame) -> DataFrame:
    """Add a robust z-score for each check, their Euclidean norm as ``anomaly_score``, and the ``main_reason``.

    Z-scores use the peer group's median and interquartile range on a log scale, so outliers have
    little effect on the baseline. The peer group is the narrowest one with enough trips: for example
    the route, falling back to the pickup zone and then to all trips. A z-score is therefore only
    null if the trip's measure is missing. Scores above about 6 are worth investigating.
    """
    measures_df = trips.select(
        "*",
        *aliased_columns(
            **{f"{name}_raw": check.measure for name, check in CHECKS.items()}
        ),
    ).select(
        *trips.columns,
        *aliased_columns(
            **{f"{name}_value": _log_scale(f"{name}_raw") for name in CHECKS}
        ),
        *aliased_columns(
            **{
                f"{name}_peers": _peer_group_keys(name, check)
                for name, check in CHECKS.items()
            }
        ),
    )
    keyed_df = measures_df.select(
        "*",
        *aliased_columns(
            **{f"{name}_closest": f"element_at({name}_peers, -1)" for name in CHECKS}
        ),
    )
    roles = {f"{name}_closest": f"{name}_usual" for name in CHECKS}
    joined_df = join_roles(
        keyed_df, _compute_peer_stats(measures_df), "closest", "usual", roles, "left"
    )
    z_score_exprs = {
        name: f"({name}_value - {name}_usual.median) / greatest({name}_usual.spread, {check.least_spread}D)"
        for name, check in CHECKS.items()
    }
    score_expr = (
        f"sqrt({' + '.join(f'coalesce({name} * {name}, 0)' for name in CHECKS)})"
    )
    max_abs_expr = f"greatest({', '.join(f'abs({name})' for name in CHECKS)})"
    reason_expr = f"CASE {max_abs_expr} {' '.join(f'WHEN abs({name}) THEN {literal(name)}' for name in CHECKS)} END"
    z_scores_df = joined_df.select(*trips.columns, *aliased_columns(**z_score_exprs))
    return z_scores_df.select(
        "*", *aliased_columns(anomaly_score=score_expr, main_reason=reason_expr)
    )


def _log_scale(expr: str) -> str:
    return f"signum({expr}) * ln(1 + abs({finite_or_null(expr)}))"


def _peer_group_keys(name: str, check: AnomalyCheck) -> str:
    """Build a SQL array of hash keys for a trip's peer groups, from the widest (all trips) to the narrowest."""
    columns = [
        literal(name),
        *(f"{column}, isnull({column})" for column in check.peers),
    ]
    return f"array({', '.join(f'xxhash64({', '.join(columns[: depth + 1])})' for depth in range(len(columns)))})"


def _compute_peer_stats(measures_df: DataFrame) -> Lookup:
    """Compute the baseline median and spread (``usual``) for each ``closest`` group from pre-aggregated histograms."""
    stack_args = ", ".join(f"{name}_peers, {name}_value" for name in CHECKS)
    histograms_df = materialize(
        measures_df.selectExpr(f"stack({len(CHECKS)}, {stack_args}) AS (groups, value)")
        .filter("value IS NOT NULL")
        .groupBy(
            "groups",
            *aliased_columns(bin=f"rint(value * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT}"),
        )
        .agg(*aliased_columns(trips="count(*)"))
    ).selectExpr(
        "element_at(groups, -1) AS closest",
        "posexplode(groups) AS (depth, peers)",
        "bin",
        "trips",
    )
    spread_expr = f"(quartiles[2] - quartiles[0]) / {_IQR_IN_SIGMAS}"
    eligible_groups = Lookup.computed(
        histograms_df.groupBy("peers", "depth")
        .agg(
            *aliased_columns(
                quartiles="percentile(bin, array(0.25, 0.5, 0.75), trips)",
                trips="sum(trips)",
            )
        )
        .filter(f"trips >= {MIN_PEERS} OR depth = 0")
        .selectExpr(
            "peers",
            "depth",
            f"struct(quartiles[1] AS median, {spread_expr} AS spread) AS usual",
        )
    )
    candidates_df = join_lookup(
        histograms_df.select("closest", "peers").distinct(), eligible_groups, ["peers"]
    )
    return Lookup.computed(
        candidates_df.groupBy("closest").agg(
            *aliased_columns(usual="max_by(usual, depth)")
        )
    )

"""Iterative graph algorithms that run to convergence using only joins and aggregations.

Each pass chains a few iterations into one query and is materialized to shared scratch storage, which
truncates the query plan and tolerates executor loss.
"""

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 8
_DOUBLINGS_PER_PASS = 2


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``out_weight`` per ``node`` from edges ``(source, target, weight)``.

    Dangling nodes (those with no outgoing edges) teleport to a uniformly random node, like any other
    random jump. Teleportation thus adds the same constant to every node, and its magnitude only scales
    the result. It is therefore estimated once per pass, and the scores are normalized at the end.
    """
    edges = materialize(edges)
    score_aggs = {
        "total": "sum(score)",
        "stranded": "sum(if(out_weight = 0, score, 0))",
    }
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    ).groupBy("node")
    nodes = Lookup.computed(
        endpoints.agg(*aliased_columns(out_weight="sum(weight)", score="1D")),
        nodes="count(*)",
        **score_aggs,
    )
    # Zero-weight self-loops stop nodes with no incoming edges from being dropped between iterations.
    transitions = Lookup.computed(
        join_lookup(edges.withColumnRenamed("source", "node"), nodes, ["node"])
        .selectExpr("node", "target", f"{damping}D * weight / out_weight AS share")
        .union(nodes.frame.selectExpr("node", "node", "0D"))
    )
    ranks, metrics = nodes.frame, nodes.measures
    converged = not metrics["nodes"]
    while not converged:
        teleport = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / nodes.measures["nodes"]
        scores = ranks.select("node", "score")
        for _ in range(_STEPS_PER_PASS):
            scores = _aggregate_messages(
                scores, transitions, score=f"{teleport}D + sum(score * share)"
            )
        ranks, metrics = materialize_with_metrics(
            scores.join(
                ranks.selectExpr("node", "out_weight", "score AS previous"), "node"
            ),
            change="sum(abs(score - previous))",
            **score_aggs,
        )
        converged = metrics["change"] <= tolerance * metrics["total"]
    return ranks.selectExpr(
        "node", "out_weight", f"score / {metrics['total'] or 1}D AS score"
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Find the shortest path from ``start_nodes`` to each reachable ``node`` over edges ``(source, target, cost)``.

    Returns the minimum ``total_cost`` and the fewest ``hops`` at that cost. Costs must be non-negative
    integers. Paths improve monotonically, so a pass that leaves the totals unchanged has converged.
    """
    edges = materialize(
        edges.selectExpr("source AS node", "target", "cost", "1 AS hop")
    )
    nodes = (
        edges.selectExpr("target AS node").union(start_nodes.select("node")).distinct()
    )
    edge_lookup = Lookup.computed(
        edges.union(nodes.selectExpr("node", "node", "0L", "0"))
    )
    paths = start_nodes.selectExpr("node", "struct(0L AS total_cost, 0 AS hops) AS way")
    prev_metrics = None
    converged = False
    extended_path = (
        "struct(way.total_cost + cost AS total_cost, way.hops + hop AS hops)"
    )
    while not converged:
        for _ in range(_STEPS_PER_PASS):
            paths = _aggregate_messages(paths, edge_lookup, way=f"min({extended_path})")
        paths, metrics = materialize_with_metrics(
            paths,
            nodes="count(*)",
            costs="sum(CAST(way.total_cost AS DECIMAL(20)))",
            hops="sum(way.hops)",
        )
        prev_metrics, converged = metrics, metrics == prev_metrics
    return paths.select("node", "way.*")


def _aggregate_messages(
    node_values: DataFrame, edges: Lookup, **agg_exprs: str
) -> DataFrame:
    """Send each ``node``'s row of ``node_values`` along its ``edges`` and aggregate the messages by ``target``."""
    return (
        node_values.join(edges.hinted, "node")
        .groupBy(*aliased_columns(node="target"))
        .agg(*aliased_columns(**agg_exprs))
    )


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, in a graph with at most one ``target`` per node.

    Uses pointer jumping. Following targets always ends in a cycle, one per component. Each iteration
    doubles the distance of a node's ``ahead`` pointer and tracks the minimum node ID along the path.
    A node's label is the minimum tracked by the node it points ahead to. The algorithm converges
    when every node has the same label as its target.
    """
    state = pointers.selectExpr(
        "node", "target", "coalesce(target, node) AS ahead", "node AS least_seen"
    )
    state, converged = materialize(state), False
    while not converged:
        for _ in range(_DOUBLINGS_PER_PASS):
            successors = state.selectExpr(
                "node AS ahead", "ahead AS further", "least_seen AS component"
            )
            jump_columns = aliased_columns(
                ahead="further", least_seen="least(least_seen, component)"
            )
            state = (
                state.drop("component")
                .join(successors, "ahead")
                .select("node", "target", "component", *jump_columns)
            )
        labelled = state.join(
            state.selectExpr("node AS target", "component AS next_component"),
            "target",
            "left",
        )
        state, metrics = materialize_with_metrics(
            labelled, split="count_if(component <> next_component)"
        )
        converged = not metrics["split"]
    return state.select("node", "target", "component")

"""Test the graph jobs against single-machine reference implementations."""

import heapq

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from tripyard.operators import graph
from tripyard.plans import routes
from tripyard.plans.sql_parts import ALL_TRIPS, TRIP_SECONDS

WEIGHTED_EDGES_SCHEMA = "source long, target long, weight long"


def reference_pagerank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    out_weights = adjacency.sum(axis=1)
    adjacency[out_weights == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.ones(len(nodes))
    )
    ranks = [pytest.approx(score / scores.sum(), abs=1e-10) for score in scores]
    return list(zip(nodes, out_weights, ranks, strict=True))


def dijkstra(edges: list[tuple], start_nodes: list[int]) -> list[tuple]:
    queue = [(0, 0, start) for start in sorted(start_nodes)]
    visited = {}
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, distance, hops)
            for source, target, cost in edges:
                if source == node:
                    heapq.heappush(queue, (distance + cost, hops + 1, target))
    return sorted(visited.values())


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_zone_pagerank(spark, data_dir):
    edges_sql = f"""WITH {ALL_TRIPS} SELECT PULocationID, DOLocationID, count(*) FROM all_trips
                WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL"""
    assert collect_sorted_rows(
        routes.zone_pagerank(spark, data_dir)
    ) == reference_pagerank(sql_rows(edges_sql, data_dir))


def test_pagerank_on_dense_graph(spark):
    edges = [
        (source, target, 1 + source * target % 7)
        for source in range(19)
        for target in range(20)
    ]
    assert collect_sorted_rows(
        graph.pagerank(create_df(spark, WEIGHTED_EDGES_SCHEMA, edges))
    ) == reference_pagerank(edges)


def test_pagerank_with_cycle_self_loop_and_dangling_node(spark):
    edges = [(1, 2, 1), (2, 1, 5), (3, 1, 2), (3, 4, 1), (5, 5, 9), (6, 4, 1)]
    assert collect_sorted_rows(
        graph.pagerank(create_df(spark, WEIGHTED_EDGES_SCHEMA, edges))
    ) == reference_pagerank(edges)


def test_zone_fastest_paths(spark, data_dir):
    edges_sql = f"""WITH {ALL_TRIPS}
        SELECT PULocationID, DOLocationID, list_sort(list(floor({TRIP_SECONDS})))[(count(*) + 1) // 2]
        FROM all_trips WHERE PULocationID <> DOLocationID AND {TRIP_SECONDS} >= 60 GROUP BY 1, 2 HAVING count(*) >= 3"""
    start_nodes = [
        zone
        for (zone,) in sql_rows(
            "SELECT LocationID FROM taxi_zone_lookup WHERE Zone = 'Astoria'", data_dir
        )
    ]
    paths_df = routes.zone_fastest_paths(spark, data_dir)
    assert paths_df.dtypes == [
        ("LocationID", "bigint"),
        ("travel_seconds", "bigint"),
        ("legs", "int"),
    ]
    assert collect_sorted_rows(paths_df) == dijkstra(
        sql_rows(edges_sql, data_dir), start_nodes
    )


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [
        *((node, node + 1, 10) for node in range(20)),
        (0, 20, 201),
        (0, 3, 30),
        (50, 51, 1),
    ]
    start_nodes_df = create_df(spark, "node long", [(0,), (0,), (99,)])
    paths_df = graph.shortest_paths(
        create_df(spark, "source long, target long, cost long", edges), start_nodes_df
    )
    assert collect_sorted_rows(paths_df) == dijkstra(edges, [0, 99])


def test_long_chains_and_cycles_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(600)] + [(600, None)]
    cycle_with_tail = [
        (1000 + node, 1000 + (node + 1) % 300) for node in range(300)
    ] + [(700, 1150)]
    pointers_df = create_df(
        spark, "node long, target long", [*chain, *cycle_with_tail, (-1, None)]
    )
    component_sizes_df = (
        graph.pointer_components(pointers_df).groupBy("component").count()
    )
    assert collect_sorted_rows(component_sizes_df, "count") == [(1,), (301,), (601,)]

"""Connected components of a similarity graph, comparing rows only within candidate groups of any size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, cycle, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.workspace import materialize, materialize_with_metrics

# Builds a matcher from row payloads. The matcher takes a row index and candidate indices and returns those that match.
MatcherFactory = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_BYTES = 4 * 2**20

# Fixed overhead added to each member's payload size, which bounds a block's row count as well as its bytes.
MEMBER_BYTES = 8 * 2**10

_MEMBERS_PER_BRIDGE = 8
_LINKS_PER_BATCH = 10_000


def components_within_groups(
    members: DataFrame, matcher_factory: MatcherFactory, block_bytes: int = BLOCK_BYTES
) -> Lookup:
    """Map each matched ``node`` of ``members`` (group, node, payload) to its minimum reachable node, ``component``.

    This is equivalent to comparing all pairs within each group, but pairs are never materialized and no
    task holds more than two blocks of a group. Tasks skip pairs that are already connected and return
    spanning trees.

    Each block is first matched independently. Some members are replicated to a second block, which
    connects large clusters of similar rows at linear cost. Members outside their group's largest
    component are then compared with every block of the group; no other pair can still merge components.
    """
    members = materialize(
        members.selectExpr("*", f"octet_length(payload) + {MEMBER_BYTES}L AS weight")
    )
    block_counts = members.groupBy("group").agg(
        *aliased_columns(blocks=_block_count("count(*)", "sum(weight)", block_bytes))
    )
    large_groups = Lookup.computed(block_counts.filter("blocks > 1"), groups="count(*)")
    block_members = join_lookup(members, large_groups, ["group"], "left").selectExpr(
        "*", "coalesce(pmod(xxhash64(group, node), blocks), 0) AS block"
    )
    is_bridge = f"blocks > 1 AND pmod(xxhash64(node), {_MEMBERS_PER_BRIDGE}) = 0"
    target_blocks = f"array_distinct(array(block, if({is_bridge}, pmod(xxhash64(node, group), blocks), block)))"
    tile_members = block_members.selectExpr(
        "*", f"explode({target_blocks}) AS seat"
    ).selectExpr(
        "xxhash64(group, seat) AS tile",
        "node AS label",
        "true AS probes",
        "true AS resides",
        "payload",
    )
    components = connected_components(
        materialize(_link_within_tiles(tile_members, matcher_factory))
    )
    if not large_groups.measures["groups"]:
        return components
    return _link_unmatched_members(
        block_members.filter("blocks > 1"), components, matcher_factory, block_bytes
    )


def _block_count(member_count: str, total_bytes: str, block_bytes: int) -> str:
    return f"least({member_count}, ceil(({total_bytes}) / {block_bytes}))"


def _link_unmatched_members(
    block_members: DataFrame,
    components: Lookup,
    matcher_factory: MatcherFactory,
    block_bytes: int,
) -> Lookup:
    labelled = join_lookup(block_members, components, ["node"], "left").selectExpr(
        "*", "coalesce(component, node) AS label"
    )
    component_sizes = labelled.groupBy("group", "label").agg(
        *aliased_columns(weight="sum(weight)", n="count(*)")
    )
    largest = "max(struct(weight, n, label))"
    probe_block_count = _block_count(
        f"sum(n) - {largest}.n", f"sum(weight) - {largest}.weight", block_bytes
    )
    disconnected_groups = (
        component_sizes.groupBy("group")
        .agg(*aliased_columns(main=f"{largest}.label", parties=probe_block_count))
        .filter("parties > 0")
    )
    disconnected_groups = Lookup.computed(disconnected_groups, groups="count(*)")
    if not disconnected_groups.measures["groups"]:
        return components
    members = join_lookup(labelled, disconnected_groups, ["group"])
    common_columns = ["group", "label", "payload"]
    probe_side = members.filter("label <> main").select(
        *common_columns,
        *aliased_columns(
            probes="true",
            party="pmod(xxhash64(node), parties)",
            block="explode(sequence(0, blocks - 1))",
        ),
    )
    build_side = members.select(
        *common_columns,
        "block",
        *aliased_columns(probes="false", party="explode(sequence(0, parties - 1))"),
    )
    tile_members = probe_side.unionByName(build_side).selectExpr(
        "xxhash64(group, party, block) AS tile",
        "label",
        "probes",
        "NOT probes AS resides",
        "payload",
    )
    edges, metrics = materialize_with_metrics(
        _link_within_tiles(tile_members, matcher_factory), links="count(*)"
    )
    if not metrics["links"]:
        return components
    return connected_components(
        edges.union(components.frame.filter("component < node"))
    )


def _link_within_tiles(
    tile_members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return edges between the labels of matching rows.

    Within a tile, each probe-side row (``probes``) is compared with every later build-side row (``resides``).
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        edges = (
            edge
            for _, tile in groupby(rows, itemgetter(0))
            for edge in _spanning_links(list(tile), matcher_factory)
        )
        for edge_batch in batched(edges, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T.copy()), ["node", "other"]
            )

    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "resides")
        .mapInArrow(find_edges, "node long, other long")
    )


def _spanning_links(
    rows: list[tuple], matcher_factory: MatcherFactory
) -> set[tuple[int, int]]:
    _, initial_labels, is_probe, is_build, payloads = zip(*rows, strict=True)
    labels = np.array(initial_labels)
    first_build_row = len(rows) - sum(is_build)
    find_matches = matcher_factory(payloads)
    for row in range(sum(is_probe)):
        start = max(row + 1, first_build_row)
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {
        (old, new)
        for old, new in zip(initial_labels, labels.tolist(), strict=True)
        if new != old
    }


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` to its minimum reachable node, ``component``.

    ``edges`` must be materialized, with columns (node, other) where other < node.

    Large-star and small-star steps alternate until only stars remain (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, and path lengths halve each round.
    """
    for large_star in cycle((True, False)):
        neighbors = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        ).groupBy("node")
        aggregations = aliased_columns(
            component="least(node, min(other))",
            in_star="min(other) > node OR min(other) = max(other)",
        )
        nodes = Lookup.computed(
            neighbors.agg(*aggregations), tangled="count_if(NOT in_star)"
        )
        nodes = nodes.narrowed(lambda df: df.drop("in_star"))
        if not nodes.measures["tangled"]:
            return nodes
        if large_star:
            updated_edges = join_lookup(
                edges.selectExpr("other AS node", "node AS moved"), nodes, ["node"]
            )
        else:
            updated_edges = join_lookup(edges, nodes, ["node"]).selectExpr(
                "*", "if(other = component, node, other) AS moved"
            )
        edges = materialize(
            updated_edges.selectExpr("moved AS node", "component AS other").distinct()
        )

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lower_ascii,
    generate_words,
    split_words,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tripyard.llm import setsketch
from tripyard.llm.linking import (
    MEMBER_BYTES,
    components_within_groups,
    connected_components,
)
from tripyard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tripyard.llm.queries import near_duplicates
from tripyard.operators import joins


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: dict[int, str | None], shingle_words: int, min_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            " ".join(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
    ]
    return sorted(
        (node, len(shingles[node]), min_id, node == min_id)
        for node, min_id in reference_components(shingles, edges).items()
    )


def replace_words(words: list[str], positions) -> list[str]:
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def test_sketch_of_union_equals_elementwise_maximum():
    left = random_hashes(0, 3)
    right = random_hashes(1, 5000)
    left_sketch, right_sketch, union, empty = setsketch.build_sketches(
        [left, right, np.concatenate([right, left]), left[:0]]
    )
    assert (
        (np.maximum(left_sketch, right_sketch) == union).all()
        and left_sketch.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    ("size", "other_size", "shared"), [(20, 20, 18), (900, 1000, 850), (300, 3000, 100)]
)
def test_register_match_rate_and_estimates_approximate_jaccard(
    size, other_size, shared
):
    pools = [random_hashes(seed, size + other_size - shared) for seed in range(100)]
    left = setsketch.build_sketches([p[:size] for p in pools])
    right = setsketch.build_sketches([p[-other_size:] for p in pools])
    sizes = np.array([other_size])
    similarity = shared / len(pools[0])
    estimates = [
        setsketch.estimate_jaccard(a, size, b[None], sizes)[0]
        for a, b in zip(left, right, strict=True)
    ]
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) < 1.2 * np.sqrt(
        similarity * (1 - similarity) / setsketch.NUM_REGISTERS
    )


def test_connected_components_handles_long_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 200))]
    components = connected_components(
        create_df(
            spark, "node long, other long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert dict(collect_sorted_rows(components.frame)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_spanning_multiple_blocks_preserve_connectivity(spark):
    def make_neighbor_matcher(payloads):
        values = np.array([int(payload) for payload in payloads])
        return lambda row, candidates: candidates[
            np.abs(values[candidates] - values[row]) <= 1
        ]

    rng = random.Random(1)
    members = [
        (node % 2, node, str(0 if node % 3 == 0 else rng.randrange(600)))
        for node in range(400)
    ]
    by_group = defaultdict(list)
    for group, node, value in members:
        by_group[group].append((node, int(value)))
    edges = [
        (a, b)
        for rows in by_group.values()
        for (a, x), (b, y) in combinations(rows, 2)
        if abs(x - y) <= 1
    ]
    members_df = create_df(spark, "group long, node long, payload string", members)
    components = components_within_groups(
        members_df, make_neighbor_matcher, block_bytes=2**17
    )
    assert dict(collect_sorted_rows(components.frame)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_sample_corpus_duplicate_groups_match_brute_force(spark, folders):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(folders["sf0.01"])}
    assert collect_sorted_rows(
        near_duplicates(spark, folders["sf0.01"])
    ) == brute_force_duplicate_groups(texts, 3, 85)


def test_handles_edge_cases_chains_and_near_threshold_cluster_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = random.Random(2)
    cluster_base = generate_words(0, 100)
    chain_base = generate_words(1, 200)
    long_base = generate_words(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two words", "two  WORDS\n", "words two", "Élan vital", "élan vital"],
        *(" ".join(f"w{n}" for n in range(num_words)) for num_words in (19, 22, 26)),
        *(
            " ".join(
                replace_words(cluster_base, rng.sample(range(100), rng.randint(0, 4)))
            )
            for _ in range(90)
        ),
        *(
            " ".join(replace_words(chain_base, range(0, 24 * step, 6)))
            for step in range(8)
        ),
        *(
            " ".join(replace_words(long_base, positions))
            for positions in ((), range(29_000, 30_000), range(20_000, 30_000))
        ),
    ]
    result_df = find_near_duplicates(
        create_docs_df(spark, texts), 3, 85, block_bytes=2**18
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 3, 85
    )


def test_candidate_groups_of_templated_pages_fit_in_one_block(spark, monkeypatch):
    group_sizes = []

    def record_group_sizes(members, *args):
        group_sizes.extend(
            size for _, size in members.groupBy("group").count().collect()
        )
        return components_within_groups(members, *args)

    monkeypatch.setattr(
        "tripyard.llm.near_duplicates.components_within_groups", record_group_sizes
    )
    pages = [
        f"{generate_text(0, 100)} {' '.join(f'{page}.{n}' for n in range(25))}"
        for page in range(600)
    ]
    result_df = find_near_duplicates(
        create_docs_df(spark, [*pages, pages[7] + " more"]), 3, 85, block_bytes=2**18
    )
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(600, 7)]
    assert max(group_sizes) <= 2**18 // MEMBER_BYTES


def test_first_page_of_oversized_group_matches_near_duplicate_outside_group(spark):
    texts = []
    for site in range(12):
        template, content = (
            [f"{part}{site}.{n}" for n in range(100)] for part in ("template", "own")
        )
        pages = [
            template + content,
            template[20:] + content,
            *([*template, f"page{page}"] for page in range(24)),
        ]
        texts += map(" ".join, pages)
    result_df = find_near_duplicates(
        create_docs_df(spark, texts), 3, 85, block_bytes=16 * MEMBER_BYTES
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 3, 85
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a = generate_text(0, 50)
    text_b = generate_text(1, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (3, text_a.upper()),
        (None, text_b),
        (7, text_b),
        (7, None),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        ["node", "kept", "chosen", "copies"],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, text_a.upper()),
        (7, text_b),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_rejects_similarity_threshold_too_low_for_sketch(spark):
    with pytest.raises(ValueError, match="cannot find"):
        find_near_duplicates(create_docs_df(spark, []), min_percent=2)

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    split_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tripyard.llm.mixing import capped_targets, mix_sources, permute
from tripyard.llm.queries import cycling_weights, source_mix

DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        uncapped = [n for n in range(len(sizes)) if n not in capped]
        per_weight = (sum(sizes) - sum(3 * sizes[n] for n in capped)) / sum(
            weights[n] for n in uncapped
        )
        if not (
            over_cap := {n for n in uncapped if per_weight * weights[n] > 3 * sizes[n]}
        ):
            return [
                3 * size if n in capped else per_weight * weights[n]
                for n, size in enumerate(sizes)
            ]
        capped |= over_cap


def make_traceable_rows() -> list[tuple]:
    """Build rows in which each word encodes its document id and position."""
    sizes = [("hot", 5 + n % 40) for n in range(150)] + [
        ("hot", 4000),
        ("tiny", 30),
        (None, 700),
        ("other", 900),
    ]
    return [
        (n, source, " \n".join(f"{n}.{pos}" for pos in range(size)))
        for n, (source, size) in enumerate(sizes)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources, strict=True))
    assert capped_targets(sizes, weights, 1.0, 3) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63 - 1))
def test_permute_is_bijective(size, key):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key)
    )
    assert sorted(permuted) == list(range(size + 1)) and permuted[-1] == size
    assert size < 100 or (permuted == np.arange(size + 1)).mean() < 0.2


def test_sample_corpus_sources_match_target_word_counts(spark, folders):
    docs = read_table_rows(folders["sf0.01"])
    sizes = Counter()
    sampled_counts = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = cycling_weights(sorted(sizes))
    targets = dict(
        zip(
            weights,
            reference_capped_targets(
                [sizes[name] for name in weights], [*weights.values()]
            ),
            strict=True,
        )
    )
    usage = {row.doc_id: row for row in source_mix(spark, folders["sf0.01"]).collect()}
    for doc in docs:
        row, source = usage[doc["doc_id"]], doc["source"]
        assert row[1:4] == (
            len(split_words(doc["text"])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.size * (row.target // row.source_size)
            <= row.taken
            <= row.size * -(-row.target // row.source_size)
        )
        sampled_counts[source] += row.taken
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_and_passages_contain_same_words_and_mix_is_deterministic(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, make_traceable_rows()),
        ["size", "doc", "parts", "cut", "words"],
    )
    weights = {"hot": 1, "tiny": 1, None: 1, "other": 1}
    mix = mix_sources(docs, weights, block_words=16, shard_blocks=50)
    blocks = mix.blocks().collect()
    passages = mix.passages()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert passages.dtypes == docs.dtypes
    assert (
        Counter(word for row in passages.collect() for word in row.text.split())
        == word_counts
    )
    sampled_counts = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert collect_sorted_rows(mix.usage(), "doc_id", "taken") == [
        (n, sampled_counts[n]) for n in range(154)
    ]
    assert (
        sampled_counts[151],
        sampled_counts[152],
        sampled_counts[153],
        max(word_counts.values()),
    ) == (90, 2100, 2700, 3)

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert sum(len(block.text.split()) != 16 for block in blocks) <= 10
    first_shard = [block.text for block in blocks if block.shard == 0]
    assert (
        len(first_shard) == 50
        and 5 < sum(text.startswith("153.") for text in first_shard) < 30
    )
    repartitioned_mix = mix_sources(
        docs.repartition(5), weights, block_words=16, shard_blocks=50
    )
    assert collect_sorted_rows(repartitioned_mix.placements) == collect_sorted_rows(
        mix.placements
    )


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "a", "no id"),
        (50, "unwanted", None),
    ]
    usage = mix_sources(
        create_df(spark, DOCS_SCHEMA, [*rows, (51, "unwanted", "x " * 99)]),
        {"a": 1},
        max_repeats=2,
    ).usage()
    expected = [
        (n, len(split_words(text)), 2 * len(split_words(text)))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(usage, "doc_id", "size", "taken") == [
        *expected,
        (50, 0, 0),
        (51, 99, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_returns_empty_mix(spark, texts):
    mix = mix_sources(create_docs_df(spark, texts), cycling_weights)
    assert collect_sorted_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(
        texts
    )
    assert mix.blocks().count() == 0

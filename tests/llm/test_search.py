import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tripyard.llm import search as searching
from tripyard.llm.queries import similar_documents
from tripyard.llm.search import build_index, search
from tripyard.llm.wand import Bm25, Shard, build_shard


def exhaustive_search(
    texts: dict[int, str | None], queries: dict[int, str | None], k: int
) -> list[tuple]:
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    documents = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for counts in documents.values() for term in counts)
    idf = {
        term: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for counts in documents.values()) / len(texts)
    length_norms = {
        doc_id: 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        for doc_id, counts in documents.items()
    }
    hits = []
    for query_id, text in sorted(queries.items()):
        query_terms = count_terms(text).keys()
        scores = [
            (
                -math.fsum(
                    idf[t] * counts[t] * 2.2 / (counts[t] + length_norms[doc_id])
                    for t in matched_terms
                ),
                doc_id,
            )
            for doc_id, counts in documents.items()
            if (matched_terms := query_terms & counts.keys())
        ]
        hits += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def assert_same_hits(actual: list[tuple], expected: list[tuple]) -> None:
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-4
    )


def test_similar_documents_matches_exhaustive_search(spark, folders):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(folders["sf0.01"])}
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    assert_same_hits(
        collect_sorted_rows(similar_documents(spark, folders["sf0.01"])),
        exhaustive_search(texts, queries, 10),
    )


def test_multi_wave_shard_merge_is_exact_with_ties_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 30)] * 12,
        *(generate_text(seed, 5 + seed) for seed in range(80)),
        generate_text(1, 9000),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, texts), ["terms", "part", "score", "query_id", "floor"]
    )
    index = build_index(
        docs.repartition(2 * spark.sparkContext.defaultParallelism), shard_postings=100
    )
    assert (
        index.parts > spark.sparkContext.defaultParallelism
        and index.shards.count() > index.parts
    )
    texts_by_id = dict(enumerate(texts))
    assert_same_hits(
        collect_sorted_rows(search(index, docs, k=3)),
        exhaustive_search(texts_by_id, texts_by_id, 3),
    )


def test_search_deduplicates_ids_and_drops_null_ids(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, "ab"), (1, "ab"), (2, "ab cd"), (2, "aa"), (None, "ab")],
    )
    texts = {1: "ab", 2: "ab cd"}
    assert_same_hits(
        collect_sorted_rows(search(build_index(docs), docs)),
        exhaustive_search(texts, texts, 10),
    )


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["ab"]), (["ab"], []), ([None, "..."], ["ab"])]
)
def test_returns_no_hits_without_documents_queries_or_terms(spark, texts, queries):
    assert (
        search(
            build_index(create_docs_df(spark, texts)), create_docs_df(spark, queries)
        ).count()
        == 0
    )


# A full-document query over a corpus with no topic structure is the worst case for pruning.
@pytest.mark.parametrize(("every_nth_term", "most_scored"), [(8, 400), (1, 2400)])
def test_block_max_pruning_reduces_scored_documents(every_nth_term, most_scored):
    rng = np.random.default_rng(0)
    documents = [np.unique(rng.zipf(1.3, 80), return_counts=True) for _ in range(4000)]
    doc_freqs = Counter(term for terms, _ in documents for term in terms.tolist())
    terms = documents[7][0][::every_nth_term].copy()
    weights = [
        float(round(math.log(4000 / doc_freqs[term]) + 1)) for term in terms.tolist()
    ]
    weight_batches = [pa.record_batch({"term": terms, "weight": weights})]
    shard = Shard(build_shard(range(4000), documents), Bm25(), 80.0, weight_batches)
    (hits,) = shard.search(
        pa.record_batch({"query_id": [0], "terms": [terms], "floor": [0.0]}), 5
    )
    assert hits["doc_id"][0].as_py() == 7 and len(hits) == 5
    assert shard.scored_docs < most_scored


def test_first_wave_has_one_shard_per_core_regardless_of_partition_size(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    wave_sizes = []
    search_shards = searching._search_shards

    def count_and_search(index, wave, *args):
        wave_sizes.append(index.shards.filter(wave).count())
        return search_shards(index, wave, *args)

    monkeypatch.setattr(searching, "_search_shards", count_and_search)
    texts = dict(enumerate(generate_text(seed, 20) for seed in range(cores + 3)))
    docs = create_docs_df(spark, list(texts.values()))
    hits = search(build_index(docs.coalesce(1), shard_postings=1), docs, k=2)
    assert_same_hits(collect_sorted_rows(hits), exhaustive_search(texts, texts, 2))
    assert wave_sizes == [cores, 3]


@pytest.mark.parametrize("floor", [0.0, 15.0])
def test_large_shard_with_duplicates_returns_exact_hits_meeting_score_threshold(floor):
    rng = np.random.default_rng(1)
    doc_tokens = [
        rng.zipf(1.3, rng.integers(1, 60)) % 5000 + 5000 * (i % 2) for i in range(1100)
    ]
    doc_tokens += [doc_tokens[4]] * 700
    documents = [np.unique(tokens, return_counts=True) for tokens in doc_tokens]
    terms, doc_freqs = np.unique(
        np.concatenate([terms for terms, _ in documents]), return_counts=True
    )
    weight_batches = [
        pa.record_batch(
            {
                "term": terms,
                "weight": np.log(
                    1 + (len(doc_tokens) - doc_freqs + 0.5) / (doc_freqs + 0.5)
                ),
            }
        )
    ]
    doc_ids = rng.permutation(len(doc_tokens)).tolist()
    query_ids = range(40)
    shard = Shard(
        build_shard(doc_ids, documents),
        Bm25(),
        np.mean(list(map(len, doc_tokens))),
        weight_batches,
    )
    queries = {
        "query_id": list(query_ids),
        "terms": [documents[n][0] for n in query_ids],
        "floor": [floor] * len(query_ids),
    }
    hits = pa.Table.from_batches(shard.search(pa.record_batch(queries), 5))
    texts = [" ".join(map(str, tokens)) for tokens in doc_tokens]
    expected = exhaustive_search(
        dict(zip(doc_ids, texts, strict=True)), {n: texts[n] for n in query_ids}, 5
    )
    assert hits.to_pylist() == [
        {
            "query_id": query_id,
            "doc_id": doc_id,
            "score": pytest.approx(score, rel=1e-5),
        }
        for query_id, _, doc_id, score in expected
        if score >= floor
    ]

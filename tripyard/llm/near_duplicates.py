"""Near-duplicate document detection using word shingles and SetSketch."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.llm import setsketch
from tripyard.llm.documents import deduplicate_by_doc_id
from tripyard.llm.linking import (
    BLOCK_BYTES,
    MEMBER_BYTES,
    MatcherFactory,
    components_within_groups,
)
from tripyard.llm.words import TokenizedTexts, splitmix64_mix, split_batches
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize, materialize_with_metrics


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (true
    for the document with that id).

    Each document is represented as its set of shingles of ``shingle_words`` words, after ASCII lowercasing;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``min_percent`` percent, and clusters are the connected components of those matches.

    1. Sketch each text. Documents with identical shingle sets are reduced to one representative.
    2. Bucket the sketches by LSH band. Prune oversized buckets of documents that have too many
       unique shingles to match, such as pages that share a template.
    3. Within buckets, group sketches into candidate clusters using the joint likelihood estimate.
    4. Within candidate clusters, verify matches on the full sets. Only these documents' texts are shuffled.

    There are no false positives, and steps 2 and 3 each miss a match exactly at the threshold with
    probability at most ``miss_rate``. Buckets and candidate clusters have no size limit; they are
    processed in blocks of ``block_bytes``.

    Null and blank texts have no shingles and never match. Null and duplicate ids are handled by
    :func:`deduplicate_by_doc_id`. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    yields empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity is a percentage above 0"
        )
    num_bands, band_width = setsketch.choose_band_layout(min_percent / 100, miss_rate)
    texts = deduplicate_by_doc_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    sketches = materialize(_compute_sketches(texts, shingle_words))

    set_counts = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(*aliased_columns(original="min(doc_id)", n="count(*)"))
    )
    duplicate_sets = Lookup.computed(set_counts.filter("n > 1").drop("n"))
    sketches = join_lookup(sketches, duplicate_sets, ["set_hash"], "left").selectExpr(
        "*", "nvl(original, doc_id) AS node"
    )

    representatives = sketches.filter("node = doc_id AND n_shingles > 0")
    members, max_bucket_size = _build_lsh_buckets(
        representatives, num_bands, band_width
    )
    if max_bucket_size > (size_threshold := block_bytes // MEMBER_BYTES):
        members = _prune_large_buckets(
            members, size_threshold, texts, shingle_words, min_percent
        )
    payloads = representatives.selectExpr(
        "node", "concat(unhex(lpad(hex(n_shingles), 16, '0')), registers) AS payload"
    )
    buckets = members.select("group", "node").join(payloads.hint("merge"), "node")
    candidate_clusters = components_within_groups(
        buckets, _approximate_matcher(min_percent, miss_rate), block_bytes
    )

    candidates = texts.selectExpr("doc_id AS node", "text AS payload").join(
        candidate_clusters.hinted, "node"
    )
    candidates = candidates.withColumnRenamed("component", "group")
    components = components_within_groups(
        candidates, _exact_matcher(shingle_words, min_percent), block_bytes
    )
    return (
        join_lookup(
            sketches.select("doc_id", "n_shingles", "node"),
            components,
            ["node"],
            "left",
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicates` cluster, preserving all columns."""
    clusters = find_near_duplicates(docs, shingle_words, min_percent)
    duplicate_ids = Lookup.computed(clusters.filter("NOT kept").select("doc_id")).hinted
    unique_docs = deduplicate_by_doc_id(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64)[
        words.codes
    ]
    remaining_words = words.bounds[words.rows + 1] - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = splitmix64_mix(shingles) + np.roll(hashes, -offset) * (
            remaining_words > offset
        )
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            shingles[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_hash": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "registers": [
                        registers.tobytes()
                        for registers in setsketch.build_sketches(sets)
                    ],
                }
            )

    return repartition_if_small(texts).mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, set_hash binary, registers binary",
    )


def _build_lsh_buckets(
    sketches: DataFrame, num_bands: int, band_width: int
) -> tuple[DataFrame, int]:
    """Return the members of all non-singleton LSH buckets and the size of the largest bucket.

    Similar documents collide in most bands, so buckets with the same minimum node are merged into one
    ``group``. Each member appears once per group, with the sizes of its ``smallest`` and ``largest`` bucket there.
    """
    band_hashes = sketches.selectExpr(
        "node", "registers", f"explode(sequence(0, {num_bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, 1 + band * {2 * band_width}, {2 * band_width})) AS bucket",
    )
    shared_buckets = Lookup.computed(
        band_hashes.groupBy("bucket")
        .agg(*aliased_columns(n="count(*)", group="min(node)"))
        .filter("n > 1")
    )
    bucket_members = join_lookup(band_hashes, shared_buckets, ["bucket"])
    members = bucket_members.groupBy("group", "node").agg(
        *aliased_columns(smallest="min(n)", largest="max(n)")
    )
    members, metrics = materialize_with_metrics(
        members, largest="coalesce(max(largest), 0)"
    )
    return members, metrics["largest"]


def _prune_large_buckets(
    members: DataFrame,
    size_threshold: int,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Remove members that cannot have a match from buckets larger than ``size_threshold``, at linear cost.

    A document that shares less than ``min_percent`` of its shingles with all other members of oversized
    buckets combined cannot match any one of them. This bound does not cover members of smaller
    buckets, so the document stays in every group where it also belongs to a smaller bucket.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            shingles, first_indices, doc_counts = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            rows = np.searchsorted(sizes.cumsum(), first_indices, "right")
            first_doc = {"node": batch["node"].take(rows), "size": sizes[rows]}
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "users": doc_counts, **first_doc}
            )

    large_bucket_nodes = Lookup.computed(
        members.filter(f"largest > {size_threshold}").select("node").distinct()
    )
    large_bucket_texts = repartition_if_small(
        texts.withColumnRenamed("doc_id", "node").join(
            large_bucket_nodes.hinted, "node", "semi"
        )
    )
    counts_by_shingle = large_bucket_texts.mapInArrow(
        count_shingles, "shingle long, users long, node long, size long"
    ).groupBy("shingle")
    unshared_shingles = counts_by_shingle.agg(
        *aliased_columns(users="sum(users)", node="min(node)", size="min(size)")
    ).filter("users = 1")
    flagged_nodes = unshared_shingles.groupBy("node", "size").agg(
        *aliased_columns(is_loner=f"100 * (size - count(*)) < {min_percent} * size")
    )
    prunable_nodes = Lookup.computed(flagged_nodes.filter("is_loner").drop("size"))
    return members.join(prunable_nodes.hinted, "node", "left").filter(
        f"smallest <= {size_threshold} OR is_loner IS NULL"
    )


def _approximate_matcher(min_percent: int, miss_rate: float) -> MatcherFactory:
    lower_bound = setsketch.estimate_lower_bound(min_percent / 100, miss_rate)
    payload_dtype = np.dtype(
        [("size", ">i8"), ("registers", "<u2", setsketch.NUM_REGISTERS)]
    )

    def build_matcher(payloads: Sequence[bytes]):
        sketches = np.frombuffer(b"".join(payloads), payload_dtype)
        sizes = sketches["size"].astype(np.int64)
        registers = sketches["registers"]

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = _filter_by_size(sizes, row, candidates, min_percent)
            candidates = candidates[
                (registers[candidates] == registers[row]).sum(axis=1)
                >= lower_bound * setsketch.NUM_REGISTERS
            ]
            if not len(candidates):
                return candidates
            estimates = setsketch.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            return candidates[estimates >= lower_bound]

        return find_matches

    return build_matcher


def _exact_matcher(shingle_words: int, min_percent: int) -> MatcherFactory:
    def build_matcher(texts: Sequence[str]):
        sets = shingle_sets(pa.array(texts, pa.large_string()), shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = _filter_by_size(sizes, row, candidates, min_percent)
            if not len(candidates):
                return candidates
            shingle_mask = np.zeros(len(encoded.dictionary), bool)
            shingle_mask[codes[row]] = True
            hits = shingle_mask.take(
                np.concatenate([codes[candidate] for candidate in candidates])
            )
            intersection_sizes = np.add.reduceat(
                hits, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
            )
            return candidates[
                100 * intersection_sizes
                >= min_percent * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]

        return find_matches

    return build_matcher


def _filter_by_size(
    sizes: np.ndarray, row: int, candidates: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return the ``candidates`` whose set size is close enough to that of ``row`` to reach the Jaccard threshold."""
    return candidates[
        100 * np.minimum(sizes[candidates], sizes[row])
        >= min_percent * np.maximum(sizes[candidates], sizes[row])
    ]

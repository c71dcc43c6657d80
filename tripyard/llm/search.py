"""Exact BM25 top-k search over a sharded inverted index."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.llm.documents import deduplicate_by_doc_id
from tripyard.llm.wand import MAX_SHARD_DOCS, SHARD_SCHEMA, Bm25, Shard, build_shard
from tripyard.llm.words import WordCache, TokenizedTexts, split_batches
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.session import scoped_settings
from tripyard.sources.transfer import open_storage
from tripyard.storage import Storage, escape_glob
from tripyard.workspace import materialize, scratch_folder

SHARD_POSTINGS = 4_000_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Each batch of shards multiplies the cumulative number of shards searched by this factor.
_SHARD_BATCH_GROWTH = 6

_QUERIES_PER_BATCH = 1024
_WEIGHTS_PER_BATCH = 2**18

# Write one shard per row group so that readers hold only one shard in memory at a time.
_ROW_PER_GROUP_OPTIONS = {
    "parquet.block.size": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Searching a shard is much slower than reading it, so multiple shards per task would leave other cores idle.
_SHARD_PER_TASK_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


@dataclass(frozen=True)
class Index:
    """A persisted inverted index with one row per shard, plus corpus-level statistics.

    A shard is identified by ``part``, its partition ID in ``[0, parts)``, and ``layer``, its position
    within that partition in ``[0, layers)``.
    """

    shards: DataFrame
    parts: int
    layers: int
    documents: int
    mean_length: float


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> Index:
    """Build an inverted index over ``text``, using lowercased runs of letters and digits as terms.

    Each task builds shards of up to ``shard_postings`` postings from its own partition. This avoids a
    shuffle and spreads the posting lists of frequent terms across all shards.

    Null or empty text counts as a document with no terms. Null and duplicate IDs are handled by
    :func:`deduplicate_by_doc_id`. Other columns are ignored. Empty input produces an empty index.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, term_counts, num_postings = [], [], 0
        for doc_id, terms in _terms(batches):
            doc_ids.append(doc_id)
            unique_terms, counts = np.unique(terms, return_counts=True)
            term_counts.append((unique_terms, counts.astype(np.uint32)))
            num_postings += len(unique_terms)
            if num_postings >= shard_postings or len(doc_ids) == MAX_SHARD_DOCS:
                # Each shard adds fixed overhead per query, so keep some documents buffered to avoid a tiny last shard.
                flush_count = math.ceil(len(doc_ids) * 2 / 3)
                yield build_shard(doc_ids[:flush_count], term_counts[:flush_count])
                del doc_ids[:flush_count], term_counts[:flush_count]
                num_postings = sum(len(unique_terms) for unique_terms, _ in term_counts)
        if doc_ids:
            yield build_shard(doc_ids, term_counts)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard.append_column("layer", [layer])
            for layer, shard in enumerate(build_shards(batches))
        )

    spark = docs.sparkSession
    folder = scratch_folder(docs.sparkSession, "index")
    shards_df = _prepare_texts(docs).mapInArrow(
        index_partition, f"{SHARD_SCHEMA}, layer long"
    )
    shards_df = shards_df.selectExpr("*", "spark_partition_id() AS part")
    shards_df.write.options(**_ROW_PER_GROUP_OPTIONS).parquet(folder)
    shards_df = spark.read.schema(shards_df.schema).parquet(escape_glob(folder))
    stats_df = shards_df.selectExpr(
        "part", "layer", "explode(lengths) AS length"
    ).selectExpr(
        "coalesce(max(part) + 1, 0)",
        "coalesce(max(layer) + 1, 0)",
        "count(*)",
        "coalesce(nullif(avg(length), 0), 1)",
    )
    return Index(shards_df, *stats_df.first())


def search(
    index: Index, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` matches (query_id, rank, doc_id, score) for each row of ``queries`` (doc_id, text).

    Each distinct query term is weighted by its IDF, ln(1 + (N - n + 0.5) / (n + 0.5)). Counts are
    corpus-wide, so merging per-shard results gives the exact global top k. Shards are not shuffled; tasks
    stream queries and weights from shared storage. Shards are searched in batches, and each batch
    prunes matches below the k-th highest score from earlier batches.

    Ranks start at 1, with ties broken by ascending ``doc_id``. Only documents containing a query term are
    returned, so null and empty queries produce no rows. Null and duplicate IDs are handled by
    :func:`deduplicate_by_doc_id`. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    query_terms_df = _split(queries)
    weights_path = _write_shared_parquet(_compute_term_weights(index, query_terms_df))
    top_k_df = spark.range(0).selectExpr(
        "id AS query_id", "0 AS rank", "id AS doc_id", "0D AS score"
    )
    start = 0
    end = spark.sparkContext.defaultParallelism
    while start < index.parts * index.layers:
        thresholds_df = top_k_df.filter(f"rank = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        queries_path = _write_shared_parquet(
            query_terms_df.join(thresholds_df, "query_id", "left").fillna({"floor": 0})
        )
        matches_df = _search_shards(
            index,
            _shard_range_filter(index, start, end),
            queries_path,
            weights_path,
            k,
            bm25,
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank"
        ranked_df = matches_df.unionByName(top_k_df.drop("rank")).selectExpr(
            "query_id", rank_sql, "doc_id", "score"
        )
        with scoped_settings(spark, _SHARD_PER_TASK_CONF):
            top_k_df = materialize(ranked_df.filter(f"rank <= {k}"))
        start, end = end, end * _SHARD_BATCH_GROWTH
    return top_k_df


def _shard_range_filter(index: Index, start: int, end: int) -> str:
    """Build a Parquet pushdown predicate for shards in ``[start, end)``, ordered by layer and then part."""

    def before_shard_sql(shard_number: int) -> str:
        layer, part = divmod(shard_number, index.parts)
        return f"(layer < {layer} OR (layer = {layer} AND part < {part}))"

    return f"{before_shard_sql(end)} AND NOT {before_shard_sql(start)}"


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        deduplicate_by_doc_id(
            docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        )
    )


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's ``doc_id`` and the 64-bit hashes of its terms."""
    find_terms = regex.compile(_TERM_PATTERN).findall

    def hash_terms(word: str) -> bytes:
        if word.isalpha():
            return xxhash.xxh3_64_digest(word.encode())
        return b"".join(
            xxhash.xxh3_64_digest(term.encode()) for term in find_terms(word)
        )

    hash_cache = WordCache(lambda words: [hash_terms(word.lower()) for word in words])
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(),
            words.expand(hash_cache(words.vocabulary), "<i8"),
            strict=True,
        )


def _split(queries: DataFrame) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_batch in batched(
            ((doc_id, np.unique(terms)) for doc_id, terms in _terms(batches)),
            _QUERIES_PER_BATCH,
        ):
            query_ids, terms = zip(*query_batch, strict=True)
            yield pa.record_batch(
                {"query_id": query_ids, "terms": pa.array(terms, pa.list_(pa.int64()))}
            )

    return materialize(
        _prepare_texts(queries).mapInArrow(
            tokenize_partition, "query_id long, terms array<long>"
        )
    )


def _compute_term_weights(index: Index, queries: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` of each query ``term`` that appears in the corpus."""
    term_lookup = Lookup.computed(
        queries.selectExpr("explode(terms) AS term").distinct()
    )
    doc_freqs_df = index.shards.selectExpr(
        "inline(arrays_zip(terms, list_sizes)) AS (term, docs)"
    )
    idf_sql = f"ln(1 + ({index.documents} - sum(docs) + 0.5D) / (sum(docs) + 0.5D))"
    return (
        join_lookup(doc_freqs_df, term_lookup, ["term"], "semi")
        .groupBy("term")
        .agg(*aliased_columns(weight=idf_sql))
    )


def _write_shared_parquet(frame: DataFrame) -> str:
    """Write ``frame`` to shared storage and return a path that tasks can read with :func:`_read_parquet_batches`."""
    folder = Storage(frame.sparkSession).qualify(
        scratch_folder(frame.sparkSession, "search")
    )
    frame.write.option("parquet.block.size", 8 * 2**20).parquet(folder)
    return folder


def _read_parquet_batches(folder: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_storage(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(root)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                yield from file.iter_batches(batch_size, use_threads=False)


def _search_shards(
    index: Index, shard_filter: str, queries: str, weights_path: str, k: int, bm25: Bm25
) -> DataFrame:
    mean_length = index.mean_length

    def search_shard(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shard = Shard(
            row,
            bm25,
            mean_length,
            _read_parquet_batches(weights_path, _WEIGHTS_PER_BATCH),
        )
        for query_batch in _read_parquet_batches(queries, _QUERIES_PER_BATCH):
            yield from shard.search(query_batch, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from search_shard(batch[i : i + 1])

    return index.shards.filter(shard_filter).mapInArrow(
        search_partition, "query_id long, doc_id long, score double"
    )

"""An inverted index shard, searched with vectorized block-max WAND (Ding and Suel, SIGIR 2011).

WAND scores a document only if the upper bounds of the posting lists that may contain it reach the
top-k threshold. Here a query's short posting lists are scanned in full, so their bounds are exact. Long
lists, which produce most matches, are pruned by their maximum scores, first per section of similar documents
and then per block. They are evaluated only at the pivots, for many queries in one matrix product.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

SHARD_SCHEMA = """doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<long>,
    postings binary, frequencies binary"""

# Postings store shard-local document IDs in 16 bits.
MAX_SHARD_DOCS = 2**14

# Term scores are rounded up to a multiple of this step, so float64 sums are exact in any order and ties are reliable.
SCORE_STEP = 2.0**-24

# Upper bounds are summed in float32, so they are inflated by a margin that exceeds the rounding error.
_BOUND_MARGIN = 1.0001

_BLOCK_DOCS = 4
_SECTION_DOCS = 512

# A posting list is long in a section if its density in the section times its density in the shard exceeds this.
# The first factor measures its scan cost, and the second approximates how often it is queried.
_LONG_LIST_DENSITY = 0.004
_MAX_LONG_LISTS = 1536

_ROW_POSTINGS = 8
_QUERY_BATCH_SIZE = 512
_POSTING_BATCH_SIZE = 2**16
_POSTING_DTYPE = np.dtype([("doc", "<i4"), ("score", "<f4")])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` document length normalization."""

    k1: float = 1.2
    b: float = 0.75


def build_shard(
    doc_ids: Sequence[int], documents: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Build one ``SHARD_SCHEMA`` row from each document's distinct terms and their frequencies.

    Documents with the same dominant common term and a similar length get adjacent local IDs, which
    keeps block maxima close to the actual scores.
    """
    terms, term_freqs = zip(*documents, strict=True)
    doc_lengths = np.array([freqs.sum() for freqs in term_freqs], np.int64)
    terms_per_doc = list(map(len, terms))
    encoded, term_freqs = pa.array(
        np.concatenate(terms)
    ).dictionary_encode(), np.concatenate(term_freqs).astype("<u4")
    codes = encoded.indices.to_numpy()
    list_sizes = np.bincount(codes)
    dominant_terms = [
        (
            codes[
                start + (term_freqs[start:end] * list_sizes[codes[start:end]]).argmax()
            ]
            if end > start
            else -1
        )
        for start, end in pairwise([0, *np.cumsum(terms_per_doc).tolist()])
    ]
    doc_order = np.lexsort((-doc_lengths, dominant_terms))
    term_order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & (
        2**32 - 1
    )
    return pa.record_batch(
        {
            "doc_ids": [np.array(doc_ids, np.int64)[doc_order]],
            "lengths": [doc_lengths[doc_order]],
            "terms": [encoded.dictionary.to_numpy()],
            "list_sizes": [list_sizes],
            "postings": [
                np.repeat(np.argsort(doc_order).astype("<u2"), terms_per_doc)[
                    term_order
                ].tobytes()
            ],
            "frequencies": [term_freqs[term_order].tobytes()],
        }
    )


class _ShortPostingLists:
    """The postings selected by ``mask``, padded to fixed-width rows so that one call can gather any set of lists.

    Each posting is packed as a float64 score, with its document ID in the low bits that a float32 value leaves zero.
    """

    def __init__(self, postings: np.ndarray, sizes: np.ndarray, mask: np.ndarray):
        sizes = np.diff(mask.cumsum(dtype=np.int32)[sizes.cumsum() - 1], prepend=0)
        self._ends = np.concatenate([[0], -(-sizes // _ROW_POSTINGS)]).cumsum(
            dtype=np.int32
        )
        row_sizes = np.full(self._ends[-1], _ROW_POSTINGS, np.int8)
        row_sizes[self._ends[1:][sizes > 0] - 1] = (
            sizes[sizes > 0] - 1
        ) % _ROW_POSTINGS + 1
        is_occupied = np.arange(_ROW_POSTINGS) < row_sizes[:, None]
        # Padding has a score of zero and uses distinct document IDs, which accumulate faster than a repeated ID.
        self._rows = np.tile(np.arange(_ROW_POSTINGS), (len(row_sizes), 1))
        packed = postings["score"][mask].astype(float).view(np.int64)
        packed |= postings["doc"][mask]
        self._rows[is_occupied] = packed

    def read(
        self, list_ids: np.ndarray, query_indices: np.ndarray, num_queries: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's documents and scores. The sorted ``query_indices`` map ``list_ids`` to their queries."""
        starts = self._ends[list_ids]
        row_counts = self._ends[list_ids + 1] - starts
        offsets = np.concatenate([[0], row_counts.cumsum()])
        shifts = starts - offsets[:-1]
        for start, end in pairwise(
            np.searchsorted(query_indices, np.arange(num_queries + 1)).tolist()
        ):
            rows = shifts[start:end].repeat(row_counts[start:end]) + np.arange(
                offsets[start], offsets[end]
            )
            packed = self._rows.take(rows, axis=0).ravel()
            docs = packed & (2**16 - 1)
            packed ^= docs
            yield docs, packed.view(float)


class _Section:
    """The long posting lists of a contiguous document range, stored as a dense score matrix with block maxima."""

    def __init__(self, first_doc: int, list_ids: np.ndarray, postings: np.ndarray):
        self.docs = slice(first_doc, first_doc + _SECTION_DOCS)
        self.lists, columns = np.unique(list_ids, return_inverse=True)
        self.scores = np.zeros((_SECTION_DOCS, len(self.lists)), np.float32)
        self.scores[postings["doc"] - first_doc, columns] = postings["score"]
        # Blocks are strided, with one document from each chunk, so their bounds broadcast across whole chunks.
        self.block_maxima = (
            np.max(np.split(self.scores, _BLOCK_DOCS), axis=0) * _BOUND_MARGIN
        )
        self.totals = self.scores.sum(axis=1) * _BOUND_MARGIN


class _TopK:
    """The running top ``k`` documents for a batch of queries, with each query's score threshold in ``to_beat``."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.to_beat, self._k = min_scores.copy(), k
        self._scores = np.repeat(min_scores[:, None], k, axis=1)
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge one row of ``scores`` per query. ``doc_ids`` must be sorted, as only the first ``k`` ties are kept."""
        top_scores = np.partition(np.hstack([self._scores[queries], scores]), -self._k)[
            :, -self._k :
        ]
        self._scores[queries], self.to_beat[queries] = top_scores, top_scores[:, 0]
        is_tied = scores == top_scores[:, :1]
        rows, columns = np.nonzero(
            (scores > top_scores[:, :1])
            | (is_tied & (is_tied.cumsum(axis=1) <= self._k))
        )
        self._hits.append((queries[rows], doc_ids[columns], scores[rows, columns]))

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, document IDs and scores of the top hits, by query and then descending score."""
        queries, doc_ids, scores = map(np.concatenate, zip(*self._hits, strict=True))
        indices = np.flatnonzero(scores >= self.to_beat[queries])
        indices = indices[
            np.lexsort((doc_ids[indices], -scores[indices], queries[indices]))
        ]
        indices = indices[
            np.arange(len(indices))
            - np.searchsorted(queries[indices], queries[indices])
            < self._k
        ]
        return queries[indices], doc_ids[indices], scores[indices]


class Shard:
    """A searchable shard, scored with the corpus-wide mean document length and ``weights`` (term, weight)."""

    def __init__(
        self,
        row: pa.RecordBatch,
        bm25: Bm25,
        mean_length: float,
        weights: Iterable[pa.RecordBatch],
    ):
        self._doc_ids, doc_lengths, terms, list_sizes = (
            row[name][0].values.to_numpy()
            for name in ("doc_ids", "lengths", "terms", "list_sizes")
        )
        self._terms = pd.Index(terms)
        list_weights = np.zeros(len(terms))
        for batch in weights:
            list_ids = self._terms.get_indexer(batch["term"].to_numpy())
            list_weights[list_ids[list_ids >= 0]] = batch["weight"].to_numpy()[
                list_ids >= 0
            ]
        length_norms = bm25.k1 * (1 - bm25.b + bm25.b * doc_lengths / mean_length)
        postings = _score_postings(
            row, np.repeat(list_weights * (bm25.k1 + 1), list_sizes), length_norms
        )

        densities = np.where(list_weights != 0, list_sizes / len(doc_lengths), 0)
        self._sections, is_long = _build_sections(
            postings, list_sizes, densities, len(doc_lengths)
        )
        self._short = _ShortPostingLists(
            postings, list_sizes, ~is_long & (postings["score"] != 0)
        )
        long_lists = np.unique(
            np.concatenate([section.lists for section in self._sections])
        )
        self._column_of = np.full(len(terms), -1, np.int32)
        self._column_of[long_lists] = np.arange(len(long_lists))
        self._section_maxima = np.zeros(
            (len(long_lists), len(self._sections)), np.float32
        )
        for section_id, section in enumerate(self._sections):
            self._section_maxima[self._column_of[section.lists], section_id] = (
                section.block_maxima.max(axis=0)
            )
        self._section_totals = np.array(
            [section.totals.max() for section in self._sections]
        )
        self._partial = np.empty(
            (_QUERY_BATCH_SIZE, len(self._sections) * _SECTION_DOCS)
        )
        self.scored_docs = 0

    def search(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """For each of ``queries`` (query_id, terms, floor), yield the top ``k`` documents scoring at least ``floor``."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            list_ids = self._terms.get_indexer(batch["terms"].flatten().to_numpy())
            query_indices = np.repeat(
                np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
            )[list_ids >= 0]
            list_ids = list_ids[list_ids >= 0]
            columns = self._column_of[list_ids]
            long_indices = np.flatnonzero(columns >= 0)
            term_mask = np.zeros((len(batch), len(self._section_maxima)), np.uint8)
            term_mask[query_indices[long_indices], columns[long_indices]] = 1
            bounds = np.minimum(
                term_mask.astype(np.float32) @ self._section_maxima,
                self._section_totals,
                dtype=float,
            )
            partial_scores = self._partial[: len(batch)]
            section_starts = np.arange(0, partial_scores.shape[1], _SECTION_DOCS)
            for query, (docs, scores) in enumerate(
                self._short.read(list_ids, query_indices, len(batch))
            ):
                partial_scores[query] = doc_scores = np.bincount(
                    docs, scores, partial_scores.shape[1]
                )
                bounds[query] += np.maximum.reduceat(doc_scores, section_starts)
            min_scores = np.maximum(batch["floor"].to_numpy(), SCORE_STEP)
            hit_queries, doc_ids, scores = self._best(
                partial_scores,
                bounds,
                term_mask,
                min_scores,
                min(k, len(self._doc_ids)),
            ).ranked()
            yield pa.record_batch(
                {
                    "query_id": batch["query_id"].to_numpy()[hit_queries],
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )

    def _best(
        self,
        partial_scores: np.ndarray,
        bounds: np.ndarray,
        term_mask: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> _TopK:
        """Search sections by descending total upper bound, skipping queries whose bound is below their threshold."""
        # For queries without a threshold yet, initialize one from the short-list scores alone.
        for query in np.flatnonzero(min_scores == SCORE_STEP):
            positive_scores = partial_scores[query][partial_scores[query] > 0]
            min_scores[query] = (
                np.partition(positive_scores, -k)[-k]
                if len(positive_scores) >= k
                else SCORE_STEP
            )
        top_k = _TopK(min_scores, k)
        for section_id in np.argsort(-bounds.sum(axis=0)):
            section = self._sections[section_id]
            queries = np.flatnonzero(bounds[:, section_id] >= top_k.to_beat)
            if len(queries):
                section_mask = (
                    term_mask[queries]
                    .take(self._column_of[section.lists], axis=1)
                    .astype(np.float32)
                )
                self._open(
                    section,
                    queries,
                    partial_scores[queries, section.docs],
                    section_mask,
                    top_k,
                )
        return top_k

    def _open(
        self,
        section: _Section,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        term_mask: np.ndarray,
        top_k: _TopK,
    ) -> None:
        """Score the pivot documents of ``queries`` in float32, then rescore the top-k candidates exactly."""
        doc_ids = self._doc_ids[section.docs]
        score_gaps = np.empty(partial_scores.shape, np.float32)
        np.subtract(top_k.to_beat[queries, None], partial_scores, out=score_gaps)
        pivots = (term_mask @ section.block_maxima.T)[:, None] >= score_gaps.reshape(
            len(queries), _BLOCK_DOCS, -1
        )
        rows, docs = _nonzero_indices(
            (pivots.reshape(score_gaps.shape) & (section.totals >= score_gaps))[
                :, : len(doc_ids)
            ]
        )
        self.scored_docs += len(rows) * len(docs)
        candidates = _nonzero_indices(
            term_mask[rows] * _BOUND_MARGIN @ section.scores[docs].T
            >= score_gaps[rows].take(docs, axis=1)
        )
        rows = rows[candidates[0]]
        docs = docs[candidates[1]]
        if len(rows):
            docs = docs[np.argsort(doc_ids[docs])]
            scores = (
                partial_scores[np.ix_(rows, docs)]
                + term_mask[rows].astype(float) @ section.scores[docs].astype(float).T
            )
            top_k.offer(queries[rows], doc_ids[docs], scores)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows and of the columns that contain a true value."""
    return np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))


def _build_sections(
    postings: np.ndarray, list_sizes: np.ndarray, densities: np.ndarray, num_docs: int
) -> tuple[list[_Section], np.ndarray]:
    """Build a shard's sections and return them with a mask of the ``postings`` they store as long lists."""
    sections = []
    is_long = np.zeros(len(postings), bool)
    is_candidate = densities > _LONG_LIST_DENSITY
    candidates = np.flatnonzero(is_candidate)
    candidate_indices = np.repeat(is_candidate.cumsum(dtype=np.int32) - 1, list_sizes)
    section_ids = np.where(
        np.repeat(is_candidate, list_sizes), postings["doc"] // _SECTION_DOCS, -1
    ).astype(np.int16)
    for section_id, first_doc in enumerate(range(0, num_docs, _SECTION_DOCS)):
        positions = np.flatnonzero(section_ids == section_id)
        costs = (
            np.bincount(candidate_indices[positions], minlength=len(candidates))
            / _SECTION_DOCS
            * densities[candidates]
        )
        costs[np.argsort(costs)[:-_MAX_LONG_LISTS]] = 0
        positions = positions[costs[candidate_indices[positions]] > _LONG_LIST_DENSITY]
        sections.append(
            _Section(
                first_doc, candidates[candidate_indices[positions]], postings[positions]
            )
        )
        is_long[positions] = True
    return sections, is_long


def _score_postings(
    row: pa.RecordBatch, max_scores: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Return the postings with their BM25 scores, which approach ``max_scores`` as term frequency grows."""
    postings = np.empty(len(max_scores), _POSTING_DTYPE)
    frequencies = np.frombuffer(row["frequencies"][0].as_buffer(), "<u4")
    postings["doc"] = np.frombuffer(row["postings"][0].as_buffer(), "<u2")
    for start in range(0, len(postings), _POSTING_BATCH_SIZE):
        chunk = slice(start, start + _POSTING_BATCH_SIZE)
        scores = (
            max_scores[chunk]
            * frequencies[chunk]
            / (frequencies[chunk] + length_norms[postings["doc"][chunk]])
        )
        postings["score"][chunk] = np.ceil(scores / SCORE_STEP) * SCORE_STEP
    return postings

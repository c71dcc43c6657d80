"""Detect license names and notices in documents by diagonal voting, in pure Spark SQL."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripyard.functions.sql import aliased_columns
from tripyard.llm.expressions import ascii_lower, let, split_into_words
from tripyard.llm.license_texts import TEMPLATES, Template
from tripyard.operators.partitioning import repartition_if_small

# All ASCII characters except digits and lowercase letters, so text must be lowercased first.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Templates are broadcast, so their total word count is limited.
MAX_TEMPLATE_WORDS = 1_000_000

# Each distinct template word is encoded as one character from this code point up, so `levenshtein` counts word edits.
_FIRST_SYMBOL = 0x100
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` of each document that match one of the ``templates``.

    A span has ``first_word`` and ``end_word`` (zero-based, end exclusive), its ``template`` index, that
    template's ``label`` and ``exact``, and a ``similarity`` from 0 to 1. Spans are sorted by those fields.

    Every n-gram of ``gram_words`` words is joined by hash to its positions in the templates. A match
    votes for a diagonal: its document position minus its template position. Inserted or deleted words
    shift the diagonal, so diagonals within ``max_drift`` of each other merge into one span. A span is
    verified by its word-level edit distance from the template, where words outside any matched n-gram
    count as edits. Exact templates require a similarity of 1, others ``min_similarity``. Among
    overlapping inexact spans, only the highest-scoring are kept, including ties. Matching shuffles
    only votes, never document text.

    Null and empty texts have no words and no spans. The output has one row per distinct id and text, so
    duplicate rows count once; ids may be null. Other columns are ignored. Empty input yields empty output.
    """
    encoded_templates, ngrams = _build_template_index(templates, gram_words, max_drift)
    ngram_sizes = sorted(set(ngrams["gram_size"].to_pylist()))
    encoded_templates, ngrams = (
        broadcast(docs.sparkSession.createDataFrame(table))
        for table in (encoded_templates, ngrams)
    )
    votes = _match_ngrams(docs, ngrams, ngram_sizes)
    diagonals = votes.groupBy(
        *_DOCUMENT_COLUMNS,
        "template",
        "drift",
        *aliased_columns(diagonal="place - template_place"),
    )
    diagonals = diagonals.agg(
        *aliased_columns(votes="collect_set(struct(place, symbols))")
    ).repartition(*_DOCUMENT_COLUMNS)

    window = f"OVER (PARTITION BY {', '.join(_DOCUMENT_COLUMNS)}, template ORDER BY diagonal)"
    merged_spans = (
        diagonals.selectExpr("*", f"diagonal - lag(diagonal) {window} > drift AS apart")
        .selectExpr("*", f"count_if(apart) {window} AS span")
        .groupBy(*_DOCUMENT_COLUMNS, "template", "span")
        .agg(*aliased_columns(votes="sort_array(flatten(collect_list(votes)))"))
    )
    encoded_span = "aggregate(votes, '', (seen, vote) -> concat(rpad(seen, vote.place - votes[0].place, '?'), vote.symbols))"
    similarity = let(
        "1 - levenshtein(seen, spelling) / greatest(length(seen), length(spelling))",
        seen=encoded_span,
    )
    has_enough_votes = (
        f"size(votes) * {gram_words} >= {min_similarity}D * length(spelling)"
    )
    candidates = merged_spans.join(encoded_templates, "template", "left").selectExpr(
        "*",
        "bigint(votes[0].place) AS first_word",
        "bigint(element_at(votes, -1).place + length(element_at(votes, -1).symbols)) AS end_word",
    )
    within_max_length = (
        f"(end_word - first_word) * {min_similarity}D <= length(spelling)"
    )
    candidates = candidates.selectExpr(
        "*",
        f"if({has_enough_votes} AND {within_max_length}, {similarity}, 0D) AS similarity",
    )
    span = "struct(first_word, end_word, template, label, exact, similarity)"
    accepted_spans = f"sort_array(collect_list(if(similarity >= if(exact, 1D, {min_similarity}D), {span}, NULL)))"
    overlaps_better_span = """exists(notices, rival -> rival.similarity > span.similarity
        AND rival.first_word < span.end_word AND span.first_word < rival.end_word)"""
    best_spans = let(
        f"filter(spans, span -> span.exact OR NOT {overlaps_better_span})",
        notices="filter(spans, span -> NOT span.exact)",
    )
    return (
        candidates.groupBy(*_DOCUMENT_COLUMNS)
        .agg(*aliased_columns(spans=accepted_spans))
        .select("doc_id", "n_words", *aliased_columns(spans=best_spans))
    )


def _build_template_index(
    templates: Sequence[Template], gram_words: int, max_drift: int
) -> tuple[pa.Table, pa.Table]:
    """Build the template table and the n-gram table. A template shorter than ``gram_words`` is a single n-gram."""
    tokenized = [
        re.findall(f"[^{SEPARATORS}]+", template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates that each have a word, and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    template_rows, ngram_rows = [], []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        symbol_by_word = {
            word: chr(_FIRST_SYMBOL + code)
            for code, word in enumerate(dict.fromkeys(words))
        }
        encoded, ngram_size = "".join(map(symbol_by_word.get, words)), min(
            gram_words, len(words)
        )
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "exact": template.exact,
                "spelling": encoded,
            }
        )
        ngram_rows += [
            {
                "template": template_id,
                "drift": 0 if template.exact else min(max_drift, len(words) // 3),
                "template_place": position,
                "gram_size": ngram_size,
                "gram": words[position : position + ngram_size],
                "symbols": encoded[position : position + ngram_size],
            }
            for position in range(len(words) - ngram_size + 1)
        ]
    return pa.Table.from_pylist(template_rows), pa.Table.from_pylist(ngram_rows)


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return the n-grams that match a template, plus each document's first n-gram so that no document is dropped."""
    tokenized = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        *aliased_columns(
            text_hash="xxhash64(coalesce(text, ''))",
            words=split_into_words(ascii_lower("text"), SEPARATORS),
        ),
    )
    shifted_words = ", ".join(
        f"slice(words, {1 + offset}, size(words))" for offset in range(max(ngram_sizes))
    )
    word_fields = [f"run.`{offset}`" for offset in range(max(ngram_sizes))]
    hashes = ", ".join(
        f"xxhash64({size}L, {', '.join(word_fields[:size])})" for size in ngram_sizes
    )
    doc_ngrams = (
        tokenized.selectExpr(
            "doc_id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            f"arrays_zip({shifted_words}) AS runs",
        )
        .selectExpr(*_DOCUMENT_COLUMNS, "posexplode_outer(runs) AS (place, run)")
        .selectExpr("*", f"explode(array({hashes})) AS run_hash")
    )
    joined = doc_ngrams.join(
        template_ngrams, expr("run_hash = xxhash64(gram_size, gram)"), "left"
    )
    words_match = f"gram = slice(array({', '.join(word_fields)}), 1, int(gram_size))"
    return joined.filter(f"if(template IS NULL, coalesce(place, 0) = 0, {words_match})")

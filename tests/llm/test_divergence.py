import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    split_words,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tripyard.llm.divergence import jensen_shannon_distance, evaluate_quality
from tripyard.llm.queries import quality_rules

DOCS_SCHEMA = "doc_id long, lang string, text string"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference_for_edge_case_duplicate_and_long_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\t", "a\n", "\n", " \n", "<é> "], k=n % 70))
        for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        f"{generate_text(0, 30_000)}\n{generate_text(0, 9000)}",
    ]
    rows = [(n, rng.choice(["en", None]), text) for n, text in enumerate(texts)]
    rows += [*rows[:20], (None, "rare", generate_text(1, 80))]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows),
        ["words", "common", "kept", "n_chars", "lines"],
    )
    results = evaluate_quality(docs).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        reference_counts(doc_id, text) for doc_id, _, text in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_sample_corpus_matches_reference_counts_and_quality_labels(spark, folders):
    results_by_id = {
        row.doc_id: row for row in quality_rules(spark, folders["sf0.01"]).collect()
    }
    for doc in read_table_rows(folders["sf0.01"]):
        assert results_by_id[doc["doc_id"]][:7] == reference_counts(
            doc["doc_id"], doc["text"]
        )
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(folders["sf0.01"], "labels")
    ]
    label_matches = [
        row.kept == label for row, label in labelled if not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        (0, [2, 6], [1, 3]),
        (1, [5, 0], [0, 1]),
        (2, [1, 0], [1, 1]),
        (3, [1, 1], None),
    ]
    histograms = create_df(spark, "n int, ours array<int>, theirs array<long>", pairs)
    distances = [
        row[1]
        for row in collect_sorted_rows(
            histograms.selectExpr("n", jensen_shannon_distance("ours", "theirs"))
        )
    ]
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_documents_above_min_length_are_compared_to_language_baseline(spark):
    rows = [(n, "en", generate_text(n, 300)) for n in range(40)]
    rows += [(40 + n, "loud", generate_text(n, 300).upper()) for n in range(12)]
    content_words = " ".join(word for word in generate_words(99, 900) if len(word) > 3)
    cases = [
        ("en", generate_text(60, 300).upper(), False),
        ("loud", generate_text(61, 300), False),
        ("en", content_words, False),
        ("en", generate_text(62, 12).upper(), True),
        ("rare", content_words, True),
        (None, " ".join(map(str, range(300))), False),
    ]
    rows += [(100 + n, lang, text) for n, (lang, text, _) in enumerate(cases)]
    kept_flags = [
        row[1]
        for row in collect_sorted_rows(
            evaluate_quality(create_df(spark, DOCS_SCHEMA, rows)), "doc_id", "kept"
        )
    ]
    assert kept_flags == [True] * 52 + [expected for _, _, expected in cases]


def test_common_words_can_have_any_length(spark):
    word_lists = [
        *(generate_words(n, 300) for n in range(40)),
        [word for word in generate_words(99, 900) if len(word) > 3],
    ]
    rows = [
        (n, "long", " ".join(f"{word}ainen" for word in words))
        for n, words in enumerate(word_lists)
    ]
    kept_flags = [
        row[1]
        for row in collect_sorted_rows(
            evaluate_quality(create_df(spark, DOCS_SCHEMA, rows)), "doc_id", "kept"
        )
    ]
    assert kept_flags == [True] * 40 + [False]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_docs_df(spark, [])).count() == 0

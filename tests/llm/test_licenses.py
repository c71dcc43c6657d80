import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lower_ascii,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tripyard.llm.license_texts import FAMILY_NAMES, NOTICES, Template
from tripyard.llm.licenses import scan_licenses
from tripyard.llm.queries import license_labels


def split_license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_license_names(text: str | None) -> list[tuple[int, str]]:
    words = split_license_words(text)
    names = [(split_license_words(name.text), name.label) for name in FAMILY_NAMES]
    return [
        (n, label)
        for n in range(len(words))
        for name, label in names
        if words[n : n + len(name)] == name
    ]


def test_license_name_detection_matches_brute_force_search(spark):
    rng = random.Random(0)
    parts = [
        "CC",
        "by",
        "MIT",
        "mİt",
        "License",
        "licenses",
        "apache",
        "GNU General",
        "public",
        "é",
    ]
    texts = [
        "".join(part + rng.choice(" -_\n, ") for part in rng.choices(parts, k=n % 60))
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "gnu general public license",
        "cc by " * 3000,
        generate_text(0, 60_000) + " MIT license",
    ]
    results = scan_licenses(create_docs_df(spark, texts), FAMILY_NAMES).collect()
    assert len(results) == len(texts)
    for row in results:
        assert row.n_words == len(split_license_words(texts[row.doc_id]))
        assert [
            (span.first_word, span.label) for span in row.spans
        ] == find_license_names(texts[row.doc_id])


def test_sample_corpus_labels_include_base_labels(spark, folders):
    labelled_df = license_labels(spark, folders["sf0.01"])
    results_by_id = {row.doc_id: row for row in labelled_df.collect()}
    for doc in read_table_rows(folders["sf0.01"]):
        row, matches = results_by_id[doc["doc_id"]], find_license_names(doc["text"])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_range = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(split_license_words(doc["text"])),
            len(matches),
            *start_range,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert "Python" not in get_executed_plan(labelled_df)


def test_notice_matching_tolerates_word_edits_and_selects_best_template(spark):
    mit_words = NOTICES[0].text.split()
    reworded = " ".join(
        [*mit_words[:12], "my", "dear", "friends", *mit_words[12:30], *mit_words[32:]]
    )
    fragmented = f" {generate_text(1, 30)} ".join(
        " ".join(mit_words[n : n + 10]) for n in range(0, len(mit_words), 10)
    )
    texts = [
        f"{generate_text(0, 20)} {text} {generate_text(2, 20)}"
        for text in [*(n.text for n in NOTICES), reworded, fragmented]
    ]
    rows = sorted(scan_licenses(create_docs_df(spark, texts), NOTICES).collect())
    *exact_spans, (fuzzy_span,), fragmented_spans = (row.spans for row in rows)
    assert [
        [(s.first_word, s.label, s.similarity) for s in spans] for spans in exact_spans
    ] == [[(20, notice.label, 1.0)] for notice in NOTICES]
    assert (fuzzy_span.label, fuzzy_span.first_word, fuzzy_span.end_word) == (
        "mit",
        20,
        20 + len(split_license_words(reworded)),
    )
    assert (
        fuzzy_span.similarity
        == pytest.approx(1 - 5 / len(split_license_words(reworded)))
        and not fragmented_spans
    )


def test_deduplicates_rows_and_ignores_extra_columns(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "by cc x"), (None, "mit license")]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        ["words", "place", "template", "label"],
    )
    result_df = scan_licenses(docs).selectExpr("doc_id", "n_words", "spans.label")
    assert collect_sorted_rows(result_df) == [
        (None, 2, ["mit"]),
        (1, 2, ["cc-by"]),
        (1, 3, []),
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(create_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="have a word"):
        scan_licenses(create_docs_df(spark, []), [Template("none", "...")])

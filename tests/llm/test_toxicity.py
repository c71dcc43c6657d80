"""Tests for toxicity scoring and filtering. The insults are synthetic and target no one."""

import zlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tripyard.llm.lexicon import Lexicon, max_edit_distance
from tripyard.llm.queries import train_toxicity_model, toxicity_scores
from tripyard.llm.toxicity import (
    THRESHOLD,
    Lift,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

MODEL = ToxicityModel(
    dict.fromkeys(["idiot", "nincompoop", "dunderh*"], Lift()), frozenset(["idiom"])
)
LABELS_SCHEMA = "doc_id long, label int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@given(
    st.lists(st.from_regex(r"[ab]{2,12}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("abc", max_size=13)),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    for word in [*words, *(term[1:-1] + "c" for term in terms)]:
        prefixes = [word[:end] for end in range(len(word) + 1)]
        distances = [
            (
                min(
                    edit_distance(prefix, term.rstrip("*"))
                    for prefix in (prefixes if "*" in term else [word])
                ),
                term,
            )
            for term in terms
        ]
        assert lexicon.match(word) == min(
            (d for d in distances if d[0] <= max_edit_distance(d[1])), default=None
        )


def test_flags_misspelled_insults_but_not_quotations(spark):
    expected_contexts = {
        "what an IDIOT!": "plain",
        "what an idjot": "plain",
        "what an 1d10t": "plain",
        "what an idiooooot": "plain",
        "such a nincumpop": "plain",
        "half-dunderheaded plan": "plain",
        "you are an idiot": "addressed",
        '"fine" is fine, idiot, and so is "good"': "plain",
        'the letter read "go away, you idiot" and ended': "quoted",
        "the word idiot comes from Greek": "quoted",
        "a common idiom": None,
    }
    for row in score_toxicity(
        create_docs_df(spark, expected_contexts), MODEL
    ).collect():
        context = expected_contexts[row.doc.text]
        assert [hit.context for hit in row.hits] == (
            [context] if context else []
        ), row.doc.text
        assert (row.score >= THRESHOLD) == (
            context in ("plain", "addressed")
        ), row.doc.text


def test_repeating_one_insult_makes_a_long_text_toxic(spark):
    parts = [generate_text(seed, 30) for seed in range(300)]
    texts = [" ".join(parts) + " idiot", " idiot ".join(parts), ' "idiot" '.join(parts)]
    scores = {
        row.doc.doc_id: row.score
        for row in score_toxicity(create_docs_df(spark, texts), MODEL).collect()
    }
    assert max(scores[0], scores[2]) < THRESHOLD <= scores[1]


def test_drop_toxic_handles_edge_case_duplicate_and_long_rows_and_preserves_schema(
    spark,
):
    long_text = generate_text(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " you idiot, you nincompoop, you dunderhead",
    ]
    docs = (
        create_docs_df(spark, texts)
        .union(create_docs_df(spark, texts[:2]))
        .union(create_docs_df(spark, ["fine"], doc_id=None))
    )
    docs = with_conflicting_columns(docs, ["score", "hits", "doc", "scan", "uses"])
    filtered_df = drop_toxic(docs, MODEL)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (0,),
        (0,),
        (1,),
        *((n,) for n in range(1, len(texts) - 1)),
    ]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_fit_learns_terms_stems_and_harmless_near_matches(spark):
    toxic_texts = [
        f"{generate_text(seed, 40)} zorblat quux{'aeiou'[seed % 5]}{'nrst'[seed % 4]}"
        for seed in range(20)
    ]
    clean_texts = [f"{generate_text(seed, 60)} zorblot" for seed in range(20, 120)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n < 20)) for n in range(120)), (None, 1), (50, None), (3, 0)],
    )
    model = fit_toxicity(
        create_docs_df(spark, [*toxic_texts, *clean_texts, None]), labels
    )
    assert set(model.terms) == {"zorblat", "quux*"} and model.harmless == {"zorblot"}
    assert collect_sorted_rows(
        drop_toxic(create_docs_df(spark, ["a quuxling", "zorblot", "zorrblat"]), model),
        "text",
    ) == [("zorblot",)]


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    long_text = " ".join(map("".join, product("bcdfghjkmnpqw", repeat=3)))
    toxic_texts = [
        *(f"{long_text} {n}" for n in range(30)),
        *(f"{generate_text(seed, 40)} zorblat" for seed in range(10)),
    ]
    clean_texts = [generate_text(seed, 60) for seed in range(10, 110)]
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 40)) for n in range(140)])
    assert (
        "zorblat"
        in fit_toxicity(
            create_docs_df(spark, [*toxic_texts, *clean_texts]), labels
        ).terms
    )


def test_batch_size_does_not_change_model(spark):
    insults = [
        "zorblat",
        "zorblat wumpish",
        "wumpish",
        "quuxan",
        "quuxer zorblat",
        "quuxit",
    ]
    toxic_texts = [
        f"{generate_text(seed, 40)} {insults[seed % 6]}" for seed in range(30)
    ]
    docs = create_docs_df(
        spark, [*toxic_texts, *(generate_text(seed, 60) for seed in range(30, 130))]
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 30)) for n in range(130)])
    model = fit_toxicity(docs, labels, max_terms=2)
    assert model == fit_toxicity(docs, labels) and {
        "zorblat",
        "wumpish",
        "quux*",
    } <= set(model.terms)


def test_uses_only_known_terms_without_rows_or_labels(spark):
    empty_docs = create_docs_df(spark, [])
    empty_labels = create_df(spark, LABELS_SCHEMA, [])
    assert fit_toxicity(
        empty_docs, empty_labels, known_terms=["Idiot"]
    ) == ToxicityModel({"idiot": Lift()})
    assert drop_toxic(empty_docs, MODEL).count() == 0
    assert drop_toxic(create_docs_df(spark, ["idiot"]), ToxicityModel({})).count() == 1


@pytest.mark.parametrize(("size", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.93)])
def test_held_out_f1_meets_threshold(spark, folders, size, least_f1):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(folders[size], "labels")
    }
    scored_rows = toxicity_scores(spark, folders[size]).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= least_f1


def test_held_out_labels_do_not_leak_into_training(spark, folders, tmp_path):
    labels = read_table_rows(folders["sf0.001"], "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(folders["sf0.001"])),
        tmp_path / "documents.parquet",
    )
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, folders["sf0.001"]
    )

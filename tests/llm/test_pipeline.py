"""Tests for the corpus pipeline. The toxic text and credentials are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    split_words,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces, sequence_lengths
from tests.support import create_df, sort_rows
from tripyard.llm.documents import SCHEMAS
from tripyard.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, folders):
    texts = [
        generate_text(0, 200),
        generate_text(0, 199),
        f"{generate_text(1, 50)} you worthless idiot, you scum",
        f"{generate_text(2, 50)} password = k9Xw2LmQ7vB4",
        generate_text(3, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, ["small", None][n == 4], None) for n, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "no id", None, None, None)]
    input_df = docs = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        ["score", "kept", "spans", "size", "ids"],
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, folders["sf0.01"]))
        results[name] = docs.collect()

    def get_output_ids(stage: str) -> list[int | None]:
        return [
            doc_id for (doc_id,) in sort_rows((row.doc_id,) for row in results[stage])
        ]

    assert get_output_ids("toxicity") == [None, 0, 0, 1, *range(3, len(texts))]
    assert (
        get_output_ids("near_duplicates")
        == get_output_ids("secrets")
        == [0, *range(3, len(texts))]
    )
    assert [row.text for row in results["mixing"] if row.doc_id == 3] == [
        f"{generate_text(2, 50)} password = [REDACTED]"
    ] * 3
    assert all(row.n_chars == len(row.text) for row in results["mixing"])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[stage])
        for stage in ("secrets", "mixing")
    )
    assert words_before == words_after
    assert sort_rows(row[:5] for row in results["packing"]) == reference_pieces(
        row[:2] for row in results["mixing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folders, name, stage):
    assert stage(spark, create_docs_df(spark, []), folders["sf0.001"]).count() == 0


def test_pipeline_fills_sequences_and_removes_most_toxic_documents(spark, folders):
    packed_rows = corpus_pipeline.run(spark, folders["sf0.01"]).collect()
    toxic_ids = {
        row["doc_id"]
        for row in read_table_rows(folders["sf0.01"], "labels")
        if row["toxic"]
    }
    lengths = sequence_lengths(packed_rows)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
    assert len(toxic_ids & {row.doc_id for row in packed_rows}) <= 0.1 * len(toxic_ids)

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tripyard.llm.queries import quality_scores
from tripyard.llm.site_quality import classify_quality, fit_quality, pool_evidence

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"
DOCS_SCHEMA = "doc_id long, host string, path string, text string"
LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_accuracy_meets_threshold(spark, folders):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(folders["sf0.1"], "labels")
    }
    scored_rows = quality_scores(spark, folders["sf0.1"]).collect()
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(scored_rows) == len(read_table_rows(folders["sf0.1"])) and sum(
        is_correct
    ) >= 0.98 * len(is_correct)


def test_pooling_weak_evidence_improves_accuracy_when_site_quality_varies(spark):
    rng = np.random.default_rng(0)
    rows = []
    labels = []
    for host in range(80):
        host_rate = rng.beta(1, 1)
        for path in range(4):
            for label in rng.random(rng.integers(1, 40)) < rng.beta(
                3 * host_rate, 3 * (1 - host_rate)
            ):
                rows.append(
                    (
                        len(rows),
                        f"host{host}",
                        f"path{path}",
                        rng.normal(1.125 if label else -1.125, 1.5),
                    )
                )
                labels.append(label)
    pooled = np.array(
        collect_sorted_rows(
            pool_evidence(create_df(spark, EVIDENCE_SCHEMA, rows), 0.5),
            "doc_id",
            "evidence",
            "score",
        )
    )
    assert ((pooled[:, 2] > 0.5) == labels).mean() > (
        (pooled[:, 1] > 0) == labels
    ).mean() + 0.04


def test_sparse_groups_shrink_towards_their_parents(spark):
    groups = [
        ("good", "a", 200, 6),
        ("bad", "a", 200, -6),
        ("sparse", "a", 1, -6),
        ("good", "spam", 40, -6),
    ]
    rows = [
        (None, host, path, evidence)
        for host, path, count, evidence in groups
        for _ in range(count)
    ]
    probe_keys = [("bad", "a"), ("good", "spam"), ("sparse", "a"), ("new", None)]
    probe_keys += [("good", "new"), ("good", "a"), (None, "a")]
    rows += [(n, host, path, 0) for n, (host, path) in enumerate(probe_keys)]
    pooled_df = pool_evidence(create_df(spark, EVIDENCE_SCHEMA, rows), 0.5).filter(
        "doc_id IS NOT NULL"
    )
    *scores, null_host_score = (
        score for _, score in collect_sorted_rows(pooled_df, "doc_id", "score")
    )
    assert (
        scores == sorted(scores)
        and scores[0] < 0.05 < 0.15 < scores[2]
        and scores[-1] > 0.95
    )
    assert scores[3] == pytest.approx(null_host_score) == pytest.approx(0.455, abs=0.01)


def test_scores_edge_case_duplicate_and_long_rows(spark):
    training_texts = [
        (
            generate_text(n, 30 + 9 * n).upper()
            if n % 4 == 0
            else generate_text(n, 30 + 9 * n)
        )
        for n in range(80)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 4 > 0)) for n in range(80)), (None, 1), (80, None)],
    )
    model = fit_quality(create_docs_df(spark, [*training_texts, None]), labels)
    texts = [generate_text(0, 50_000), generate_text(1, 200).upper(), *EDGE_CASE_TEXTS]
    rows = [(n, ["host", None][n % 2], None, text) for n, text in enumerate(texts)] * 2
    scored_df = classify_quality(
        with_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, rows), ["evidence", "good", "score"]
        ),
        model,
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "kept", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, _, score in actual)
    assert [kept for _, kept, _ in actual[:4]] == [True, True, False, False]


def test_model_without_labels_keeps_all_rows_and_handles_empty_input(spark):
    model = fit_quality(create_docs_df(spark, []), create_df(spark, LABELS_SCHEMA, []))
    scored_df = classify_quality(
        create_df(spark, DOCS_SCHEMA, [(0, "a", "b", "c")]), model
    )
    assert collect_sorted_rows(scored_df, "score", "kept") == [(0.5, True)]
    assert classify_quality(create_df(spark, DOCS_SCHEMA, []), model).count() == 0

"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tripyard.llm.queries import secret_spans
from tripyard.llm.secrets import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)

HEX = "9f2c41d07be3a658c0d1f4e7b2a9385d"
BASE64 = "q7Zt0Xw9LmB3vKc8RfY1dHs5Ng2JpU6e"


def reference_pattern_spans(text: str | None) -> list[tuple]:
    assignment_pattern = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        re.I | re.A,
    )
    spans = [
        *(
            ("assign", *match.span())
            for match in assignment_pattern.finditer(text or "")
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "toKen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "ABCDEF012345",
        HEX,
        "abc",
    ]
    texts = [*EDGE_CASE_TEXTS, "token=secret: abcdefghij", f"é {HEX} " * 3000]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    for row in scan_secrets(create_docs_df(spark, texts), classes=()).collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == reference_pattern_spans(row.doc.text)


def test_secret_spans_counts_and_digests_match_reference(spark, folders):
    expected = []
    for doc in read_table_rows(folders["sf0.01"]):
        spans = reference_pattern_spans(doc["text"])
        counts = Counter(span[0] for span in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                bool(spans),
            )
        )
    spans_df = secret_spans(spark, folders["sf0.01"])
    assert [
        (*row[:5], bool(row[5])) for row in collect_sorted_rows(spans_df)
    ] == sorted(expected)
    assert "Python" not in get_executed_plan(spans_df)


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.kind)
def test_sliding_window_entropy_matches_brute_force(spark, kind):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    runs = [
        ("".join(rng.choices(kind.alphabet[: 1 + n], k=kind.window + n)),)
        for n in range(70)
    ]
    for run, bits in (
        create_df(spark, "run string", runs)
        .selectExpr("run", max_window_entropy("run", kind))
        .collect()
    ):
        max_entropy = max(
            entropy(run[n : n + kind.window]) for n in range(len(run) - kind.window + 1)
        )
        assert bits == pytest.approx(max_entropy, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    expected_kinds = {
        f"key {BASE64}": ["entropy_base64"],
        f"{'z' * 500}{BASE64}{'z' * 500}": ["entropy_base64"],
        "seed K5QWY3DPEB3W64TMMQQGC7ZA": ["entropy_base32", "entropy_base64"],
        "9F2C41D09F2C41D07BE39F2C41": ["entropy_hex"],
        f"commit {HEX}": ["hex"],
        f"sha256-{BASE64}": [],
        f"data:image/png;base64,{BASE64}": [],
        f"{BASE64}EXAMPLE": [],
        "3f2b8c1e-7a4d-4e69-b051-9c8d7e6f5a40": [],
        "abcdefghijklmnopqrstuvwxyz0123456789": [],
        "theQuickBrownFoxJumpsOverLazyDogs /usr/lib/python/v3/quick-brown_fox/jumped": [],
        "31415926535897932384626433832795": ["hex"],
    }
    for row in scan_secrets(create_docs_df(spark, expected_kinds)).collect():
        assert [span.kind for span in row.spans] == expected_kinds[
            row.doc.text
        ], row.doc.text


def test_redacts_short_random_keys_but_not_identifiers_of_similar_length(spark):
    expected_redactions = {
        f"use {BASE64[:22]}== here": "use [REDACTED]== here",
        **{f"use {BASE64[:length]}": "use [REDACTED]" for length in range(16, 25)},
        "seed K5QWY3DPEB3W64TM.": "seed [REDACTED].",
        f"({HEX[:16]})": "([REDACTED])",
    }
    benign_texts = [
        "Rechtschreibfehlern getUserAccountById INTERNATIONALIZED",
        "org/blog/2019/my-trip3x python3-lxml_amd64",
        f"commit {HEX[:16]} 4929173650284716",
        f"data:image/png;base64,{BASE64}K5QWY3DPEB3W64TM{BASE64}/{BASE64[:20]}",
    ]
    redacted_df = redact_secrets(
        scan_secrets(create_docs_df(spark, [*expected_redactions, *benign_texts]))
    )
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        *expected_redactions.values(),
        *benign_texts,
    ]


def test_redaction_changes_only_secret_values(spark):
    long_text = generate_text(0, 50_000)
    expected_redactions = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f'😀 token = "{HEX}" é': '😀 token = "[REDACTED]" é',
        f"{BASE64} and password: hunter2.{HEX}.x{HEX}": "[REDACTED] and password: [REDACTED]",
        f"\ufeffa {HEX}\ufeffb": "\ufeffa [REDACTED]\ufeffb",
        f"{long_text} {HEX}!": f"{long_text} [REDACTED]!",
    }
    docs = with_conflicting_columns(
        create_docs_df(spark, [*expected_redactions] * 2, doc_id=None),
        ["spans", "doc", "has_run", "cuts"],
    )
    redacted_df = redact_secrets(scan_secrets(docs))
    assert redacted_df.dtypes == docs.dtypes
    assert Counter(row.text for row in redacted_df.collect()) == Counter(
        [*expected_redactions.values()] * 2
    )
    assert (
        scan_secrets(create_docs_df(spark, expected_redactions.values()))
        .filter("size(spans) > 0")
        .count()
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(scan_secrets(create_docs_df(spark, []))).count() == 0

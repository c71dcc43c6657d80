import math
import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows
from tripyard.llm.packing import assemble_sequences, fill_bins, pack, tokenize
from tripyard.llm.queries import TOKENIZER_NAME, packed_pieces, tokenize_with_word_vocab


def tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, name: str = TOKENIZER_NAME) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(2048, len(ids), 2048))
        pieces += [
            (doc_id, i, 2048 * i, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return sort_rows(pieces)


def sequence_lengths(packed_rows, capacity: int = 2048) -> list[int]:
    length_by_sequence = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == length_by_sequence[row.sequence_id]
        length_by_sequence[row.sequence_id] += row.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_contain_all_items_within_capacity_and_cannot_be_merged(lengths):
    bins = fill_bins(lengths, 30)
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(load <= 30 for load in loads) and (
        len(loads) < 2 or loads[0] + loads[1] > 30
    )


@given(st.lists(st.integers(11, 30), max_size=9))
def test_large_items_form_maximum_matching(lengths):
    @cache
    def min_bin_count(items: tuple) -> int:
        if not items:
            return 0
        remainders = [
            items[1:n] + items[n + 1 :]
            for n in range(1, len(items))
            if items[0] + items[n] <= 30
        ]
        return 1 + min(map(min_bin_count, [items[1:], *remainders]))

    assert len(fill_bins(lengths, 30)) == min_bin_count(tuple(lengths))


def test_small_items_use_best_fit():
    assert fill_bins([20, 25, 5, 9], 30) == [[1, 2], [0, 3]]


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    texts = [*EDGE_CASE_TEXTS, " ", "it's e\u0301 \u0301 a<|endoftext|>b"]
    texts += ["a " * 2047, "a " * 2048, "ab" * 900, generate_text(0, 30_000)]
    texts.append(" ".join(f"a{chr(i)}{chr(j)}" for i in range(256) for j in range(256)))
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), ["ids", "length", "piece"]
    )
    assert collect_sorted_rows(
        tokenize(docs, tokenizer_path(name), word_by_word=word_by_word)
    ) == reference_pieces(rows, name)


def test_word_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize(
            create_docs_df(spark, []),
            tokenizer_path("byte_bpe_50k.json"),
            word_by_word=True,
        )


def test_sample_corpus_is_packed_efficiently_without_token_loss(spark, folders):
    packed_rows = packed_pieces(spark, folders["sf0.01"]).collect()
    expected = reference_pieces(
        (row["doc_id"], row["text"]) for row in read_table_rows(folders["sf0.01"])
    )
    assert sorted(row[:5] for row in packed_rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    lengths = sequence_lengths(packed_rows)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_sharding_identical_pieces_preserves_columns_and_unique_sequence_ids(spark):
    pieces = with_conflicting_columns(
        create_df(spark, "length long", [(4,)] * 300 + [(12,)] * 5),
        ["offset", "sequence_id", "note"],
    )
    packed_rows = pack(pieces, capacity=12, pieces_per_shard=50).collect()
    assert len(packed_rows) == 305 and all(
        row.note == {"made": "up"} for row in packed_rows
    )
    assert 105 <= len(sequence_lengths(packed_rows, 12)) <= 105 + 6


def test_document_tokens_round_trip_through_sequences(spark):
    texts = [generate_text(seed, 40 * seed) for seed in range(20)]
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(
            pack(tokenize_with_word_vocab(create_docs_df(spark, texts)))
        ).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048], strict=True
        )
    ]
    assert sorted(unpacked) == sorted(
        (piece[0], piece[4]) for piece in reference_pieces(enumerate(texts))
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack(tokenize_with_word_vocab(create_docs_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_df(spark, "length long", [(None,), (0,), (5,), (2049,)]))

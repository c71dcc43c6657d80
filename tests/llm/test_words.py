import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tripyard.llm import words as words_module
from tripyard.llm.words import SLICE_BYTES, WordCache, TokenizedTexts, slice_by_bytes


@given(
    st.lists(st.none() | st.text(st.sampled_from("ab é\t\n\x0b\x1c\x85 "))),
    st.integers(0, 3),
)
def test_expand_preserves_word_order_at_any_batch_offset(texts, offset):
    tokenized = TokenizedTexts(pa.array(texts, pa.string())[offset:])
    expanded = tokenized.expand([word + b"|" for word in tokenized.vocabulary], "u1")
    expected = [
        "".join(f"{word}|" for word in split_words(text)) for text in texts[offset:]
    ]
    assert [values.tobytes().decode() for values in expanded] == expected


def test_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(
        ["a" * (3 * SLICE_BYTES), None, *["b" * (SLICE_BYTES // 4)] * 9, *[""] * 5000]
    )
    slices = slice_by_bytes(texts)
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    assert (
        slices[0] == slice(0, 1)
        and max(texts[row_slice].nbytes for row_slice in slices[1:]) < 2 * SLICE_BYTES
    )
    assert max(len(texts[row_slice]) for row_slice in slices) < 5000


def test_full_cache_serves_hits_and_recomputes_misses(monkeypatch):
    monkeypatch.setattr(words_module, "CACHED_WORDS", 2)
    cache_misses = []

    def compute_lengths(words: list[str]) -> list[int]:
        cache_misses.extend(words)
        return [len(word) for word in words]

    length_cache = WordCache(compute_lengths)
    assert [
        length_cache(words) for words in ([b"a", b"bb"], [b"bb", b"\xff"], [b"\xff"])
    ] == [[1, 2], [2, 1], [1]]
    assert cache_misses == ["a", "bb", "�", "�"]

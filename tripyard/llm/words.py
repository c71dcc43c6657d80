"""Tokenization of Arrow text batches, dictionary-encoded so that Python processes each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
CACHED_WORDS = 400_000

# Per-row overhead added to the text size, so that slices of very short texts are bounded too.
_ROW_BYTES = 1024
_MAX_CACHED_WORD_LENGTH = 64


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous row slices of about ``SLICE_BYTES`` each, to bound a task's working memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_by_bytes` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a bijection with well-distributed output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """Texts split into words on ASCII whitespace and dictionary-encoded. A null text has no words.

    ``codes`` lists all words in order, as indices into ``vocabulary``. The words of text ``i`` are
    ``codes[bounds[i]:bounds[i + 1]]``, and ``rows`` holds the source row index of each word.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: list[bytes] = (
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def expand(self, replacements: Sequence[bytes], dtype: str) -> list[np.ndarray]:
        """Return one array per text, concatenating its words' packed ``replacements`` (one per vocabulary entry)."""
        _, offsets, data = (
            pa.array(replacements, pa.large_binary()).take(self.codes).buffers()
        )
        text_offsets = (
            np.frombuffer(offsets, np.int64)[self.bounds] // np.dtype(dtype).itemsize
        )
        values = np.frombuffer(data or b"", dtype, text_offsets[-1])
        return [values[start:end] for start, end in pairwise(text_offsets.tolist())]


class WordCache:
    """A bounded cache of per-word results. Only cache misses are passed to ``compute``."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known: dict[bytes, object] = {}

    def __call__(self, vocabulary: list[bytes]) -> list:
        cache = self._known
        values = list(map(cache.get, vocabulary))
        misses = [code for code, value in enumerate(values) if value is None]
        computed = self._compute(
            [vocabulary[code].decode(errors="replace") for code in misses]
        )
        for code, value in zip(misses, computed, strict=True):
            values[code] = value
        # Frequent words appear early, so a full cache stops admitting entries instead of evicting.
        if len(cache) < CACHED_WORDS:
            cache.update(
                {
                    vocabulary[c]: values[c]
                    for c in misses
                    if len(vocabulary[c]) <= _MAX_CACHED_WORD_LENGTH
                }
            )
        return values

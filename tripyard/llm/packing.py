"""Tokenize documents and pack them into fixed-capacity training sequences without unnecessary splits."""

import math
import re
import struct
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from tokenizers import Tokenizer

from tripyard.functions.sql import aliased_columns
from tripyard.llm.words import WordCache, TokenizedTexts, split_batches
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize_with_metrics

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 8192

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Latin letters followed by optional punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]{1,40})([!-&(-/:;?]{0,8})")
_RUN_CACHE_SIZE = 2**18
_PROBE_TEXT = "Élan, it's  UNBELIEVABLY\nunderway?! (42 größer...)"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 values). Only a document's last piece may be shorter than ``capacity``.

    ``word_by_word`` encodes each distinct word once. This is much faster, but requires a tokenizer that
    drops whitespace and splits punctuation from letters. Raises ``ValueError`` if word-by-word encoding
    of a probe text differs from full-text encoding.

    Null or empty text yields only ``eos_id``. Every row is tokenized, including duplicates and rows with a
    null ID. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    if word_by_word:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(
            _make_word_encoder(tokenizer)(probe), _make_text_encoder(tokenizer)(probe)
        ):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    eos_bytes = np.array([eos_id], "<u4").tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = (_make_word_encoder if word_by_word else _make_text_encoder)(
            Tokenizer.from_str(tokenizer_json.value)
        )
        for batch in split_batches(batches):
            encoded = [ids.tobytes() + eos_bytes for ids in encode(batch["text"])]
            splits = [
                (row, start)
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids) // 4, capacity)
            ]
            pieces = [
                encoded[row][4 * start : 4 * (start + capacity)]
                for row, start in splits
            ]
            rows, starts = np.array(splits, np.int64).T.copy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": [len(ids) // 4 for ids in pieces],
                    "ids": pieces,
                }
            )

    return repartition_if_small(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    ).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[np.ndarray]]:
    def encode(texts: pa.Array) -> list[np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        return [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in strings
        ]

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[np.ndarray]]:
    """Build a cached word-by-word encoder.

    Plain words bypass the slow pre-tokenizer: they are normalized with an equivalent translation table
    and passed directly to the tokenizer's model.
    """

    def translate_char(char: str) -> str:
        return "".join(
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(char))
        )

    @lru_cache(_RUN_CACHE_SIZE)
    def encode_run(run: str) -> bytes:
        ids = [token.id for token in model.tokenize(run)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(word: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            return encode_run(match[1].translate(translation_table)) + encode_run(
                match[2]
            )
        return np.array(
            tokenizer.encode(word, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    model = tokenizer.model
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    translation_table = [translate_char(chr(code)) for code in range(256)]
    token_id_cache = WordCache(lambda words: map(encode_word, words))

    def encode(texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts(texts)
        return words.expand(token_id_cache(words.vocabulary), "<u4")

    return encode


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Full pieces are already complete sequences and are not shuffled. Partial pieces are hash-partitioned
    into shards of about ``pieces_per_shard`` rows. Each shard has the corpus's length distribution and is
    packed by :func:`fill_bins`. The hash key is a unique row ID, so duplicate pieces do not cause skew.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass through. Raises
    ``ValueError`` if a length is null or outside ``[1, capacity]``. Empty input returns an empty DataFrame.
    """
    unpacked_df = pieces.withColumns(
        {"sequence_id": monotonically_increasing_id(), "offset": lit(0).cast("long")}
    )
    # Grouped map UDFs fail on some column names (e.g. with dots), so alias pass-through columns by position.
    columns = unpacked_df.columns
    packing_columns = ("length", "sequence_id", "offset")
    unpacked_df, metrics = materialize_with_metrics(
        unpacked_df.toDF(
            *(
                name if name in packing_columns else f"carried_{i}"
                for i, name in enumerate(columns)
            )
        ),
        partial=f"count_if(length < {capacity})",
        unfit=f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        id_order = np.argsort(shard["sequence_id"].to_numpy())
        bins = fill_bins(shard["length"].to_numpy()[id_order].tolist(), capacity)
        shard = shard.take(id_order[np.concatenate(bins)])
        counts = np.array([len(items) for items in bins])
        lengths = shard["length"].to_numpy()
        first_rows = np.repeat(counts.cumsum() - counts, counts)
        starts = lengths.cumsum() - lengths
        for name, values in (
            "sequence_id",
            shard["sequence_id"].to_numpy()[first_rows],
        ), ("offset", starts - starts[first_rows]):
            shard = shard.set_column(shard.column_names.index(name), name, [values])
        return shard

    num_shards = max(1, math.ceil(metrics["partial"] / pieces_per_shard))
    shards = unpacked_df.filter(f"length < {capacity}").groupBy(
        pmod(xxhash64("sequence_id"), lit(num_shards))
    )
    return (
        unpacked_df.filter(f"length = {capacity}")
        .union(shards.applyInArrow(pack_shard, unpacked_df.schema))
        .toDF(*columns)
    )


def fill_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's indices into ``lengths``. Ties are broken by index.

    A bin holds at most two items longer than a third of the capacity, so these are paired greedily: the
    longest remaining item is matched with the longest one that fits. Smaller items are then placed using
    best-fit decreasing, opening a new bin when none has room.
    """
    sorted_indices = sorted(range(len(lengths)), key=lengths.__getitem__)
    first_large = bisect_right(sorted_indices, capacity // 3, key=lengths.__getitem__)
    small = sorted_indices[:first_large]
    large = sorted_indices[first_large:]
    bins = []
    while large:
        longest = large.pop()
        num_candidates = bisect_right(
            large, capacity - lengths[longest], key=lengths.__getitem__
        )
        bins.append(
            [longest, large.pop(num_candidates - 1)] if num_candidates else [longest]
        )

    free_space = sorted(
        (capacity - sum(lengths[item] for item in items), bin_id)
        for bin_id, items in enumerate(bins)
    )
    for item in reversed(small):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        if best_fit == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = free_space.pop(best_fit)
        bins[bin_id].append(item)
        insort(free_space, (remaining - lengths[item], bin_id))
    return bins


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` needed for attention masking."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        *aliased_columns(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    concat_sql = "aggregate(parts.ids, binary(''), (head, tail) -> concat(head, tail))"
    return parts_df.select(
        "sequence_id",
        *aliased_columns(
            ids=concat_sql, doc_ids="parts.doc_id", offsets="parts.offset"
        ),
    )

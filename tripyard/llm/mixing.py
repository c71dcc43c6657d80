"""Mix sources to target weights in fixed-length blocks of words, without a global sort."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit

from tripyard.functions.sql import literal, aliased_columns
from tripyard.llm.documents import deduplicate_by_doc_id
from tripyard.llm.expressions import BLANKS, let
from tripyard.llm.words import splitmix64_mix
from tripyard.operators.joins import Lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Each multinomial draw covers all sources, so the full list is sent to every task and its size must be limited.
MAX_SOURCES = 100_000

_ROWS_PER_BUCKET = 4096
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mix:
    """A data mixture plan. Only :meth:`blocks` and :meth:`passages` read the document text again.

    ``sizes`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. Each row of
    ``placements`` assigns ``words`` words of ``doc_id``, starting at ``first_word``, to ``offset`` in the
    block at ``slot`` of ``shard``, during epoch ``repeat`` of the document's source.
    """

    docs: DataFrame
    sizes: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of words sampled from each document, including repeats."""
        sampled_counts = self.placements.groupBy("doc_id").agg(
            *aliased_columns(taken="sum(words)")
        )
        return self.sizes.join(sampled_counts.hint("merge"), "doc_id", "left").fillna(
            {"taken": 0}
        )

    def blocks(self) -> DataFrame:
        """Return the training stream: the ``text`` for each ``shard`` and ``slot``, with newlines between documents."""
        spans_by_slot = self._cut(self.placements).groupBy("part.shard", "part.slot")
        return spans_by_slot.agg(
            *aliased_columns(
                text=r"array_join(sort_array(collect_list(struct(part.offset, cut))).cut, '\n')"
            )
        )

    def passages(self) -> DataFrame:
        """Return the mix in the input schema: one row per epoch and contiguous sampled span, with that span as ``text``."""
        window = "OVER (PARTITION BY doc_id, repeat ORDER BY first_word)"
        with_gaps = self.placements.selectExpr(
            "*", f"first_word + words - sum(words) {window} AS skipped"
        )
        contiguous_spans = with_gaps.groupBy("doc_id", "repeat", "skipped", "size")
        span_texts = self._cut(
            contiguous_spans.agg(
                *aliased_columns(first_word="min(first_word)", words="sum(words)")
            ).drop("repeat", "skipped")
        )
        return span_texts.select(
            col("doc").withField("text", col("cut")).alias("doc")
        ).select("doc.*")

    def _cut(self, spans: DataFrame) -> DataFrame:
        """Return each span as ``part``, with its document row as ``doc`` and its text as ``cut``.

        A document is tokenized once, and only if one of its spans covers less than the full text.
        """
        fields = ", ".join(name for name in spans.columns if name != "doc_id")
        spans_by_doc = Lookup.computed(
            spans.groupBy("doc_id").agg(
                *aliased_columns(parts=f"collect_list(struct({fields}))")
            )
        )
        words_with_whitespace = (
            f"regexp_extract_all(doc.text, {literal(f'[^{BLANKS}]+[{BLANKS}]*')}, 0)"
        )
        span_text = "array_join(transform(sequence(part.first_word, part.first_word + part.words - 1), n -> spaced[n]), '')"
        spans_with_text = let(
            f"transform(parts, part -> struct(part AS part, if(part.words = part.size, doc.text, {span_text}) AS cut))",
            spaced=f"if(exists(parts, part -> part.words < part.size), {words_with_whitespace}, NULL)",
        )
        joined = self.docs.selectExpr("doc_id", "struct(*) AS doc").join(
            spans_by_doc.hinted, "doc_id"
        )
        doc_without_text = col("doc").withField("text", lit("")).alias("doc")
        return joined.select(
            doc_without_text, *aliased_columns(cuts=spans_with_text)
        ).selectExpr("doc", "inline_outer(cuts)")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix weighted by ``source`` that totals ``share`` times the corpus word count.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources in code
    point order, null last. Sources without a weight are not sampled. Each source is capped at
    ``max_repeats`` epochs; any shortfall is redistributed to the other sources by weight.

    Each source's words are concatenated and split into blocks of ``block_words``. For each output shard,
    a multinomial draw decides how many of its ``shard_blocks`` slots each source fills. A source's n-th
    slot takes the n-th block of a pseudorandom permutation that changes every epoch, so each epoch
    samples without replacement. Draws beyond a source's target are discarded, trailing shards cover any
    shortfall, and the last block is truncated, so every target word count is met exactly. The result
    depends on the rows and the seed, not on row order or partitioning.

    Null is treated as its own source. Null and blank texts have no words and are not sampled. Null and
    duplicate ids are handled by :func:`deduplicate_by_doc_id`. Other columns are returned only in
    passages. Empty input yields empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    word_count = f"bigint(regexp_count(coalesce(text, ''), {literal(f'[^{BLANKS}]+')}))"
    doc_sizes = repartition_if_small(docs.select("doc_id", "source", "text")).select(
        "doc_id", *aliased_columns(source="string(source)", size=word_count)
    )
    doc_sizes = materialize(doc_sizes)
    plan = _plan_sources(doc_sizes, weights, share, max_repeats, block_words)
    sources = broadcast(docs.sparkSession.createDataFrame(plan))
    doc_sizes = doc_sizes.join(sources, expr("source <=> name"))

    slot_counts = _sample_slot_counts(
        docs.sparkSession, plan["quota"].to_numpy(), shard_blocks, seed
    )
    slots = _assign_blocks_to_slots(
        slot_counts, sources, block_words, shard_blocks, seed
    )
    placements = (
        _block_spans(doc_sizes, block_words, seed)
        .join(slots.hint("merge"), ["source_no", "block"])
        .filter("offset < room")
        .selectExpr(
            "shard",
            "slot",
            "offset",
            "doc_id",
            "size",
            "repeat",
            "first_word",
            "least(words, room - offset) AS words",
        )
    )
    return Mix(
        docs,
        doc_sizes.select("doc_id", "source", "size", "source_size", "target"),
        placements,
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: int
) -> list[float]:
    """Allocate ``share * sum(sizes)`` by weight, capping targets at ``max_repeats * size`` and redistributing the excess."""
    targets = [0.0] * len(sizes)
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: sizes[index] / positive_weights[index]
    ):
        target = min(
            remaining_words * positive_weights[index] / remaining_weight,
            max_repeats * sizes[index],
        )
        targets[index], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - positive_weights[index],
        )
    return targets


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    result, sizes, keys = (
        values.astype(np.uint64) for values in (positions, sizes, keys)
    )
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(result < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64_mix(key + np.uint64(1))
            left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    block_words: int,
) -> pa.Table:
    """Return one row per source with its size, target, rounded target (``wanted``) and block count (``quota``)."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(*aliased_columns(words="sum(size)", docs="count(*)"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    sizes = [row.words for row in totals]
    weight_by_source = weights(names) if callable(weights) else weights
    targets = np.array(
        capped_targets(
            sizes, [weight_by_source.get(name, 0) for name in names], share, max_repeats
        )
    )
    sizes = np.array(sizes, np.int64)
    rounded_targets = np.rint(targets).astype(np.int64)
    full_epochs, remainder = np.divmod(rounded_targets, np.maximum(sizes, 1))
    return pa.table(
        {
            "source_no": np.arange(len(names)),
            "name": pa.array(names, pa.string()),
            "buckets": np.array(
                [math.ceil(row.docs / _ROWS_PER_BUCKET) for row in totals], np.int64
            ),
            "source_size": sizes,
            "target": targets,
            "wanted": rounded_targets,
            "quota": full_epochs * ((sizes + block_words - 1) // block_words)
            + (remainder + block_words - 1) // block_words,
        }
    )


def _with_start_offset(
    df: DataFrame, order_column: str, value_column: str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``value_column`` within each source.

    Rows are summed per ``bucket`` first, so only a source's bucket totals are shuffled to a single task.
    """
    bucket_totals = df.groupBy("source_no", "bucket").agg(
        *aliased_columns(total=f"sum({value_column})")
    )
    bucket_start = "sum(total) OVER (PARTITION BY source_no ORDER BY bucket) - total AS bucket_start"
    offset_in_bucket = f"sum({value_column}) OVER (PARTITION BY source_no, bucket ORDER BY {order_column}) - {value_column} AS in_bucket"
    bucket_offsets = bucket_totals.selectExpr("source_no", "bucket", bucket_start).hint(
        "merge"
    )
    joined = df.selectExpr("*", offset_in_bucket).join(
        bucket_offsets, ["source_no", "bucket"]
    )
    return joined.selectExpr("*", "bucket_start + in_bucket AS start")


def _block_spans(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each document into one span per source ``block`` that it overlaps."""
    bucketed = doc_sizes.filter("size > 0").selectExpr(
        "doc_id",
        "size",
        "source_no",
        f"pmod(xxhash64(doc_id, {seed}), buckets) AS bucket",
    )
    blocks = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
    spans = _with_start_offset(bucketed, "doc_id", "size").selectExpr("*", blocks)
    span_start = f"greatest(start, block * {block_words})"
    span_end = f"least(start + size, (block + 1) * {block_words})"
    span_columns = aliased_columns(
        offset=f"{span_start} % {block_words}",
        first_word=f"{span_start} - start",
        words=f"{span_end} - {span_start}",
    )
    return spans.select("source_no", "block", "doc_id", "size", *span_columns)


def _sample_slot_counts(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the slot count (``drawn``) for each source in each shard.

    An extra shard allows every source its full quota, to cover any shortfall.
    """
    total_blocks = int(quotas.sum())
    num_shards = math.ceil(total_blocks / shard_blocks)

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            num_slots = min(shard_blocks, total_blocks - shard * shard_blocks)
            counts = (
                np.random.default_rng([seed, shard]).multinomial(
                    num_slots, quotas / total_blocks
                )
                if num_slots > 0
                else quotas
            )
            source_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "shard": np.full_like(source_ids, shard),
                    "source_no": source_ids,
                    "drawn": counts[source_ids],
                }
            )

    num_partitions = math.ceil((num_shards + 1) / _ROWS_PER_BUCKET)
    return spark.range(0, num_shards + 1, 1, num_partitions).mapInArrow(
        sample_counts, "shard long, source_no long, drawn long"
    )


def _assign_blocks_to_slots(
    slot_counts: DataFrame,
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a source ``block`` to each ``slot``, with ``room``, the words left in the source's target before that block.

    Only full blocks are permuted. A source's final partial block is outside that range and comes last in each epoch.
    """

    @arrow_udf("long")
    def permute_udf(position: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permute(position.to_numpy(), size.to_numpy(), key.to_numpy()))

    allocations = (
        _with_start_offset(
            slot_counts.selectExpr("*", f"shard DIV {_ROWS_PER_BUCKET} AS bucket"),
            "shard",
            "drawn",
        )
        .join(sources, "source_no")
        .filter("start < quota")
        .selectExpr("*", "least(drawn, quota - start) AS granted")
        .selectExpr(
            "*",
            "sum(granted) OVER (PARTITION BY shard ORDER BY source_no) - granted AS first_seat",
            "sum(granted) OVER (PARTITION BY shard) AS seats",
            f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        )
    )
    draws = allocations.selectExpr(
        "*", "explode(sequence(start, start + granted - 1)) AS draw"
    ).selectExpr(
        "*",
        "draw DIV blocks AS repeat",
        "draw % blocks AS turn",
        f"source_size DIV {block_words} AS full_blocks",
    )
    assignments = draws.withColumns(
        {
            "block": permute_udf(
                "turn", "full_blocks", expr(f"xxhash64({seed}, name, repeat)")
            ),
            "seat": permute_udf(
                expr("first_seat + draw - start"),
                "seats",
                expr(f"xxhash64({seed}, shard)"),
            ),
        }
    )
    slot_columns = aliased_columns(
        shard=f"shard + seat DIV {shard_blocks}", slot=f"seat % {shard_blocks}"
    )
    remaining_words = aliased_columns(
        room=f"wanted - repeat * source_size - turn * {block_words}"
    )
    return materialize(
        assignments.select(
            "source_no", "block", "repeat", *slot_columns, *remaining_words
        )
    )

"""Row numbering within groups that are too large for a single task, such as the lines of a huge file."""

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import is_small, repartition_if_small
from tripyard.workspace import materialize

BLOCK_ROWS = 16_384

# Every row searches its block's list of excluded rows, so sorting is cheaper beyond this length.
_MAX_EXCLUDED_PER_BLOCK = 128


def number_rows(
    frame: DataFrame, group: str, order: str, name: str, keep: str = "true"
) -> DataFrame:
    """Filter by the predicate ``keep`` and assign consecutive, zero-based row numbers within each group.

    ``order`` must be an integer that is unique within a group, so a block spanning ``BLOCK_ROWS``
    values holds at most that many rows. Only the per-block row counts are shuffled to a single task,
    where a running total gives each block its start offset.

    If ``order`` has no gaps and few rows are excluded, as is typical of file lines, row numbers within
    a block are computed by subtraction, without shuffling the rows. Otherwise each block is sorted.
    """
    block_rows = with_block_id(frame, order)
    block_stats = compute_block_stats(block_rows, [group, "_block"], order, keep)
    if is_small(frame):
        return _number_rows_by_sorting(
            block_rows.filter(keep),
            _with_start_offset(block_stats, group),
            group,
            order,
            name,
        )
    return number_rows_in_blocks(
        block_rows, index_blocks(block_stats, group), group, order, name, keep
    )


def with_block_id(frame: DataFrame, order: str) -> DataFrame:
    return frame.selectExpr("*", f"{order} DIV {BLOCK_ROWS} AS _block")


def compute_block_stats(
    rows: DataFrame, keys: list[str], order: str, keep: str, **extra_aggs: str
) -> DataFrame:
    """Compute each block's kept row count, min and max ``order``, excluded ``order`` values and ``extra_aggs``."""
    base_aggs = aliased_columns(
        _rows=f"count_if({keep})", _first=f"min({order})", _last=f"max({order})"
    )
    return rows.groupBy(*keys).agg(
        *base_aggs,
        *aliased_columns(
            _left_out=f"collect_list(if({keep}, NULL, {order}))", **extra_aggs
        ),
    )


def index_blocks(block_stats: DataFrame, group: str) -> Lookup:
    """Build a block index with start offsets. Its ``regular`` metric is true if subtraction can number every block."""
    return Lookup.computed(
        _with_start_offset(block_stats, group),
        regular=f"every(_rows + size(_left_out) = _last - _first + 1 AND size(_left_out) <= {_MAX_EXCLUDED_PER_BLOCK})",
    )


def number_rows_in_blocks(
    block_rows: DataFrame, blocks: Lookup, group: str, order: str, name: str, keep: str
) -> DataFrame:
    """Number rows like :func:`number_rows`, using the precomputed block index ``blocks``."""
    if not (blocks.fits_broadcast and blocks.measures["regular"]):
        return _number_rows_by_sorting(
            block_rows.filter(keep), blocks.frame, group, order, name
        )
    start_offsets = blocks.narrowed(
        lambda frame: frame.select(group, "_block", "_start", "_first", "_left_out")
    )
    excluded_before = (
        f"array_position(sort_array(array_append(_left_out, {order})), {order}) - 1"
    )
    row_number_expr = f"_start + {order} - _first - ({excluded_before})"
    joined = join_lookup(block_rows.filter(keep), start_offsets, [group, "_block"])
    return joined.select(
        *block_rows.columns, *aliased_columns(**{name: row_number_expr})
    ).drop("_block")


def _with_start_offset(block_stats: DataFrame, group: str) -> DataFrame:
    return block_stats.selectExpr(
        "*", f"sum(_rows) OVER (PARTITION BY {group} ORDER BY _block) - _rows AS _start"
    )


def _number_rows_by_sorting(
    block_rows: DataFrame, blocks: DataFrame, group: str, order: str, name: str
) -> DataFrame:
    offset_expr = f"row_number() OVER (PARTITION BY {group}, _block ORDER BY {order}) - 1 AS _offset"
    start_offsets = blocks.select(group, "_block", "_start").hint("merge")
    joined = (
        repartition_if_small(block_rows, group, "_block")
        .selectExpr("*", offset_expr)
        .join(start_offsets, [group, "_block"])
    )
    return joined.select(
        *block_rows.columns, *aliased_columns(**{name: "_start + _offset"})
    ).drop("_block")


def with_exclusive_prefix_sum(
    rows: Lookup, order: str, value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, sorted by ``order``, which must be unique.

    The rows are sorted in a single task only if they are small enough to broadcast. Otherwise they are
    range-partitioned, and only the per-partition totals are shuffled to a single task.
    """
    if rows.fits_broadcast:
        return rows.frame.selectExpr(
            "*", f"sum({value}) OVER (ORDER BY {order}) - {value} AS {name}"
        )
    partitioned = materialize(
        rows.frame.repartitionByRange(order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    totals = partitioned.groupBy("_range").agg(*aliased_columns(_total=f"sum({value})"))
    start_offsets = totals.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _start"
    )
    prefix_sum_expr = f"_start + sum({value}) OVER (PARTITION BY _range ORDER BY {order}) - {value} AS {name}"
    return partitioned.join(start_offsets, "_range").selectExpr(
        "* EXCEPT (_range, _start)", prefix_sum_expr
    )


def limit_per_group(frame: DataFrame, group: str, order: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, an integer that is unique within a group.

    Up to the window group limit threshold, Spark limits each group before the shuffle. Above it, a
    window would shuffle an entire group to a single task, so the rows are numbered in blocks instead.
    """
    if limit <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = frame.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS _rank"
        )
        return ranked.filter(f"_rank <= {limit}").drop("_rank")
    return (
        number_rows(frame, group, order, "_position")
        .filter(f"_position < {limit}")
        .drop("_position")
    )

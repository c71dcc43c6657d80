"""The lines of delivered files, with block statistics computed in a single pass."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tripyard.functions.csv_text import has_content
from tripyard.functions.sql import aliased_columns
from tripyard.operators import numbering
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize

# An unreadable file is represented by one row with null text and a sentinel line number that gives the reason.
HIDDEN_LINE, DAMAGED_LINE = 0, 1

# A quoted field spanning more lines than this is treated as unterminated, and its file is rejected.
MAX_RECORD_LINES = 100_000

# Every line scans its block's array of lines with an odd quote count, so above this size a sort is cheaper.
_MAX_LISTED_ODD_LINES = 128

_HAS_CONTENT = has_content("line_text")


@dataclass(frozen=True)
class Delivery:
    """Rows of ``(file_name, line_no, line_text, _block)``, plus an index with one row of statistics per block.

    The index provides each file's header and each record's position, so neither requires a separate scan.
    """

    blocked: DataFrame
    blocks: Lookup

    @classmethod
    def of(cls, lines: DataFrame | Self) -> Self:
        """Build a delivery from ``(file_name, line_no, line_text)`` rows, or return an existing one unchanged."""
        if isinstance(lines, cls):
            return lines
        blocked = numbering.with_block_id(lines, "line_no")
        return cls(
            blocked,
            index_blocks(summarize_blocks(blocked, ["file_name", "_block"], "line_no")),
        )

    @property
    def lines(self) -> DataFrame:
        return self.blocked.drop("_block")

    @property
    def first_lines(self) -> Lookup:
        """A lookup of each file's first non-empty line (``header_line`` and ``header``) and any ``unread_line``."""
        return self.blocks.narrowed(
            lambda blocks: blocks.filter("_file IS NOT NULL").select(
                "file_name", "_file.*"
            )
        )

    def numbered_content_lines(self) -> DataFrame:
        """Return the non-empty lines with ``content_no``, which is 0 for the header and 1 for a file's first record."""
        blocked = repartition_if_small(self.blocked, "file_name", "line_no")
        return numbering.number_rows_in_blocks(
            blocked, self.blocks, "file_name", "line_no", "content_no", _HAS_CONTENT
        )

    def only(self, files: str) -> Self:
        """Filter the delivery by ``files``, a SQL predicate on ``file_name``."""
        return Delivery(
            self.blocked.filter(files),
            self.blocks.narrowed(lambda blocks: blocks.filter(files)),
        )

    def union(self, other: Self) -> Self:
        """Return the union of two deliveries, which must have no file names in common."""
        left, right = self.blocks, other.blocks
        blocks = left.frame.unionByName(right.frame, allowMissingColumns=True)
        measures = {"regular": left.measures["regular"] and right.measures["regular"]}
        size_bytes = left.size_bytes + right.size_bytes
        return Delivery(
            self.blocked.union(other.blocked), Lookup(blocks, size_bytes, measures)
        )

    def with_quoted_breaks_joined(self) -> Self:
        """Merge each record with line breaks in quoted fields into one row, keeping its first line number.

        A line with an odd quote count opens or closes a multiline record. Only per-block summaries of those
        lines are shuffled to a single task, which determines whether each block starts inside a record. In blocks
        with few such lines, an array lookup identifies the single-line records, which then skip the shuffle.
        """
        quote_count = (
            """octet_length(line_text) - octet_length(replace(line_text, '"', ''))"""
        )
        flagged_lines = self.blocked.selectExpr(
            "*", f"if(({quote_count}) % 2 = 1, line_no, NULL) AS odd_line"
        )
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        block_window = f"OVER (PARTITION BY file_name ORDER BY _block {window_frame})"
        line_window = (
            f"OVER (PARTITION BY file_name, _block ORDER BY line_no {window_frame})"
        )
        quote_stats = flagged_lines.groupBy("file_name", "_block").agg(
            *aliased_columns(odd="collect_list(odd_line)", last="max(odd_line)")
        )
        cumulative_columns = aliased_columns(
            odd_before=f"coalesce(sum(size(odd)) {block_window}, 0)",
            last_before=f"max(last) {block_window}",
        )
        starts_in_quotes = f"(odd_before + count(odd_line) {line_window}) % 2 = 1"
        record_start_expr = f"if({starts_in_quotes}, coalesce(max(odd_line) {line_window}, last_before), odd_line) AS opener"
        odd_lines_expr = (
            f"if(size(odd) <= {_MAX_LISTED_ODD_LINES}, odd, NULL) AS listed"
        )
        quote_lookup = Lookup.computed(
            quote_stats.select("*", *cumulative_columns).selectExpr(
                "* EXCEPT (odd)", odd_lines_expr
            ),
            blocks_with_odd_lines="count(last)",
        )
        if not quote_lookup.measures["blocks_with_odd_lines"]:
            return self
        preceding_odd_count = (
            "array_position(sort_array(array_append(listed, line_no)), line_no) - 1"
        )
        can_skip_shuffle = f"odd_line IS NULL AND listed IS NOT NULL AND (odd_before + {preceding_odd_count}) % 2 = 0"
        enriched_lines = join_lookup(
            flagged_lines, quote_lookup, ["file_name", "_block"]
        )
        candidate_lines = enriched_lines.filter(f"NOT ({can_skip_shuffle})").selectExpr(
            *self.lines.columns, record_start_expr
        )
        record_text_expr = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
        multiline_records = (
            candidate_lines.filter("opener IS NOT NULL")
            .groupBy(
                "file_name",
                "opener",
                *aliased_columns(part=f"(line_no - opener) DIV {MAX_RECORD_LINES}"),
            )
            .agg(*aliased_columns(line_no="min(line_no)", line_text=record_text_expr))
        )
        shuffled_records = candidate_lines.filter("opener IS NULL").unionByName(
            multiline_records.drop("part")
        )
        passthrough_records = enriched_lines.filter(can_skip_shuffle).select(
            *self.lines.columns
        )
        return Delivery.of(
            materialize(
                passthrough_records.unionByName(shuffled_records.drop("opener"))
            )
        )


def summarize_blocks(lines: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Compute each block's row-numbering statistics, its first non-empty line and its first null line, if any."""
    content_position = f"if({_HAS_CONTENT}, {order}, NULL)"
    return numbering.compute_block_stats(
        lines,
        keys,
        order,
        _HAS_CONTENT,
        _header_line=f"min({content_position})",
        _header=f"min_by(line_text, {content_position})",
        _unread_line=f"min(if(line_text IS NULL, {order}, NULL))",
    )


def index_blocks(block_stats: DataFrame) -> Lookup:
    """Build a lookup of blocks with their start positions. Each file's first block also holds file-level metadata."""
    file_window = "OVER (PARTITION BY file_name)"
    file_metadata = f"""struct(min(_header_line) {file_window} AS header_line, min_by(_header, _header_line) {file_window} AS header,
        min(_unread_line) {file_window} AS unread_line)"""
    file_expr = (
        f"if(_block = min(_block) {file_window}, {file_metadata}, NULL) AS _file"
    )
    blocks_with_metadata = block_stats.selectExpr(
        "* EXCEPT (_header_line, _header, _unread_line)", file_expr
    )
    return numbering.index_blocks(blocks_with_metadata, "file_name")

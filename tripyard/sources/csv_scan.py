"""File-level validation of CSV deliveries: each file is either loaded in full or rejected with a reason."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripyard.functions.csv_text import LENIENT, STANDARD, Dialect
from tripyard.functions.sql import literal, aliased_columns
from tripyard.operators.joins import Lookup
from tripyard.operators.numbering import limit_per_group, with_exclusive_prefix_sum
from tripyard.operators.partitioning import repartition_if_small
from tripyard.sources import csv_records
from tripyard.sources.csv_columns import ColumnMapping, unknown_columns_expr
from tripyard.sources.csv_profile import merge_schemas, infer_columns
from tripyard.sources.delivery import Delivery
from tripyard.sources.problems import log_problems
from tripyard.workspace import materialize


@dataclass(frozen=True)
class CsvScan:
    """Per-file validation results for a source, with lazy access to the rows of the accepted files.

    Rows contain ``file_name``, the schema columns, and any columns not in the schema as strings.
    """

    delivery: Delivery
    schema: StructType
    dialect: Dialect
    verdicts: Lookup

    @property
    def files(self) -> DataFrame:
        """One row per file: its record counts, ``status``, ``rows_loaded`` and, if rejected, the ``reason``."""
        return self.verdicts.frame.selectExpr(
            "file_name",
            "records",
            "short_records",
            "bad_records",
            "if(reason IS NULL, 'loaded', 'refused') AS status",
            "if(reason IS NULL, records, 0) AS rows_loaded",
            "reason",
        )

    @property
    def accepted(self) -> Lookup:
        """The headers of the accepted files."""
        return self.verdicts.narrowed(lambda df: df.filter("reason IS NULL"))

    def only(self, file_name: str | None) -> Self:
        """Return this scan filtered to one file, or an empty scan if ``file_name`` is None."""
        file_predicate = (
            "false" if file_name is None else f"file_name = {literal(file_name)}"
        )
        file_result = self.verdicts.narrowed(lambda df: df.filter(file_predicate))
        return replace(
            self, delivery=self.delivery.only(file_predicate), verdicts=file_result
        )

    def latest(self) -> Self:
        """Return this scan filtered to the accepted file whose name sorts last, or an empty scan if all are rejected."""
        return self.only(self.verdicts.measures["last_accepted_file"])

    def rows(
        self,
        index: Literal["file", "load"] | None = None,
        columns: ColumnMapping | None = None,
    ) -> DataFrame:
        """Return the records of the accepted files. If given, ``columns`` overrides the scan's column mapping.

        ``index`` adds a zero-based row index, either per file or across all files ordered by name.
        """
        columns = columns or self._columns
        layouts = self._layouts(columns)
        lines = repartition_if_small(self.delivery.lines, "file_name", "line_no")
        index_columns = []
        if index == "file":
            lines = self.delivery.numbered_content_lines()
            index_columns = ["content_no - 1 AS index"]
        elif index == "load":
            layouts = replace(
                layouts,
                frame=with_exclusive_prefix_sum(
                    layouts, "file_name", "records", "earlier_records"
                ),
            )
            lines = self.delivery.numbered_content_lines()
            index_columns = ["content_no - 1 + earlier_records AS index"]
        return columns.read(
            csv_records.record_lines(lines, layouts),
            ["file_name", *index_columns],
            self.dialect,
        )

    def head(self, num_rows: int) -> DataFrame:
        """Return the first ``num_rows`` rows of ``rows(index="load")`` without indexing or parsing the rest."""
        records = csv_records.record_lines(
            self.delivery.lines, self._layouts(self._columns)
        )
        index_expr = "row_number() OVER (ORDER BY file_name, line_no) - 1L AS index"
        head_df = records.orderBy("file_name", "line_no").limit(num_rows)
        return self._columns.read(head_df, ["file_name", index_expr], self.dialect)

    @cached_property
    def _columns(self) -> ColumnMapping:
        if not self.verdicts.measures["has_unknown_names"]:
            return ColumnMapping(self.schema, self.schema.names)
        return ColumnMapping.find(self.accepted.frame, self.schema)

    def _layouts(self, columns: ColumnMapping) -> Lookup:
        layout_columns = ["file_name", "header_line", "records", columns.positions]
        return self.accepted.narrowed(lambda df: df.selectExpr(*layout_columns))


def scan_csv(
    lines: DataFrame | Delivery,
    schema: StructType | None = None,
    strict: bool = False,
    suffixes: Sequence[str] = (),
    lenient: bool = False,
) -> CsvScan:
    """Validate every file in ``lines`` and log rejections. The ``schema`` is inferred if not given.

    A file is rejected if it has an unparseable record or a malformed value. ``strict`` also rejects files
    with short records, and reads null tokens in string columns as literal text. ``lenient`` accepts formats
    exported by other tools: integers like ``1.0``, scientific notation, ISO timestamps, extra null tokens and
    multiline quoted fields. If ``suffixes`` is given, files matching none of them are rejected.
    """
    delivery = (
        Delivery.of(lines).with_quoted_breaks_joined()
        if lenient
        else Delivery.of(lines)
    )
    dialect = replace(LENIENT if lenient else STANDARD, tokens_are_text=strict)
    schema = merge_schemas(infer_columns(delivery)) if schema is None else schema
    headers = csv_records.read_headers(delivery, schema, dialect)
    validated_df = csv_records.validate_records(
        repartition_if_small(delivery.lines, "file_name", "line_no"),
        headers,
        schema,
        dialect,
    )
    counts_df = _count_errors(validated_df, strict)
    file_results = Lookup.computed(
        headers.frame.join(counts_df, "file_name", "left").selectExpr(
            "file_name",
            "header_line",
            "names",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("records", "short_records", "bad_records")
            ),
            f"{_rejection_reason_expr(suffixes, lenient)} AS reason",
        ),
        refused_files="count(reason)",
        last_accepted_file="max(if(reason IS NULL, file_name, NULL))",
        has_unknown_names=f"bool_or(reason IS NULL AND size({unknown_columns_expr(schema)}) > 0)",
    )
    if file_results.measures["refused_files"]:
        log_problems(
            "refused %s: %s",
            file_results.frame.filter("reason IS NOT NULL").select(
                "file_name", "reason"
            ),
        )
    return CsvScan(delivery, schema, dialect, file_results)


def sample_csv(lines: DataFrame, schema: StructType, records: int = 100) -> CsvScan:
    """Scan only the first ``records`` records of each file. Errors beyond the sample do not reject the file."""
    header_and_records = limit_per_group(
        csv_records.filter_non_empty_lines(lines), "file_name", "line_no", records + 1
    )
    return scan_csv(materialize(header_and_records), schema)


def _count_errors(records: DataFrame, strict: bool) -> DataFrame:
    """Return each file's record counts, plus the line number and type of the first error that rejects it."""
    return (
        records.selectExpr(
            "*",
            f"if({'bad OR short' if strict else 'bad'}, line_no, NULL) AS fault_line",
        )
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                records="count(*)",
                short_records="count_if(short)",
                bad_records="count_if(bad)",
                fault_line="min(fault_line)",
                garbled="min_by(garbled, fault_line)",
                malformed_at="min_by(malformed_at, fault_line)",
            )
        )
    )


def _rejection_reason_expr(suffixes: Sequence[str], lenient: bool) -> str:
    # With multiline quoted fields enabled, an unclosed quote in the header consumes every record.
    may_hide_records = (
        "size(names) = 0 AND header_line IS NOT NULL" if lenient else "false"
    )
    has_allowed_suffix = (
        " OR ".join(f"endswith(file_name, {literal(suffix)})" for suffix in suffixes)
        or "true"
    )
    return f"""CASE
        WHEN NOT ({has_allowed_suffix}) THEN {literal(f"the name does not end in {' or '.join(suffixes)}")}
        WHEN unread = 'damaged' THEN 'the archive is damaged'
        WHEN unread = 'hidden' THEN 'a name that begins with _ or . marks it as unfinished'
        WHEN fault_line IS NULL AND NOT ({may_hide_records}) THEN NULL
        WHEN size(names) = 0 THEN concat('the header on line ', header_line, ' misuses quotes or repeats a name')
        WHEN garbled THEN concat('line ', fault_line, ' is garbled')
        WHEN malformed_at IS NOT NULL THEN concat('line ', fault_line, ' has a malformed ', names[malformed_at])
        ELSE concat('line ', fault_line, ' has fewer fields than the header')
    END"""

"""Parsing of numbered CSV lines into validated, typed records.

All CSV processing starts from rows of ``(file_name, line_no, line_text)``. Files stay distributed:
each header is extracted with an aggregation and joined back to the file's lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripyard.datasets import TEXT
from tripyard.functions import csv_text
from tripyard.functions.csv_text import STANDARD, Dialect
from tripyard.functions.sql import literal, quote_identifier
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.sources.delivery import HIDDEN_LINE, Delivery

# Upper bound on the size of a parsed header (names, positions and pattern) relative to its raw per-block row.
_HEADER_GROWTH_FACTOR = 16


def read_headers(
    lines: DataFrame | Delivery,
    schema: StructType | None = None,
    dialect: Dialect = STANDARD,
) -> Lookup:
    """Return one row per file with ``header_line`` (its first non-empty line number) and the column ``names``.

    A header with invalid quoting or duplicate names gets empty ``names``, so all its records are ``garbled``.
    ``unread`` is ``damaged`` or ``hidden`` for a file that could not be read. If ``schema`` is given,
    the columns required by :func:`validate_records` are included.
    """
    first_lines = Delivery.of(lines).first_lines
    unread_expr = f"CASE WHEN unread_line = {HIDDEN_LINE} THEN 'hidden' WHEN unread_line IS NOT NULL THEN 'damaged' END"
    is_valid_header = "names IS NOT NULL AND size(array_distinct(names)) = size(names)"
    trimmed_df = first_lines.frame.selectExpr(
        "*", f"{csv_text.strip_line_ending('header')} AS text"
    )
    names_expr = f"transform({csv_text.split_fields('text')}, name -> {csv_text.unescape_field('name')})"
    headers = trimmed_df.selectExpr("*", f"{names_expr} AS names").selectExpr(
        "file_name",
        f"{unread_expr} AS unread",
        "header_line",
        f"if({is_valid_header}, names, array()) AS names",
    )
    if schema is not None:
        pattern = csv_text.fast_path_record_pattern("names", schema, dialect)
        headers = headers.selectExpr(
            "*",
            f"{column_positions_expr(schema.names)} AS positions",
            f"{pattern} AS plain_pattern",
        )
    return Lookup(headers, first_lines.size_bytes * _HEADER_GROWTH_FACTOR)


def column_positions_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression for the zero-based index of each of ``columns`` in the header ``names``, or -1 if absent."""
    columns_expr = f"CAST(array({', '.join(map(literal, columns))}) AS ARRAY<STRING>)"
    return f"transform({columns_expr}, name -> int(array_position(names, name)) - 1)"


def filter_non_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(csv_text.has_content("line_text"))


def record_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Return the non-empty lines after each header, joined to their file's row in ``headers``."""
    return join_lookup(filter_non_empty_lines(lines), headers, ["file_name"]).filter(
        "line_no > header_line"
    )


def with_fields(records: DataFrame, wanted: str = "true") -> DataFrame:
    """Split each record into ``fields``, which is null if the record is unparseable or fails the ``wanted`` predicate."""
    trimmed_df = records.selectExpr(
        "*", f"if({wanted}, {csv_text.strip_line_ending('line_text')}, NULL) AS text"
    )
    return _with_columns_evaluated_once(
        trimmed_df, fields=csv_text.split_fields("text")
    )


def validate_records(
    lines: DataFrame, headers: Lookup, schema: StructType, dialect: Dialect = STANDARD
) -> DataFrame:
    """Return every record with validation columns added.

    ``garbled``: invalid quoting or more fields than the header. ``short``: fewer fields than the header.
    ``malformed_at``: the position of the leftmost value that does not match its column's type.
    ``bad``: ``garbled`` or has a malformed value. Only records that fail the fast-path regex are split.
    """
    matches_fast_path = "size(names) > 0 AND regexp_instr(line_text, plain_pattern) = 1"
    records = _with_columns_evaluated_once(
        record_lines(lines, headers), suspect=f"NOT ({matches_fast_path})"
    )
    malformed_positions = [
        f"if({csv_text.is_malformed(f'_cell{i}', field.dataType, dialect)}, get(positions, {i}), NULL)"
        for i, field in enumerate(schema)
        if field.dataType != TEXT
    ]
    validated_df = _with_columns_evaluated_once(
        _with_cells(with_fields(records, wanted="suspect"), schema),
        garbled="suspect AND (fields IS NULL OR size(fields) > size(names))",
        short="fields IS NOT NULL AND size(fields) < size(names)",
        malformed_at=f"if(suspect, least({', '.join([*malformed_positions, 'int(NULL)', 'int(NULL)'])}), NULL)",
    )
    validation_columns = [
        "garbled",
        "short",
        "malformed_at",
        "garbled OR malformed_at IS NOT NULL AS bad",
    ]
    return validated_df.selectExpr(*records.columns, *validation_columns)


def cast_records(
    records: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    dialect: Dialect = STANDARD,
) -> DataFrame:
    """Select the ``keep`` expressions and the typed ``schema`` columns, located by each file's ``positions``."""
    value_exprs = {
        f"_value{i}": csv_text.field_value(f"_cell{i}", field.dataType, dialect)
        for i, field in enumerate(schema)
    }
    columns = [
        f"{temp_name} AS {quote_identifier(name)}"
        for temp_name, name in zip(value_exprs, schema.names, strict=True)
    ]
    return _with_columns_evaluated_once(
        _with_cells(with_fields(records), schema), **value_exprs
    ).selectExpr(*keep, *columns)


def _with_cells(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the raw field for each ``schema`` column as ``_cell0``, ``_cell1``, etc. Missing fields are null."""
    cell_exprs = {
        f"_cell{i}": f"get(fields, get(positions, {i}))" for i in range(len(schema))
    }
    return _with_columns_evaluated_once(records, **cell_exprs)


def _with_columns_evaluated_once(frame: DataFrame, **columns: str) -> DataFrame:
    """Add columns through a single-row generator, which acts as an optimization barrier.

    With a plain projection, Catalyst would inline each expression into every filter and column that
    uses it, and codegen would fuse them into one method too large for the JVM to compile.
    """
    if not columns:
        return frame
    return frame.selectExpr(
        "*",
        f"inline(array(struct({', '.join(columns.values())}))) AS ({', '.join(columns)})",
    )

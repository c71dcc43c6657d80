"""CSV dialects and SQL expressions for parsing and validating raw lines.

Spark's CSV reader maps columns by position, repairs misplaced quotes and accepts ``1e3`` as a
number. Loads must map columns by each file's header and report why a record is invalid, so they
read raw lines and apply these rules instead.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType, StructType

from tripyard.datasets import BIGINT, DOUBLE, TEXT, WALL_CLOCK
from tripyard.functions.sql import literal

_DECIMAL = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][-+]?[0-9]{1,3}+)?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect's missing-value tokens and the regex for each data type."""

    missing_tokens: tuple[str, ...]
    forms: Mapping[DataType, str]
    # Whether string columns keep missing-value tokens as literal text instead of null.
    tokens_are_text: bool = False
    # Whether integers may use decimal notation and quoted fields may contain line breaks.
    lenient: bool = False


# The format of the city's source files.
STANDARD = Dialect(
    ("", "NA", "N/A", "NULL", "NaN"),
    {BIGINT: r"-?[0-9]{1,18}+", DOUBLE: _DECIMAL, WALL_CLOCK: f"{_DAY} {_TIME}"},
)

# Also accepts formats written by spreadsheets, DataFrame libraries and C runtimes.
LENIENT = Dialect(
    (
        *STANDARD.missing_tokens,
        *("null", "None", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A"),
        *("nan", "-nan", "-NaN", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
    ),
    {
        BIGINT: rf"-?[0-9]{{1,19}}+(?:\.[0-9]{{0,18}}+0*+)?{_EXPONENT}",
        DOUBLE: rf"{_DECIMAL}{_EXPONENT}|-?(?i:inf(?:inity)?)",
        WALL_CLOCK: rf"{_DAY}[ T]{_TIME}(?:\.[0-9]{{1,9}})?",
    },
    lenient=True,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_BARE_CONTENT = r'[^,"]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_BARE_CONTENT})'
_WELL_QUOTED_LINE = f"{_FIELD}(?:,{_FIELD})*+"
_CONTENT_BEFORE_COMMA = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_BARE_CONTENT})"?,'

# Quotes only enclose whole fields with no embedded comma or quote, so they are safe to strip.
_SIMPLY_QUOTED_LINE = f'[^"]*+(?:(?<![^,])"{_BARE_CONTENT}"(?![^,])[^"]*+)*+'

# Common formats, or an empty field: a subset of valid input that matches without backtracking.
_FAST_PATH_DAY = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    BIGINT: r"\d{0,18}+",
    DOUBLE: r"\d*+\.?+\d*+(?<!\.)",
    WALL_CLOCK: rf"[12]\d\d\d-{_FAST_PATH_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    TEXT: r"[\w ./-]*+",
}
_FAST_PATH_LENIENT_PATTERNS = {
    BIGINT: r"-?+\d{1,18}+(?:\.0)?+",
    DOUBLE: r"-?+\d++\.?+\d*+(?:[eE][-+]?+\d{1,3}+)?+",
    WALL_CLOCK: rf"[12]\d\d\d-{_FAST_PATH_DAY}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,9}}+)?+",
    # Invalid UTF-8 bytes are decoded as U+FFFD before matching.
    TEXT: r'"(?:[^"\uFFFD]++|"")*+"|[^,"\uFFFD]*+',
}


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def has_content(line: str) -> str:
    """Check that ``line`` is non-empty, ignoring its line ending."""
    return rf"({line} NOT IN ('', '\r'))"


def strip_line_ending(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), string(substr(binary({line}), 1, octet_length({line}) - 1)), {line})"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null for malformed quoting or invalid UTF-8.

    Embedded quotes stay escaped (doubled) until :func:`field_value` parses the field.
    """
    return f"""CASE
        WHEN NOT is_valid_utf8({line}) THEN NULL
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {_matches(line, _SIMPLY_QUOTED_LINE)} THEN split(replace({line}, '"', ''), ',')
        WHEN {_matches(line, _WELL_QUOTED_LINE)}
            THEN regexp_extract_all(concat({line}, ','), {literal(_CONTENT_BEFORE_COMMA)}, 1)
    END"""


def is_missing(field: str, dialect: Dialect = STANDARD) -> str:
    return f"({field} IN ({', '.join(map(literal, dialect.missing_tokens))}))"


def matches_type(field: str, data_type: DataType, dialect: Dialect = STANDARD) -> str:
    """Check that ``field`` matches the format for ``data_type``. Timestamps must also be valid and integers whole."""
    matches_format = _matches(field, dialect.forms[data_type])
    if _is_regex_sufficient(data_type, dialect):
        return matches_format
    return (
        f"({matches_format} AND {_parse_field(field, data_type, dialect)} IS NOT NULL)"
    )


def is_malformed(field: str, data_type: DataType, dialect: Dialect = STANDARD) -> str:
    """Check whether ``field`` is neither a valid ``data_type`` value nor a missing-value token. Propagates nulls."""
    if _is_regex_sufficient(data_type, dialect):
        return f"NOT {_matches(field, '|'.join([dialect.forms[data_type], *map(re.escape, dialect.missing_tokens)]))}"
    return f"NOT ({matches_type(field, data_type, dialect)} OR {is_missing(field, dialect)})"


def _is_regex_sufficient(data_type: DataType, dialect: Dialect) -> bool:
    return data_type == DOUBLE or (data_type == BIGINT and not dialect.lenient)


def _parse_field(field: str, data_type: DataType, dialect: Dialect) -> str:
    if data_type == BIGINT and dialect.lenient:
        decimal_expr = f"try_cast({field} AS DECIMAL(38, 18))"
        bigint_expr = f"if({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS BIGINT), NULL)"
        # Skip slow decimal arithmetic for the common ".0" suffix.
        return f"if(endswith({field}, '.0'), try_cast(substring_index({field}, '.', 1) AS BIGINT), {bigint_expr})"
    return f"try_cast({field} AS {data_type.simpleString()})"


def fast_path_record_pattern(
    header_names: str, schema: StructType, dialect: Dialect = STANDARD
) -> str:
    """Build a regex from ``header_names`` that matches nearly all valid records and no incomplete or invalid ones.

    Matching the whole line once is several times cheaper than splitting it and validating each field.
    """
    when_clauses = " ".join(
        f"WHEN {literal(c.name)} THEN {_fast_path_field_pattern(c.dataType, dialect)}"
        for c in schema
    )
    pattern_expr = (
        f"CASE name {when_clauses} ELSE {_fast_path_field_pattern(TEXT, dialect)} END"
        if when_clauses
        else _fast_path_field_pattern(TEXT, dialect)
    )
    return rf"concat('\\A', array_join(transform({header_names}, name -> {pattern_expr}), ','), '\\r?\\z')"


def _fast_path_field_pattern(data_type: DataType, dialect: Dialect) -> str:
    if not dialect.lenient:
        return literal(_FAST_PATH_PATTERNS[data_type])
    tokens = () if data_type == TEXT else dialect.missing_tokens
    alternatives = "|".join(
        [_FAST_PATH_LENIENT_PATTERNS[data_type], *map(re.escape, tokens)]
    )
    # Use an atomic group so that a later mismatch does not backtrack into fields already matched.
    return literal(rf"(?>(?:{alternatives})(?![^,\r]))")


def field_value(field: str, data_type: DataType, dialect: Dialect = STANDARD) -> str:
    """Parse ``field`` as ``data_type``, returning null for a missing-value token."""
    if data_type == TEXT and dialect.tokens_are_text:
        return unescape_field(field)
    if data_type == TEXT or dialect.lenient:
        value = (
            unescape_field(field)
            if data_type == TEXT
            else _parse_field(field, data_type, dialect)
        )
        return f"if({is_missing(field, dialect)}, NULL, {value})"
    # Failed casts are slow. Unlike missing-value tokens, values start with a sign, decimal point or digit.
    return f"if({field} >= '-' AND {field} < ':', {_parse_field(field, data_type, dialect)}, NULL)"


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in ``field``."""
    return f"""replace({field}, '""', '"')"""

"""Date and time expressions for taxi meter timestamps, which have no time zone (``TIMESTAMP_NTZ``).

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert these values to the session time
zone, which shifts timestamps near a DST transition. The expressions here avoid that conversion.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripyard.functions.sql import literal, quote_identifier


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end`` as a double."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def minutes_between(start: str, end: str) -> str:
    """Return the fractional minutes from ``start`` to ``end`` as a double."""
    return f"({seconds_between(start, end)} / 60)"


def hour_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"


def month_start(timestamp: str) -> str:
    """Return the first day of the month containing ``timestamp``."""
    return f"trunc(date({timestamp}), 'month')"


def month_label(timestamp: str) -> str:
    """Format a timestamp or date as ``yyyy-MM``, or return ``unknown`` for null."""
    return f"coalesce(left(string(date({timestamp})), 7), 'unknown')"


def iso_weekday(timestamp: str) -> str:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday(date({timestamp})) + 1)"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to ``TIMESTAMP_NTZ``."""
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_wall_clock(instant: str) -> str:
    """Convert a zoned timestamp to ``TIMESTAMP_NTZ`` in UTC. Writers without an NTZ type store such values as UTC."""
    return from_epoch_micros(f"unix_micros({instant})")


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string columns to ``TIMESTAMP_NTZ``. Invalid non-empty values fail the query regardless of ANSI mode."""

    def build_parse_expr(name: str) -> str:
        column = quote_identifier(name)
        error_expr = (
            f"raise_error(concat({literal(f'{name} is not a timestamp: ')}, {column}))"
        )
        return f"if({column} <> '', coalesce(try_cast({column} AS TIMESTAMP_NTZ), {error_expr}), NULL)"

    return df.withColumns({name: expr(build_parse_expr(name)) for name in columns})

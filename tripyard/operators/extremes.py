"""Operators for global and per-group maxima, and key lookups for use in filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tripyard.errors import AmbiguousNameError
from tripyard.functions.sql import literal, aliased_columns, quote_identifier
from tripyard.functions.values import null_if_nan
from tripyard.operators.joins import Lookup, join_lookup


def lookup_key_by_name(
    lookup_df: DataFrame, key_col: str, name_col: str, name: str
) -> Column:
    """Return the key of the row that exactly matches ``name``, as a literal that allows predicate pushdown.

    An unknown name returns null, which matches nothing. A duplicate name raises ``AmbiguousNameError``,
    whereas a join would silently match both rows.
    """
    matches = (
        lookup_df.filter(f"{quote_identifier(name_col)} = {literal(name)}")
        .select(key_col)
        .take(2)
    )
    if len(matches) > 1:
        raise AmbiguousNameError(f"{name_col} {name!r} is listed more than once")
    return lit(matches[0][0] if matches else None)


def global_max(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return a single row with the maximum of ``column``, which is null if all values are null or NaN."""
    return df.agg(
        *aliased_columns(
            **{output_col: f"max({null_if_nan(quote_identifier(column))})"}
        )
    )


def with_global_max(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the global maximum as a scalar subquery, since ``max(column) OVER ()`` shuffles all rows to one partition."""
    return df.withColumn(output_col, global_max(df, column, output_col).scalar())


def filter_by_max_of(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` where ``column`` equals its maximum in ``other_df``."""
    return df.filter(df[column] == global_max(other_df, column, "largest").scalar())


def filter_by_group_max(
    df: DataFrame, key_cols: Sequence[str], column: str
) -> DataFrame:
    """Return the rows where ``column`` equals the group maximum, including ties.

    The maxima are aggregated and joined back to avoid sorting a whole group in one task. Rows with a
    null key or value are dropped.
    """
    maxima = Lookup.computed(
        df.groupBy(*key_cols).agg(
            *aliased_columns(**{column: f"max({quote_identifier(column)})"})
        )
    )
    return join_lookup(df, maxima, [*key_cols, column], "semi").select(*df.columns)

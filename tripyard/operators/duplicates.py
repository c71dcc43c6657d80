"""Deduplication and comparison of rows without a unique ID: two rows match if all their key columns are equal.

Comparisons are null-safe. Each operator is a single hash aggregation over the rows, so any number of
duplicates is combined map-side before the shuffle, and no sort is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.numbering import with_exclusive_prefix_sum


def deduplicate_with_counts(
    df: DataFrame, key_cols: Sequence[str], origin_col: str
) -> DataFrame:
    """Return one row per key, with its minimum ``origin_col`` and its row count as ``copies``."""
    ranked_df, restore_origin = _rank_origins(df, [origin_col])
    return restore_origin(
        ranked_df.groupBy(*key_cols).agg(
            *aliased_columns(_rank="min(_rank)", copies="count(*)")
        )
    )


def find_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    origin_cols: Sequence[str],
) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``, each with its minimum ``origin_cols`` tuple."""
    ranked_df, restore_origin = _rank_origins(incoming_df, origin_cols)
    combined_df = ranked_df.select(*key_cols, "_rank").union(
        existing_df.selectExpr(*key_cols, "-1L")
    )
    return restore_origin(
        combined_df.groupBy(*key_cols)
        .agg(*aliased_columns(_rank="min(_rank)"))
        .filter("_rank >= 0")
    )


def _rank_origins(
    df: DataFrame, origin_cols: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``df`` with each row's origin ``_rank``, and a function that maps ranks back to the origin columns.

    Spark uses a hash aggregate for a numeric minimum, but falls back to a sort aggregate for strings.
    """
    keyed_df = df.selectExpr("*", f"struct({', '.join(origin_cols)}) AS _origin")
    origins = Lookup.computed(keyed_df.selectExpr("_origin", "1L AS _one").distinct())
    rank_lookup = replace(
        origins,
        frame=with_exclusive_prefix_sum(origins, "_origin", "_one", "_rank").drop(
            "_one"
        ),
    )

    def restore_origin(ranked_df: DataFrame) -> DataFrame:
        return join_lookup(ranked_df, rank_lookup, ["_rank"]).selectExpr(
            "_origin.*", "* EXCEPT (_origin, _rank)"
        )

    return join_lookup(keyed_df, rank_lookup, ["_origin"]), restore_origin


def diff_row_counts(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ, with ``copies_before`` and ``copies_after``."""
    combined_df = before_df.selectExpr(*key_cols, "false AS _after").union(
        after_df.selectExpr(*key_cols, "true AS _after")
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(
            *aliased_columns(
                copies_before="count_if(NOT _after)", copies_after="count_if(_after)"
            )
        )
        .filter("copies_before <> copies_after")
    )

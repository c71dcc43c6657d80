"""Exact per-group quantiles, computed without shuffling all of a group's values to a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import is_small, repartition_if_small

MEDIAN = Fraction(1, 2)

# Maximum number of values from one group that a single task may have to sort.
MAX_SORTED_VALUES = 1_000_000

_INITIAL_BUCKET_SQL = "signum(value) * floor(12 * log1p(abs(value)))"
_REFINED_BUCKET_SQL = "width_bucket(value, low, high, 1024)"


def exact_quantiles(
    frame: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles per group, where quantile q of n rows is the value at ascending rank ceil(q * n).

    Returns the keys, ``n_rows``, ``max_value`` and one column per entry of ``quantiles``. Keys must
    not be null and values must be finite.

    The first pass builds a histogram with buckets about 9% wide and finds the bucket containing each
    target rank. Later passes consider only those buckets, subdividing them until none is oversized and
    then counting individual values. Only counts are shuffled, so a skewed group costs no more than
    any other. Small inputs skip the bucketing.
    """
    values = frame.selectExpr(*keys, f"double({value}) AS value")
    needs_refinement = not is_small(values) or values.count() > MAX_SORTED_VALUES
    histogram = (
        _build_histogram(values, keys, _INITIAL_BUCKET_SQL)
        if needs_refinement
        else _build_histogram(repartition_if_small(values, *keys), keys, "value")
    )
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    target_ranks = ", ".join(
        f"(n_rows * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator}"
        for quantile in quantiles.values()
    )
    with_group_stats = histogram.selectExpr(
        "*",
        f"sum(band_rows) {group_window} AS n_rows",
        f"max(high) {group_window} AS max_value",
    )
    buckets = with_group_stats.selectExpr(
        "*", f"posexplode(array({target_ranks})) AS (quantile, position)"
    )
    refinement_keys = [*keys, "n_rows", "max_value", "quantile", "position"]
    while needs_refinement:
        target_buckets = Lookup.computed(
            _select_target_buckets(buckets, keys),
            most_rows="max(if(low < high, band_rows, 0))",
        )
        needs_refinement = (
            target_buckets.measures["most_rows"] or 0
        ) > MAX_SORTED_VALUES
        candidates = join_lookup(values, target_buckets, keys).filter(
            "value BETWEEN low AND high"
        )
        buckets = _build_histogram(
            candidates,
            refinement_keys,
            _REFINED_BUCKET_SQL if needs_refinement else "value",
        ).repartition(*keys)
    quantile_aggs = {
        name: f"max(if(quantile = {index}, low, NULL))"
        for index, name in enumerate(quantiles)
    }
    return (
        _select_target_buckets(buckets, keys)
        .groupBy(*keys, "n_rows", "max_value")
        .agg(*aliased_columns(**quantile_aggs))
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    grouped = values.groupBy(*keys, *aliased_columns(band=bucket_expr))
    return grouped.agg(
        *aliased_columns(band_rows="count(*)", low="min(value)", high="max(value)")
    )


def _select_target_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank, and make ``position`` relative to that bucket."""
    rows_before = f"sum(band_rows) OVER (PARTITION BY {', '.join(keys)}, quantile ORDER BY low) - band_rows"
    columns = [*keys, "n_rows", "max_value", "quantile", "band_rows", "low", "high"]
    return buckets.selectExpr(
        *columns, f"position - ({rows_before}) AS position"
    ).filter("position BETWEEN 1 AND band_rows")

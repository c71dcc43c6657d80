"""Skew-tolerant joins between a large fact table and a lookup table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tripyard.functions.sql import aliased_columns, quote_identifier
from tripyard.operators.partitioning import estimate_bytes
from tripyard.workspace import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 128 * 2**20
ROWS_PER_SALT = 2_000_000

# Used when a per-key row count cannot be looked up: for null keys and streaming inputs.
DEFAULT_SALT_COUNT = 32

# Assumed ratio of in-memory size to compressed file size.
_FILE_EXPANSION = 16


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with the size estimate used to choose the join strategy."""

    frame: DataFrame
    size_bytes: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def stored(cls, frame: DataFrame) -> Self:
        """Create a lookup from a stored table, measuring its rows unless the files are clearly broadcastable."""
        estimated = cls(frame, estimate_bytes(frame) * _FILE_EXPANSION)
        if estimated.fits_broadcast:
            return estimated
        return cls(
            frame, frame.selectExpr(f"sum({_row_bytes(frame.schema)})").first()[0] or 0
        )

    @classmethod
    def computed(cls, frame: DataFrame, **metric_exprs: str) -> Self:
        """Materialize a lookup derived from a large input, collecting its size and metrics during the write."""
        materialized, metrics = materialize_with_metrics(
            frame, size_bytes=f"sum({_row_bytes(frame.schema)})", **metric_exprs
        )
        return cls(materialized, metrics["size_bytes"] or 0, metrics)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits, or else a sort-merge hint. For non-skewed join keys."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that does not increase the lookup's size, such as a filter or a projection."""
        return replace(self, frame=transform(self.frame))


def _row_bytes(schema: StructType) -> str:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for column in schema:
        name = quote_identifier(column.name)
        if isinstance(column.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(column.dataType, ArrayType):
            size_exprs.append(
                f"coalesce(8 * size({name}) + octet_length(string({name})), 0)"
            )
        elif isinstance(column.dataType, StructType):
            size_exprs.append(
                f"coalesce({8 * len(column.dataType)} + octet_length(string({name})), 0)"
            )
    return " + ".join(size_exprs)


def join_lookup(
    facts: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
) -> DataFrame:
    """Equi-join on columns of the same name. Null keys never match; duplicate lookup keys fan out fact rows.

    A lookup within ``BROADCAST_LIMIT_BYTES`` is broadcast to avoid shuffling the facts. Otherwise both
    sides are shuffled and each key is salted, with one salt per ``ROWS_PER_SALT`` fact rows. The salt
    is a hash of the row and its partition ID, so it is deterministic across task retries and still
    spreads out identical rows.
    """
    join_keys = list(on)
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.frame), join_keys, how)
    with_salt_count = _make_salt_counter(facts, join_keys)
    salt_expr = "pmod(xxhash64(*, spark_partition_id()), _salts) AS _salt"
    salted_facts = with_salt_count(facts).selectExpr("* EXCEPT (_salts)", salt_expr)
    replicated = with_salt_count(lookup.frame).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted_facts.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _make_salt_counter(
    facts: DataFrame, join_keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that adds the per-key salt count, ``_salts``, to either side of the join."""
    if facts.isStreaming:
        return lambda frame: frame.selectExpr("*", f"{DEFAULT_SALT_COUNT}L AS _salts")
    salt_counts = facts.groupBy(*join_keys).agg(
        *aliased_columns(_needed=f"ceil(count(*) / {ROWS_PER_SALT})")
    )
    hot_keys = Lookup.computed(salt_counts.filter("_needed > 1")).hinted
    has_null_key = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in join_keys)
    salt_count_expr = (
        f"if({has_null_key}, {DEFAULT_SALT_COUNT}, coalesce(_needed, 1)) AS _salts"
    )
    return lambda frame: frame.join(hot_keys, join_keys, "left").selectExpr(
        "* EXCEPT (_needed)", salt_count_expr
    )


def join_roles(
    facts: DataFrame,
    lookup: Lookup,
    key: str,
    value: str,
    roles: Mapping[str, str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a role-playing dimension, adding the expression ``value`` once per role.

    ``roles`` maps each foreign key column that references ``key`` to its output column name. Every
    role uses the same projection, so Spark reuses a single broadcast.
    """
    for fact_key, output_column in roles.items():
        role_lookup = replace(
            lookup,
            frame=lookup.frame.select(
                *aliased_columns(**{fact_key: key, output_column: value})
            ),
        )
        facts = join_lookup(facts, role_lookup, [fact_key], how)
    return facts

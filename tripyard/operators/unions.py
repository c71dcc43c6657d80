"""DataFrame unions that either enforce matching schemas or allow schema drift."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    StructField,
    StructType,
    TimestampType,
)

from tripyard.datasets import BIGINT, DOUBLE, TEXT, WALL_CLOCK
from tripyard.errors import SchemaMismatchError
from tripyard.functions.sql import aliased_columns, quote_identifier
from tripyard.functions.wallclock import utc_wall_clock

MAX_COLUMNS = 10_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in the same order."""
    return reduce(DataFrame.union, frames)


def union_strict(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named inputs, or raise an error listing every input whose schema differs from the first."""
    first_name, first_frame = next(iter(frames.items()))
    differences = {
        name: _describe_schema_mismatch(first_frame.schema, frame.schema)
        for name, frame in frames.items()
    }
    mismatches = [
        f"{name} differs in {difference}"
        for name, difference in differences.items()
        if difference
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"schemas must match that of {first_name}: {'; '.join(mismatches)}"
        )
    return union_all(frames.values())


def _describe_schema_mismatch(binding: StructType, other: StructType) -> str | None:
    if name_mismatches := set(binding.names) ^ set(other.names):
        return f"column names ({', '.join(sorted(name_mismatches))})"
    if binding.names != other.names:
        return "column order"
    if type_mismatches := [
        column.name
        for column in other
        if column.dataType != binding[column.name].dataType
    ]:
        return f"column types ({', '.join(type_mismatches)})"
    return None


def union_by_name(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named inputs using the schema from :func:`merge_schema`, filling missing columns with null."""
    schema = merge_schema(
        column for frame in frames.values() for column in frame.schema
    )
    return union_all(conform_to_schema(frame, schema) for frame in frames.values())


def merge_schema(
    columns: Iterable[StructField], ignore_case: bool = True
) -> StructType:
    """Merge columns by name into one schema, keeping the casing and position of each first occurrence.

    Integer types widen to bigint, or to double when mixed with fractional types. Incompatible types
    fall back to string so that no values are lost.
    """
    canonical_names: dict[str, str] = {}
    types_by_name: dict[str, set[DataType]] = {}
    for column in columns:
        name = (
            canonical_names.setdefault(column.name.lower(), column.name)
            if ignore_case
            else column.name
        )
        types_by_name.setdefault(name, set()).add(_widen_type(column.dataType))
    return StructType(
        [
            StructField(name, _common_type(types))
            for name, types in types_by_name.items()
        ]
    )


def distinct_columns(file_columns: DataFrame) -> StructType:
    """Return the distinct ``(name, data_type)`` pairs across many files, ordered by their minimum ``seen`` value."""
    first_seen = file_columns.groupBy("name", "data_type").agg(
        *aliased_columns(seen="min(seen)")
    )
    rows = first_seen.orderBy("seen").take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise SchemaMismatchError(
            f"the files have over {MAX_COLUMNS} different columns, so they are not one dataset"
        )
    return StructType.fromDDL(
        f"struct<{', '.join(f'{quote_identifier(row.name)}: {row.data_type}' for row in rows)}>"
    )


def _widen_type(data_type: DataType) -> DataType:
    for base_type, widened_type in (
        (IntegralType, BIGINT),
        (FractionalType, DOUBLE),
        (TimestampType, WALL_CLOCK),
    ):
        if isinstance(data_type, base_type):
            return widened_type
    return data_type


def _common_type(types: set[DataType]) -> DataType:
    types = types - {NullType()}
    if len(types) == 1:
        return types.pop()
    return DOUBLE if types <= {BIGINT, DOUBLE} else TEXT


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast ``frame`` to exactly the columns of ``schema``, matching names case-insensitively."""
    source_columns = {column.name.lower(): column for column in frame.schema}

    def build_source_expr(target: StructField) -> str:
        column = source_columns.get(target.name.lower())
        if column is None:
            return "NULL"
        drops_timezone = (
            isinstance(column.dataType, TimestampType)
            and target.dataType != column.dataType
        )
        return (
            utc_wall_clock(quote_identifier(column.name))
            if drops_timezone
            else quote_identifier(column.name)
        )

    return frame.selectExpr(
        *(
            f"CAST({build_source_expr(c)} AS {c.dataType.simpleString()}) AS {quote_identifier(c.name)}"
            for c in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(1).drop("id").limit(0), schema)

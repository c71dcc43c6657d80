"""Numeric and label expressions. Taxi meters report missing values as NaN, which Spark sorts above every number."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from tripyard.functions.sql import quote_identifier


def null_if_nan(value: str) -> str:
    """Return ``value``, or null if it is NaN."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite. Propagates nulls and supports Parquet predicate pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"if({is_finite(value)}, {value}, NULL)"


def sum_money(value: str) -> str:
    """Sum a group's finite amounts and round to cents, or return null if there are none."""
    return f"round(sum({finite_or_null(value)}), 2)"


def zone_label(borough: str = "Borough", zone: str = "Zone") -> str:
    """Format a ``Borough/Zone`` label. Null parts are left empty, and the slash is always included."""
    return f"concat_ws('', {borough}, '/', {zone})"


def row_hash(columns: Sequence[str]) -> str:
    """Compute a 64-bit hash of ``columns``. Includes a null flag per column because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{quote_identifier(name)}, isnull({quote_identifier(name)})' for name in columns)})"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return map_floats(df, null_if_nan)


def normalize_floats(df: DataFrame) -> DataFrame:
    """Normalize NaN to null and -0.0 to 0.0, so equal values are byte-identical in hashes and state keys."""
    return map_floats(
        df, lambda value: null_if_nan(f"if({value} = 0, abs({value}), {value})")
    )


def map_floats(df: DataFrame, transform: Callable[[str], str]) -> DataFrame:
    """Replace every floating-point column with the SQL expression that ``transform`` returns for it."""
    columns = []
    for field in df.schema:
        name = quote_identifier(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        columns.append(f"{transform(name)} AS {name}" if is_float else name)
    return df.selectExpr(*columns)

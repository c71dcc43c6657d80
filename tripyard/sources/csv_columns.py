"""Mapping of CSV header columns to target column names and per-file positions."""

import hashlib
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tripyard.datasets import TEXT
from tripyard.errors import SchemaMismatchError
from tripyard.functions.csv_text import STANDARD, Dialect
from tripyard.functions.sql import literal
from tripyard.operators import unions
from tripyard.sources import csv_records

# Metadata columns that jobs add to the source columns.
RESERVED_NAMES = frozenset(
    ["file_name", "line_no", "index", "parquet_name", "output", "load_batch"]
)

# Leaves room for the hash suffix within PostgreSQL's 63-character identifier limit.
_MAX_STEM_LENGTH = 54


def unknown_columns_expr(schema: StructType) -> str:
    """Build a SQL expression for the header ``names`` that are not in ``schema``."""
    return f"array_except(names, array({', '.join(map(literal, schema.names))}))"


def normalize_column_name(
    name: str, reserved_names: Collection[str], any_case: bool = False
) -> str:
    """Map a header name to a column name, independently of other headers so that it is stable across loads.

    Catalogs are case-insensitive and restrict punctuation. A simple lowercase identifier (any case with
    ``any_case``) not in ``reserved_names`` is returned unchanged; other names are sanitized and get a hash suffix.
    """
    is_identifier = re.fullmatch(
        rf"[A-Za-z]\w{{0,{_MAX_STEM_LENGTH - 1}}}(?<!_[0-9a-f]{{8}})", name, re.ASCII
    )
    if (
        is_identifier
        and (any_case or name.islower())
        and name.lower() not in reserved_names
    ):
        return name
    stem = re.sub(r"\W", "_", name, flags=re.ASCII)[:_MAX_STEM_LENGTH] or "unnamed"
    return f"{stem}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping from typed source columns (``headers``) to their target column ``names``."""

    headers: StructType
    names: Sequence[str]

    @classmethod
    def find(cls, headers: DataFrame, schema: StructType) -> Self:
        """Build a mapping of the ``schema`` columns, followed by any other columns in ``headers`` as strings."""
        unknown_names_df = (
            headers.selectExpr(f"explode({unknown_columns_expr(schema)}) AS name")
            .distinct()
            .orderBy("name")
        )
        unknown_names = [
            row.name for row in unknown_names_df.take(unions.MAX_COLUMNS + 1)
        ]
        if len(unknown_names) > unions.MAX_COLUMNS:
            raise SchemaMismatchError(
                f"the files have over {unions.MAX_COLUMNS} unknown columns, too many for one table"
            )
        reserved_names = RESERVED_NAMES | {name.lower() for name in schema.names}
        return cls(
            StructType([*schema, *(StructField(name, TEXT) for name in unknown_names)]),
            [
                *schema.names,
                *(
                    normalize_column_name(name, reserved_names)
                    for name in unknown_names
                ),
            ],
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(self.names, self.headers, strict=True)
            ]
        )

    @property
    def positions(self) -> str:
        """SQL expression that derives the ``positions`` column required by :meth:`read` from the header ``names``."""
        return f"{csv_records.column_positions_expr(self.headers.names)} AS positions"

    def read(
        self, records: DataFrame, keep: Sequence[str], dialect: Dialect = STANDARD
    ) -> DataFrame:
        """Parse each record into the mapped columns, preceded by the expressions in ``keep``."""
        return csv_records.cast_records(records, self.schema, keep, dialect)

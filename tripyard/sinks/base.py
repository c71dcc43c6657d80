"""Sink interfaces used by the load jobs, common to the data lake and relational databases."""

import re
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tripyard.errors import SchemaMismatchError, SettingsError
from tripyard.functions.sql import quote_identifier


class Table(Protocol):
    """A named table. Writes resolve columns by name and return the number of rows written."""

    @property
    def name(self) -> str: ...

    def read(self) -> DataFrame: ...

    def open(self, schema: StructType) -> DataFrame:
        """Read the table, first creating an empty one if it does not exist."""

    def append(self, frame: DataFrame) -> int:
        """Append rows, adding any new columns to the schema. Creates the table if it does not exist."""

    def replace(self, frame: DataFrame) -> int:
        """Overwrite the data and schema. A failure leaves the table unchanged."""

    def definition(self, schema: StructType) -> str:
        """Return the DDL that would create the table with ``schema``, in the sink's SQL dialect."""


class Store(Protocol):
    """A storage backend for tables."""

    def table(self, name: str) -> Table: ...

    def read(self, name: str) -> DataFrame:
        """Read a table written by the current session or a previous one."""


def validate_name(name: str) -> str:
    """Return ``name`` if it is valid as an unquoted SQL identifier and a directory name, else raise ``SettingsError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise SettingsError(
            f"{name!r} is not a usable name: use letters, digits and underscores"
        )
    return name


def format_column_definitions(columns: StructType | list[StructField]) -> str:
    return ",\n".join(
        f"  {quote_identifier(column.name)} {column.dataType.simpleString().upper()}"
        for column in columns
    )


def create_table_statement(name: str, schema: StructType) -> str:
    return f"CREATE TABLE {name} (\n{format_column_definitions(schema)}\n)"


def find_new_columns(
    table_name: str, existing: StructType, incoming: StructType
) -> list[StructField]:
    """Return the incoming columns missing from the table. Raises ``SchemaMismatchError`` if an existing column changes type."""
    existing_types = {column.name.lower(): column.dataType for column in existing}
    if mismatched_columns := [
        c.name
        for c in incoming
        if existing_types.get(c.name.lower(), c.dataType) != c.dataType
    ]:
        raise SchemaMismatchError(
            f"{table_name} holds other types in {', '.join(mismatched_columns)}"
        )
    return [column for column in incoming if column.name.lower() not in existing_types]

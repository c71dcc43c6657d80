"""Register existing Parquet files as external tables in the Spark catalog.

The catalog cannot atomically change both a table's schema and its files, but it can atomically redefine a view.
Readers therefore query a view over an external backing table, and replacing the table repoints that view.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripyard.errors import SettingsError
from tripyard.functions.sql import literal, quote_identifier
from tripyard.sinks.base import (
    format_column_definitions,
    create_table_statement,
    find_new_columns,
)
from tripyard.storage import escape_glob

_PARTITIONS_PER_STATEMENT = 500


def create_database(spark: SparkSession, database: str, location: str) -> None:
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(location)}"
        )


def resolve_backing_table(spark: SparkSession, table: str) -> str | None:
    """Return the name of the external table backing ``table``, or None if ``table`` is not in the catalog."""
    if not spark.catalog.tableExists(table):
        return None
    metadata = _describe(spark, table)
    if metadata["type"] == "EXTERNAL":
        return table
    if view_match := re.fullmatch(
        rf"SELECT \* FROM ({table}_v[0-9a-f]{{8}})", metadata.get("view_text", ""), re.I
    ):
        return view_match[1]
    raise SettingsError(
        f"{table} is not an external table; replacing it would delete what it holds"
    )


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's storage location from the catalog, or None if the table does not exist."""
    backing_table = resolve_backing_table(spark, table)
    return backing_table and _describe(spark, backing_table)["location"]


def register_external(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    partitions: Mapping[str, str] | None = None,
) -> None:
    """Register the Parquet data at ``location`` as ``table``, replacing any previous registration.

    No data is copied or deleted. If ``schema`` is omitted, it is inferred from the files. Readers switch in one
    atomic catalog update, so an interruption after any statement leaves them with the old table or the new one.
    """
    schema = (
        schema or spark.read.parquet(escape_glob(location), mergeSchema=True).schema
    )
    old_table = resolve_backing_table(spark, table)
    if old_table and not partition_by and spark.table(table).dtypes == _dtypes(schema):
        set_table_location(spark, table, location)
        return
    new_table = f"{table}_v{uuid.uuid4().hex[:8]}"
    partitioned_by_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"{create_table_statement(new_table, schema)} USING parquet {partitioned_by_clause} LOCATION {literal(location)}"
    )
    _add_partitions(spark, new_table, partitions or {})
    if old_table == table:
        # One-time migration: drop an external table registered by other means so that the view can use its name.
        spark.sql(f"DROP TABLE {table}")
        old_table = None
    spark.sql(
        f"{'ALTER' if old_table else 'CREATE'} VIEW {table} AS SELECT * FROM {new_table}"
    )
    if old_table:
        spark.sql(f"DROP TABLE {old_table}")


def set_table_location(
    spark: SparkSession,
    table: str,
    location: str,
    new_partitions: Mapping[str, str] | None = None,
) -> None:
    """Register ``new_partitions``, keyed by ``column=value`` directory name, then update the table's location."""
    backing_table = resolve_backing_table(spark, table)
    _add_partitions(spark, backing_table, new_partitions or {})
    spark.sql(f"ALTER TABLE {backing_table} SET LOCATION {literal(location)}")
    spark.catalog.refreshTable(backing_table)


def add_missing_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that are missing from the table. They are null for existing rows."""
    if not find_new_columns(table, spark.table(table).schema, schema):
        return
    backing_table = resolve_backing_table(spark, table)
    if new_columns := find_new_columns(
        table, spark.table(backing_table).schema, schema
    ):
        spark.sql(
            f"ALTER TABLE {backing_table} ADD COLUMNS ({format_column_definitions(new_columns)})"
        )
    if backing_table != table:
        spark.sql(f"ALTER VIEW {table} AS SELECT * FROM {backing_table}")


def _describe(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def _dtypes(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]


def _add_partitions(
    spark: SparkSession, table: str, partitions: Mapping[str, str]
) -> None:
    for batch in batched(partitions.items(), _PARTITIONS_PER_STATEMENT):
        clauses = (
            f"{_partition_clause(partition)} LOCATION {literal(location)}"
            for partition, location in batch
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")


def _partition_clause(partition: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quote_identifier(column)} = {literal(unquote(value))}' for column, value in pairs)})"

"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

import gzip
import io
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.session import run_concurrently
from tripyard.sinks.lake import Lake
from tripyard.sources.tables import CSV_LINES_SCHEMA, SCHEMAS, table_path
from tripyard.sources.transfer import Response

TABLE_SETS = ["sf0.01", "awkward", "empty"]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (c.name, "ascending")
        for c in sorted(actual.schema, key=lambda c: pa.types.is_floating(c.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_plan_matches_sql(
    spark: SparkSession, data_dirs: Mapping[str, str], plan: Callable, sql: str
) -> None:
    """Assert that a plan matches its reference SQL on each of ``TABLE_SETS``.

    The comparisons run concurrently because small jobs spend most of their time waiting.
    """

    def compare(table_set: str) -> None:
        try:
            assert_same_rows(
                plan(spark, data_dirs[table_set]).toArrow(),
                run_sql(sql, data_dirs[table_set]),
            )
        except Exception as error:
            error.add_note(f"on the {table_set} tables")
            raise

    run_concurrently(spark, compare, TABLE_SETS)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns omitted from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_csv_lines_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    rows = [
        (name, i + 1, line)
        for name, text in files.items()
        for i, line in enumerate(text.split("\n"))
    ]
    return create_df(spark, CSV_LINES_SCHEMA, rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_fake_opener(files: Mapping[str, bytes]) -> Callable[[str], Response]:
    """Return a fake URL opener that serves responses from ``files`` and returns 404 for any other URL."""
    return lambda url: (
        Response(200, len(files[url]), io.BytesIO(files[url]))
        if url in files
        else Response(404)
    )


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``directory``, gzipping those whose names end in ``.gz``."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)


def reset_catalog(lake: Lake) -> None:
    """Drop the lake's database from the catalog to simulate a new session."""
    lake.spark.sql(f"DROP DATABASE IF EXISTS {lake.database} CASCADE")

"""Load CSV files with an inferred schema."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripyard.datasets import BIGINT, DOUBLE, WALL_CLOCK
from tripyard.errors import require_settings
from tripyard.functions.sql import literal, aliased_columns, quote_identifier
from tripyard.functions.values import normalize_floats
from tripyard.jobs.loading import LoadReport, LoadTimer
from tripyard.sinks.base import Store
from tripyard.sinks.database import POSTGRES_TYPES, postgres_definition
from tripyard.sources.csv_columns import (
    RESERVED_NAMES,
    ColumnMapping,
    normalize_column_name,
)
from tripyard.sources.csv_profile import merge_schemas, infer_columns
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import Source, read_delivery

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = """column_name string, data_type string, sql_type string,
    n_null long, n_values long, n_distinct long, value_sum double"""


@dataclass(frozen=True)
class InferredLoad:
    """The load report, inferred column mapping and PostgreSQL DDL for a table."""

    report: LoadReport
    columns: ColumnMapping
    definition: str


def load_inferred(
    spark: SparkSession,
    source: Source,
    store: Store,
    table: str,
    timestamp_columns: Sequence[str] = (),
) -> InferredLoad:
    """Overwrite ``table`` with all accepted files in ``source``, adding a per-file row ``index``.

    ``timestamp_columns`` are parsed as timestamps without a time zone. A file with a malformed timestamp
    or a corrupt record is rejected and excluded from schema inference. Other columns are inferred as
    bigint or double if all their values have that format, and as string otherwise. Empty columns are double.
    """
    require_settings(source=source, store=store, table=table)
    target, timer = store.table(table), LoadTimer()
    timestamp_schema = StructType(
        [StructField(name, WALL_CLOCK) for name in timestamp_columns]
    )
    scan = scan_csv(read_delivery(spark, source), timestamp_schema)
    column_types = infer_columns(scan.delivery, scan.accepted).replace(
        "timestamp_ntz", "string", ["data_type"]
    )
    inferred_schema = merge_schemas(column_types, ignore_case=False)
    headers = StructType(
        [
            timestamp_schema[field.name] if field.name in timestamp_columns else field
            for field in inferred_schema
        ]
    )
    name_counts = Counter(name.lower() for name in headers.names)
    reserved_names = RESERVED_NAMES | {
        name for name, count in name_counts.items() if count > 1
    }
    columns = ColumnMapping(
        headers,
        [
            normalize_column_name(name, reserved_names, any_case=True)
            for name in headers.names
        ],
    )
    df = scan.rows(index="file", columns=columns).drop("file_name")
    ddl = postgres_definition(table, df.schema)
    log.info("table definition:\n%s", ddl)
    return InferredLoad(
        timer.finish(target, target.replace(df), scan.files), columns, ddl
    )


def profile_columns(load: InferredLoad) -> DataFrame:
    """Profile the loaded table by header name: data types, null, non-null and distinct counts, and sum."""
    df = normalize_floats(load.report.table.read())
    if not load.columns.names:
        return df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    cell_structs = ", ".join(
        f"struct(string({quote_identifier(c.name)}) AS value,"
        f" double({quote_identifier(c.name) if c.dataType in (BIGINT, DOUBLE) else 'NULL'}) AS number)"
        for c in load.columns.schema
    )
    stats_df = (
        df.selectExpr(f"posexplode(array({cell_structs})) AS (column_no, cell)")
        .groupBy("column_no", "cell.value")
        .agg(*aliased_columns(rows="count(*)", total="sum(cell.number)"))
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                n_null="sum(if(value IS NULL, rows, 0))",
                n_values="sum(if(value IS NULL, 0, rows))",
                n_distinct="count(value)",
                value_sum="round(sum(total), 2)",
            )
        )
    )
    type_structs = ", ".join(
        f"struct({position}, {literal(c.name)}, '{c.dataType.simpleString()}', '{POSTGRES_TYPES[c.dataType]}')"
        for position, c in enumerate(load.columns.headers)
    )
    types_expr = f"inline(array({type_structs})) AS (column_no, column_name, data_type, sql_type)"
    profile_df = (
        df.sparkSession.range(1)
        .selectExpr(types_expr)
        .join(stats_df, "column_no", "left")
    )
    return profile_df.drop("column_no").fillna(0, ["n_null", "n_values", "n_distinct"])

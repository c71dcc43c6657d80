"""Profiling of CSV files before a load: column type inference and per-chunk statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripyard.datasets import BIGINT, DOUBLE, WALL_CLOCK, Dataset
from tripyard.functions import csv_text
from tripyard.functions.sql import aliased_columns
from tripyard.operators.joins import Lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.operators.unions import distinct_columns, merge_schema
from tripyard.sources import csv_records
from tripyard.sources.delivery import Delivery

CHUNK_RECORDS = 100_000

_WHOLE, _FRACTION, _TIME, _OTHER = 1, 2, 4, 8


def infer_columns(
    lines: DataFrame | Delivery, headers: Lookup | None = None
) -> DataFrame:
    """Return one row per file and header column, with its non-null count and the narrowest type that fits all values.

    Scans every value without sampling, skipping unparseable records. All-null columns default to double.
    If ``headers`` is given, only those files are profiled.
    """
    delivery = Delivery.of(lines)
    lines = delivery.lines
    headers = headers or csv_records.read_headers(delivery)
    type_flag_expr = f"""CASE
        WHEN {csv_text.matches_type("field", BIGINT)} THEN {_WHOLE}
        WHEN {csv_text.matches_type("field", DOUBLE)} THEN {_FRACTION}
        WHEN {csv_text.matches_type("field", WALL_CLOCK)} THEN {_TIME}
        ELSE {_OTHER}
    END"""
    data_type_expr = f"""CASE
        WHEN forms = {_WHOLE} THEN 'bigint'
        WHEN forms IS NULL OR forms IN ({_FRACTION}, {_WHOLE | _FRACTION}) THEN 'double'
        WHEN forms = {_TIME} THEN 'timestamp_ntz'
        ELSE 'string'
    END"""
    column_stats_df = (
        csv_records.with_fields(
            csv_records.record_lines(
                repartition_if_small(lines, "file_name", "line_no"), headers
            )
        )
        .filter("size(fields) <= size(names)")
        .selectExpr("file_name", "posexplode(fields) AS (column_no, field)")
        .filter(f"NOT {csv_text.is_missing('field')}")
        .groupBy("file_name", "column_no")
        .agg(*aliased_columns(n_values="count(*)", forms=f"bit_or({type_flag_expr})"))
    )
    return (
        headers.frame.selectExpr(
            "file_name", "posexplode(names) AS (column_no, column_name)"
        )
        .join(column_stats_df, ["file_name", "column_no"], "left")
        .select(
            "file_name",
            "column_no",
            "column_name",
            *aliased_columns(
                n_values="coalesce(n_values, 0)", data_type=data_type_expr
            ),
        )
    )


def merge_schemas(inferred_columns: DataFrame, ignore_case: bool = True) -> StructType:
    """Merge the per-file output of :func:`infer_columns` into a single schema."""
    occurrences_df = inferred_columns.select(
        *aliased_columns(
            name="column_name",
            data_type="if(n_values = 0, 'void', data_type)",
            seen="struct(file_name, column_no)",
        )
    )
    return merge_schema(distinct_columns(occurrences_df), ignore_case)


def table_definitions(inferred_columns: DataFrame) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement, in column ``ddl``, for each file in the output of :func:`infer_columns`."""
    column_ddl_expr = (
        "concat('  `', replace(column_name, '`', '``'), '` ', upper(data_type))"
    )
    table_name_expr = r"regexp_replace(substring_index(substring_index(file_name, '/', -1), '.', 1), '\\W', '_')"
    return (
        inferred_columns.groupBy("file_name")
        .agg(
            *aliased_columns(
                body=rf"array_join(sort_array(collect_list(struct(column_no, {column_ddl_expr} AS line))).line, ',\n')"
            )
        )
        .selectExpr(
            "file_name",
            rf"concat('CREATE TABLE `', {table_name_expr}, '` (\n', body, '\n)') AS ddl",
        )
    )


def summarize_chunks(
    lines: DataFrame, dataset: Dataset, chunk_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Summarize each chunk of ``chunk_records`` consecutive records in every trip file.

    A chunk is ``loadable`` if it would be committed by a load that processes chunks in order and
    stops at the first bad record.
    """
    delivery = Delivery.of(lines)
    # Put the pickup time first so the same positions work for validating all columns and for parsing only that one.
    schema = StructType(
        sorted(dataset.schema, key=lambda field: field.name != dataset.pickup)
    )
    headers = csv_records.read_headers(delivery, schema)
    records = csv_records.validate_records(
        delivery.numbered_content_lines(), headers, schema
    )
    valid_pickup_expr = f"if(bad, NULL, {dataset.pickup})"
    return (
        csv_records.cast_records(
            records, schema[:1], keep=["file_name", "line_no", "content_no", "bad"]
        )
        .groupBy(
            "file_name",
            *aliased_columns(chunk_no=f"(content_no - 1) DIV {chunk_records}"),
        )
        .agg(
            *aliased_columns(
                first_line_no="min(line_no)",
                last_line_no="max(line_no)",
                records="count(*)",
                bad_records="count_if(bad)",
                first_pickup=f"min({valid_pickup_expr})",
                last_pickup=f"max({valid_pickup_expr})",
            )
        )
        .selectExpr(
            "*",
            "sum(bad_records) OVER (PARTITION BY file_name ORDER BY chunk_no) = 0 AS loadable",
        )
    )

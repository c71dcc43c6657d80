"""Validate and merge the many small files that fleets publish, one folder per fleet.

The input is a log of download responses. Each URL's file is the body of its earliest complete response.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tripyard.datasets import BIGINT, DOUBLE, Dataset
from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.values import nan_to_null
from tripyard.jobs.loading import LoadReport, LoadTimer
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.sinks.base import Table
from tripyard.sources import responses as logged
from tripyard.sources.csv_scan import CsvScan, scan_csv
from tripyard.sources.lines import CSV_SUFFIXES
from tripyard.sources.monthly import expand_months
from tripyard.sources.problems import log_problems

_SKIPPED_LOG_FORMAT = "skipped %s: %s"


def scan_csv_downloads(responses_df: DataFrame, dataset: Dataset) -> CsvScan:
    """Scan downloaded CSV files, plain or gzipped, and log any that are missing, corrupt or rejected."""
    lines, problems_df = logged.unpack_lines(
        logged.downloaded_files(responses_df, CSV_SUFFIXES)
    )
    log_problems(_SKIPPED_LOG_FORMAT, problems_df)
    return scan_csv(lines, dataset.schema)


def check_months(responses_df: DataFrame, template: str, year: int) -> DataFrame:
    """Check that each folder has a readable Parquet file matching ``template`` for every month of ``year``.

    ``status`` is ``ok``, ``missing`` or ``unreadable``; ``year_ok`` is true if all of a folder's months are ``ok``.
    """
    file_names = expand_months(template, year)
    month_structs = ", ".join(
        f"struct('{month}', concat(folder, {literal(name)}))"
        for month, name in file_names.items()
    )
    expected_df = (
        responses_df.select(*aliased_columns(folder=logged.URL_FOLDER_EXPR))
        .distinct()
        .selectExpr("folder", f"inline(array({month_structs})) AS (source_month, url)")
    )
    metadata_df = logged.describe_parquet(responses_df, list(file_names.values()))
    return (
        expected_df.join(metadata_df, "url", "left")
        .selectExpr(
            "folder", "source_month", "coalesce(status, 'missing') AS status", "n_rows"
        )
        .selectExpr(
            "*", "bool_and(status = 'ok') OVER (PARTITION BY folder) AS year_ok"
        )
    )


def schema_drift(responses_df: DataFrame) -> DataFrame:
    """Count readable files and folders for each distinct column name and stored type, with an example URL.

    Helps identify which fleets need to fix their schemas before a strict merge can succeed.
    """
    metadata_df = logged.describe_parquet(responses_df)
    return (
        metadata_df.selectExpr(
            "url", f"{logged.URL_FOLDER_EXPR} AS folder", "inline(columns)"
        )
        .groupBy(*aliased_columns(column_name="name"), "stored_type")
        .agg(
            *aliased_columns(
                files="count(*)", folders="count(DISTINCT folder)", first_url="min(url)"
            )
        )
    )


def merge_by_name(
    responses_df: DataFrame, expected_schema: StructType, table: Table
) -> LoadReport:
    """Overwrite ``table`` with the union of all readable Parquet files, merging their schemas by column name.

    Columns in ``expected_schema`` are always included, with that casing. A file that stores one of them
    as an incompatible type, such as a string for a number, is skipped to avoid widening the whole column
    to string. The report's ``files`` lists skipped files with their ``problem``. A file's own ``url``
    column, and the second of two names that differ only in case, are kept under a numbered name.
    """
    timer = LoadTimer()
    allowed_types = ", ".join(
        f"{literal(field.name.lower())}, {_compatible_types(field.dataType)}"
        for field in expected_schema
    )
    mismatches_expr = f"filter(columns, c -> NOT array_contains(try_element_at(map({allowed_types}), lower(c.name)), c.data_type))"
    problem_expr = """CASE
        WHEN status <> 'ok' THEN concat('it is ', status)
        WHEN size(misfits) > 0 THEN concat('it stores ', misfits[0].name, ' as ', misfits[0].stored_type)
    END"""
    metadata_df = logged.describe_parquet(responses_df).select(
        "*", *aliased_columns(misfits=mismatches_expr)
    )
    validation_df = metadata_df.select(
        "url", "attempt", "columns", *aliased_columns(problem=problem_expr)
    )
    valid_df = validation_df.filter("problem IS NULL")
    skipped_df = validation_df.filter("problem IS NOT NULL").select("url", "problem")
    log_problems(_SKIPPED_LOG_FORMAT, skipped_df)
    merged_df = logged.read_parquet_rows(
        logged.select_response_bodies(responses_df, valid_df),
        logged.merge_schemas(valid_df, expected_schema),
    )
    with logged.limit_arrow_batch_size(responses_df.sparkSession):
        return timer.finish(table, table.replace(nan_to_null(merged_df)), skipped_df)


def _compatible_types(expected_type: DataType) -> str:
    types = (BIGINT, DOUBLE) if expected_type in (BIGINT, DOUBLE) else (expected_type,)
    return f"array('void', {', '.join(literal(data_type.simpleString()) for data_type in types)})"


def merge_matching_folders(responses_df: DataFrame, table: Table) -> LoadReport:
    """Overwrite ``table`` with rows from folders whose readable Parquet files all match their first file's schema.

    The report's ``files`` gives each readable file a ``verdict``: ``same``, or the first mismatch among
    ``names``, ``order`` and ``types``. ``merged`` indicates whether its folder was written.
    """
    timer = LoadTimer()
    metadata_df = logged.describe_parquet(responses_df).select(
        "*", *aliased_columns(folder=logged.URL_FOLDER_EXPR)
    )
    log_problems(
        "skipped %s: it is %s",
        metadata_df.filter("status <> 'ok'").select("url", "status"),
    )
    readable_df = metadata_df.filter("status = 'ok'")
    schema_expr = "struct(columns.name, columns.stored_type)"
    folder_schemas = Lookup.computed(
        readable_df.groupBy("folder").agg(
            *aliased_columns(
                binding="min_by(columns, url)",
                merged=f"min({schema_expr}) = max({schema_expr})",
            )
        )
    )
    comparison_expr = """CASE
        WHEN sort_array(array_distinct(columns.name)) <> sort_array(array_distinct(binding.name)) THEN 'names'
        WHEN columns.name <> binding.name THEN 'order'
        WHEN columns.stored_type <> binding.stored_type THEN 'types'
        ELSE 'same'
    END"""
    validation_df = join_lookup(readable_df, folder_schemas, ["folder"]).select(
        "*", *aliased_columns(verdict=comparison_expr)
    )
    valid_df = validation_df.filter("merged")
    merged_df = logged.read_parquet_rows(
        logged.select_response_bodies(responses_df, valid_df),
        logged.merge_schemas(valid_df, StructType()),
    )
    with logged.limit_arrow_batch_size(responses_df.sparkSession):
        return timer.finish(
            table,
            table.replace(merged_df),
            validation_df.select("url", "n_rows", "verdict", "merged"),
        )

"""Read files from a log of download responses that stores each body in a binary column.

Bodies are decoded where they are stored, and each URL's response is selected using only metadata columns.
Python only decodes the bodies; validating, merging and writing the rows uses the DataFrame API.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tripyard.datasets import TEXT
from tripyard.functions.sql import literal, aliased_columns
from tripyard.operators.joins import Lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.operators.unions import distinct_columns, merge_schema
from tripyard.session import scoped_settings
from tripyard.sources import decoding
from tripyard.workspace import materialize

URL_FOLDER_EXPR = "regexp_extract(url, '(?s)^.*/', 0)"

_IS_COMPLETE = "http_status = 200 AND coalesce(content_length, octet_length(body)) = octet_length(body)"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches, so bodies reach Python a few megabytes at a time."""
    return scoped_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def downloaded_files(responses: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Return each ``url`` ending in one of ``suffixes`` with the ``body`` of its earliest complete response, or null."""
    matching_responses = _filter_by_suffix(responses, suffixes)
    earliest_attempt = f"coalesce(min(if({_IS_COMPLETE}, attempt, NULL)), min(attempt))"
    return select_response_bodies(
        matching_responses,
        matching_responses.groupBy("url").agg(
            *aliased_columns(attempt=earliest_attempt)
        ),
    )


def select_response_bodies(
    responses: DataFrame, selected_attempts: DataFrame
) -> DataFrame:
    """Return the ``url`` and ``body`` of the responses that match ``selected_attempts`` on ``url`` and ``attempt``.

    Incomplete bodies are null. The join shuffles bodies, once, only if the keys are too large to broadcast.
    """
    join_keys = Lookup.computed(selected_attempts.select("url", "attempt")).hinted
    return (
        _complete_bodies(responses)
        .join(join_keys, ["url", "attempt"], "semi")
        .drop("attempt")
    )


def unpack_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode text files, decompressing those whose URL ends in ``.gz``.

    Return two DataFrames: the lines, and the ``url`` and ``problem`` of each unreadable file.
    """
    with limit_arrow_batch_size(files.sparkSession):
        decoded = materialize(
            files.mapInArrow(
                decoding.decode_text_lines, from_arrow_schema(decoding.LINES_SCHEMA)
            )
        )
    problems = decoded.where("problem IS NOT NULL").selectExpr(
        "file_name AS url", "problem"
    )
    return decoded.where("problem IS NULL").drop("problem"), problems


def describe_parquet(
    responses: DataFrame, suffixes: Sequence[str] = (".parquet",)
) -> DataFrame:
    """Return the ``attempt``, ``status``, ``n_rows`` and ``columns`` of the earliest complete response per ``url``.

    The status is ``ok``, ``missing`` or ``unreadable``. Each column is a struct of its ``name``, its exact
    ``stored_type``, and the ``merged_name`` and Spark ``data_type`` to use when merging schemas.
    """
    bodies = _complete_bodies(_filter_by_suffix(responses, suffixes))
    file_metadata = bodies.mapInArrow(
        decoding.describe_parquet, from_arrow_schema(decoding.PARQUET_METADATA_SCHEMA)
    )
    rank_expr = "row_number() OVER (PARTITION BY url ORDER BY status = 'missing', attempt) AS choice"
    with limit_arrow_batch_size(responses.sparkSession):
        return materialize(
            file_metadata.selectExpr("*", rank_expr).where("choice = 1").drop("choice")
        )


def judge_fit(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate each Parquet file. ``problem`` is null if it is fully readable and its values conform to ``schema``."""
    validate = partial(decoding.validate_parquet, schema=to_arrow_schema(schema))
    return files.mapInArrow(
        validate, from_arrow_schema(decoding.VALIDATION_RESULT_SCHEMA)
    )


def _filter_by_suffix(responses: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    return responses.where(
        " OR ".join(f"endswith(url, {literal(suffix)})" for suffix in suffixes)
    )


def _complete_bodies(responses: DataFrame) -> DataFrame:
    return repartition_if_small(
        responses.selectExpr(
            "url", "attempt", f"if({_IS_COMPLETE}, body, NULL) AS body"
        ),
        "url",
        "attempt",
    )


def merge_schemas(file_metadata: DataFrame, leading_fields: StructType) -> StructType:
    """Return a schema of ``url``, ``leading_fields`` and all other file columns, with types widened to fit every file."""
    column_occurrences = file_metadata.selectExpr(
        "url", "posexplode(columns) AS (position, stored)"
    ).selectExpr(
        "stored.merged_name AS name",
        "stored.data_type",
        "struct(url, position) AS seen",
    )
    return merge_schema(
        [
            StructField("url", TEXT),
            *leading_fields,
            *distinct_columns(column_occurrences),
        ]
    )


def read_parquet_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Read valid Parquet files using the schema from :func:`merge_schemas`, matching column names case-insensitively."""
    return files.mapInArrow(
        partial(decoding.decode_parquet_rows, schema=to_arrow_schema(schema)), schema
    )

"""Decode files stored as bytes in a binary column. Runs on executors via ``mapInArrow``.

This module is pickled by value, so the library does not need to be installed on executors.
Any library module it imports must therefore be pickled by value too.
"""

import codecs
import gzip
import io
import sys
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from tripyard.sources.transfer import open_storage

Batches = Iterator[pa.RecordBatch]

LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "problem": pa.string(),
    }
)
_STORED_COLUMN_TYPE = pa.struct(
    dict.fromkeys(["name", "stored_type", "merged_name", "data_type"], pa.string())
)
PARQUET_METADATA_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int64(),
        "status": pa.string(),
        "n_rows": pa.int64(),
        "columns": pa.list_(_STORED_COLUMN_TYPE),
    }
)
VALIDATION_RESULT_SCHEMA = pa.schema({"url": pa.string(), "problem": pa.string()})

_BATCH_ROWS = 50_000
_BATCH_BYTES = 4 * 2**20

# Cap files per batch: each file has per-column memory overhead regardless of its row count.
_BATCH_FILES = 256

_INCOMPLETE_DOWNLOAD_MESSAGE = "it was never downloaded completely"

_ARCHIVE_ERRORS = (OSError, EOFError, zlib.error)
_PARQUET_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)

_SPARK_TYPES = (
    (pa.types.is_integer, "bigint"),
    (pa.types.is_floating, "double"),
    (pa.types.is_decimal, "double"),
    (pa.types.is_timestamp, "timestamp_ntz"),
    (pa.types.is_date, "date"),
    (pa.types.is_boolean, "boolean"),
    (pa.types.is_binary, "binary"),
    (pa.types.is_null, "void"),
)


def _iter_files(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
    for url, body in zip(batch["url"], batch["body"], strict=True):
        yield url.as_py(), body.as_py()


def decode_text_lines(batches: Batches) -> Batches:
    """Yield each file's numbered lines, or a single row with ``problem`` set if any part of it is unreadable."""
    for batch in batches:
        for url, body in _iter_files(batch):
            yield from (
                [_error_batch(url, _INCOMPLETE_DOWNLOAD_MESSAGE)]
                if body is None
                else _read_validated_lines(url, partial(io.BytesIO, body))
            )


def read_archive_lines(batches: Batches) -> Batches:
    """Like :func:`decode_text_lines`, but read each ``url`` from storage. Empty files are skipped, as in Spark."""
    for uri in (uri for batch in batches for uri in batch["url"].to_pylist()):
        filesystem, path = open_storage(
            unquote(uri) if uri.startswith("file:") else uri
        )
        if filesystem.get_file_info(path).size:
            yield from _read_validated_lines(
                uri,
                partial(filesystem.open_input_stream, path, compression=None),
                codecs.BOM_UTF8,
            )


def _read_validated_lines(
    file_name: str, open_file: Callable[[], BinaryIO], prefix_to_strip: bytes = b""
) -> Batches:
    """Stream a file twice, to validate it and then yield its lines, so it is never fully decompressed in memory."""

    def iter_chunks() -> Iterator[str]:
        with open_file() as raw_file:
            stream, prefix = (
                gzip.GzipFile(fileobj=raw_file)
                if file_name.endswith(".gz")
                else raw_file
            ), prefix_to_strip
            while chunk_bytes := stream.read(_BATCH_BYTES) + stream.readline():
                yield chunk_bytes.removeprefix(prefix).removesuffix(b"\n").decode()
                prefix = b""

    try:
        is_empty = not sum(1 for _ in iter_chunks())
    except (*_ARCHIVE_ERRORS, UnicodeDecodeError) as error:
        yield _error_batch(
            file_name,
            (
                "it is not UTF-8"
                if isinstance(error, UnicodeDecodeError)
                else "the archive is damaged"
            ),
        )
        return
    next_line_no = 1
    for chunk in [""] if is_empty else iter_chunks():
        lines = chunk.split("\n")
        line_numbers = next_line_no + np.arange(len(lines))
        next_line_no = next_line_no + len(lines)
        yield pa.record_batch(
            [
                pa.repeat(file_name, len(lines)),
                line_numbers,
                lines,
                [None] * len(lines),
            ],
            schema=LINES_SCHEMA,
        )


def _error_batch(file_name: str, problem: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"file_name": file_name, "problem": problem}], LINES_SCHEMA
    )


def describe_parquet(batches: Batches) -> Batches:
    """Yield each response's status, row count and columns. ``ok`` means both the footer and all data are readable."""
    for batch in batches:
        for responses in batched(
            zip(batch["attempt"].to_pylist(), _iter_files(batch), strict=True),
            _BATCH_FILES,
        ):
            metadata_rows = [
                {"url": url, "attempt": attempt, **_describe(body)}
                for attempt, (url, body) in responses
            ]
            yield pa.RecordBatch.from_pylist(metadata_rows, PARQUET_METADATA_SCHEMA)


def _describe(body: bytes | None) -> dict:
    if body is None:
        return {"status": "missing"}
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(body))
        schema, n_rows, overflow_indices = parquet_file.schema_arrow, 0, set()
        uint64_indices = [
            i for i, arrow_type in enumerate(schema.types) if arrow_type == pa.uint64()
        ]
        for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
            n_rows += batch.num_rows
            overflow_indices |= {
                i for i in uint64_indices if (pc.max(batch[i]).as_py() or 0) >= 2**63
            }
        merged_names = _disambiguate_column_names(schema.names)
    except MemoryError:
        raise
    except _PARQUET_ERRORS:
        return {"status": "unreadable"}
    columns = [
        _describe_column(field, merged_names[i], i in overflow_indices)
        for i, field in enumerate(schema)
    ]
    return {"status": "ok", "n_rows": n_rows, "columns": columns}


def _describe_column(
    field: pa.Field, merged_name: str, exceeds_bigint: bool
) -> tuple[str, str, str, str]:
    """Return a column's name, stored type, merged name and Spark type.

    Dictionary types and 64-bit offsets are ignored: they are Arrow reader hints and do not affect the stored data.
    """
    stored_type = (
        field.type.value_type if pa.types.is_dictionary(field.type) else field.type
    )
    data_type = "string" if exceeds_bigint else _to_spark_type(stored_type)
    return field.name, str(stored_type).removeprefix("large_"), merged_name, data_type


def _to_spark_type(arrow_type: pa.DataType) -> str:
    return next(
        (spark_type for matches, spark_type in _SPARK_TYPES if matches(arrow_type)),
        "string",
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to column names that collide, case-insensitively, with ``url`` or with each other."""
    original_names = {name.lower() for name in names}
    used_names = {"url"}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def validate_parquet(batches: Batches, schema: pa.Schema) -> Batches:
    """Validate each Parquet file. ``problem`` is null if it is fully readable and its values conform to ``schema``."""
    for batch in batches:
        results = [
            {"url": url, "problem": _find_validation_error(body, schema)}
            for url, body in _iter_files(batch)
        ]
        yield pa.RecordBatch.from_pylist(results, VALIDATION_RESULT_SCHEMA)


def _find_validation_error(body: bytes | None, schema: pa.Schema) -> str | None:
    if body is None:
        return _INCOMPLETE_DOWNLOAD_MESSAGE
    expected_types = {field.name.lower(): field.type for field in schema}
    try:
        for batch in pq.ParquetFile(pa.BufferReader(body)).iter_batches(
            _BATCH_ROWS, use_threads=False
        ):
            for name, values in zip(
                _disambiguate_column_names(batch.schema.names),
                batch.columns,
                strict=True,
            ):
                if not _can_cast(
                    values, target_type := expected_types.get(name.lower(), values.type)
                ):
                    return (
                        f"{name} has values that are no {_to_spark_type(target_type)}"
                    )
    except MemoryError:
        raise
    except _PARQUET_ERRORS:
        return "it is unreadable"
    return None


def _can_cast(values: pa.Array, target_type: pa.DataType) -> bool:
    if values.type == target_type or values.null_count == len(values):
        return True
    values = _nan_to_null(
        values.dictionary_decode() if pa.types.is_dictionary(values.type) else values
    )
    spark_types = {_to_spark_type(values.type), _to_spark_type(target_type)}
    if (
        values.null_count < len(values)
        and len(spark_types) > 1
        and spark_types != {"bigint", "double"}
    ):
        return False
    try:
        _cast(values, target_type)
    except pa.ArrowInvalid:
        return False
    return True


def decode_parquet_rows(batches: Batches, schema: pa.Schema) -> Batches:
    """Yield the rows of valid Parquet files cast to ``schema``, whose first column is ``url``.

    Files with the same stored schema are buffered and converted together, since most contain only a few rows.
    """
    batches_by_schema, buffered_rows = defaultdict(list), 0
    for batch in batches:
        for url, body in _iter_files(batch):
            for file_batch in pq.ParquetFile(pa.BufferReader(body)).iter_batches(
                _BATCH_ROWS, use_threads=False
            ):
                batch_with_url = file_batch.add_column(
                    0, "url", pa.repeat(url, file_batch.num_rows)
                ).replace_schema_metadata()
                batches_by_schema[batch_with_url.schema].append(batch_with_url)
                buffered_rows += file_batch.num_rows
                if (
                    buffered_rows >= _BATCH_ROWS
                    or sum(map(len, batches_by_schema.values())) >= _BATCH_FILES
                ):
                    yield from (
                        _conform_to_schema(group, schema)
                        for group in batches_by_schema.values()
                    )
                    batches_by_schema, buffered_rows = defaultdict(list), 0
    yield from (
        _conform_to_schema(group, schema) for group in batches_by_schema.values()
    )


def _conform_to_schema(
    batches: list[pa.RecordBatch], schema: pa.Schema
) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    names = ["url", *_disambiguate_column_names(combined.schema.names[1:])]
    columns_by_name = {
        name.lower(): values
        for name, values in zip(names, combined.columns, strict=True)
    }
    null_column = pa.nulls(combined.num_rows)
    return pa.record_batch(
        [
            _cast(columns_by_name.get(field.name.lower(), null_column), field.type)
            for field in schema
        ],
        schema=schema,
    )


def _cast(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast ``values`` to ``target_type``. Floats and timestamps may lose precision; a lossy cast to integer raises."""
    if values.type == target_type:
        return values
    values = _nan_to_null(values)
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    if (
        pa.types.is_timestamp(values.type)
        and pa.types.is_timestamp(target_type)
        and values.type.unit == "ns"
    ):
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    try:
        return values.cast(
            target_type,
            safe=pa.types.is_integer(target_type) or pa.types.is_timestamp(target_type),
        )
    except pa.ArrowNotImplementedError:
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            target_type,
        )


def _nan_to_null(values: pa.Array) -> pa.Array:
    return (
        pc.if_else(pc.is_nan(values), None, values)
        if pa.types.is_floating(values.type)
        else values
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Read text files as ``(file_name, line_no, line_text)`` rows, the input to all CSV processing."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tripyard.datasets import BIGINT, TEXT, build_schema
from tripyard.errors import SPARK_ERRORS, SourceError, get_error_message
from tripyard.functions.sql import literal, aliased_columns
from tripyard.operators.joins import join_lookup
from tripyard.operators.numbering import with_block_id
from tripyard.operators.unions import empty_frame, union_all
from tripyard.sources import decoding
from tripyard.sources.delivery import (
    DAMAGED_LINE,
    HIDDEN_LINE,
    Delivery,
    index_blocks,
    summarize_blocks,
)
from tripyard.sources.downloads import Opener, fetch_all, is_url, create_urls_df
from tripyard.sources.tables import CSV_LINES_SCHEMA
from tripyard.storage import Storage, escape_glob
from tripyard.workspace import materialize, scratch_folder

Source = str | Sequence[str]

CSV_SUFFIXES = (".csv", ".csv.gz")

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_TAGGED_LINES_SCHEMA = build_schema(
    file_path=TEXT, split_start=BIGINT, read_order=BIGINT, line_text=TEXT
)


def read_delivery(
    spark: SparkSession, source: Source, base: str | None = None
) -> Delivery:
    """Read the lines of one or more files, folders, glob patterns or URLs into a :class:`Delivery`.

    Files ending in ``.gz`` are decompressed. A source ending in ``.parquet`` is a table of files
    already split into lines. ``file_name`` is the URL for downloads, and otherwise the path
    relative to ``base``, which defaults to the source if that is a single folder.

    Every CSV file yields at least one row. An empty file yields one empty line. Corrupt archives and
    files that Spark treats as hidden (names starting with ``_`` or ``.``) yield one line with null text.
    """
    sources = [source] if isinstance(source, str) else list(source)
    deliveries = []
    try:
        if urls := [item for item in sources if is_url(item)]:
            deliveries.append(download_delivery(create_urls_df(spark, urls)))
        if paths := [item for item in sources if not is_url(item)]:
            deliveries.append(_read_paths(spark, paths, base))
    except SPARK_ERRORS as error:
        raise SourceError(
            f"could not read the source: {get_error_message(error)}"
        ) from error
    return reduce(Delivery.union, deliveries)


def read_lines(
    spark: SparkSession, source: Source, base: str | None = None
) -> DataFrame:
    """Like :func:`read_delivery`, but return only the DataFrame of lines."""
    return read_delivery(spark, source, base).lines


def download_delivery(urls: DataFrame, opener: Opener | None = None) -> Delivery:
    """Download every ``url`` and read its lines. Handles any number of URLs, and raises if any download fails."""
    spark = urls.sparkSession
    staging_dir = scratch_folder(spark, "downloads")
    downloads = fetch_all(urls, staging_dir, opener)
    if downloads.isEmpty():
        return Delivery.of(empty_frame(spark, CSV_LINES_SCHEMA))

    def with_url(splits: DataFrame) -> DataFrame:
        url_lookup = downloads.selectExpr(
            "url AS file_name", "substring_index(path, '/', -1) AS staged_name"
        )
        return splits.selectExpr(
            "*", "substring_index(file_path, '/', -1) AS staged_name"
        ).join(url_lookup, "staged_name")

    return _read_files(spark, [escape_glob(staging_dir)], with_url)


def _read_paths(spark: SparkSession, paths: list[str], base: str | None) -> Delivery:
    if all(path.rstrip("/").endswith(".parquet") for path in paths):
        df = spark.read.parquet(*paths)
        if invalid_columns := [
            field.name
            for field in CSV_LINES_SCHEMA
            if (field.name, field.dataType.simpleString()) not in df.dtypes
        ]:
            raise SourceError(
                f"{', '.join(paths)} is not a table of lines: it has no usable {', '.join(invalid_columns)}"
            )
        return Delivery.of(df.select(*CSV_LINES_SCHEMA.names))
    storage = Storage(spark)
    if base is None and len(paths) == 1 and storage.is_folder(paths[0]):
        base = paths[0]
    prefix = (
        re.sub(_SCHEME_AND_HOST, "", storage.qualify(base)).rstrip("/") + "/"
        if base
        else ""
    )
    path_expr = f"url_decode(replace(regexp_replace(file_path, {literal(_SCHEME_AND_HOST)}, ''), '+', '%2B'))"
    file_name_expr = f"if(startswith({path_expr}, {literal(prefix)}), substr({path_expr}, {len(prefix) + 1}), {path_expr}) AS file_name"
    return _read_files(
        spark, paths, lambda splits: splits.selectExpr("*", file_name_expr)
    )


def _read_files(
    spark: SparkSession,
    paths: list[str],
    with_file_name: Callable[[DataFrame], DataFrame],
) -> Delivery:
    """Read files in parallel splits and assign line numbers using a running total of per-block line counts."""
    block_keys = ["file_path", "split_start", "piece"]
    tagged_lines = with_block_id(
        _read_tagged_lines(spark, paths), "read_order"
    ).withColumnRenamed("_block", "piece")
    running_line_count = "sum(_last - _first + 1) OVER (PARTITION BY file_path ORDER BY split_start, piece)"
    shifted_columns = {
        name: f"{name} + shift" for name in ("_first", "_last", "_header_line")
    }
    shifted_columns |= {
        "_block": "_first + shift",
        "_left_out": "transform(_left_out, line -> line + shift)",
    }
    blocks = index_blocks(
        with_file_name(summarize_blocks(tagged_lines, block_keys, "read_order"))
        .selectExpr(
            "*", f"if(_unread_line IS NULL, {running_line_count} - _last, 0) AS shift"
        )
        .select(
            *block_keys,
            "shift",
            "file_name",
            "_rows",
            "_header",
            "_unread_line",
            *aliased_columns(**shifted_columns),
        )
    )
    lines_with_offsets = join_lookup(tagged_lines, blocks, block_keys)
    return Delivery(
        lines_with_offsets.selectExpr(
            "file_name", "read_order + shift AS line_no", "line_text", "_block"
        ),
        blocks,
    )


def _read_tagged_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines tagged with their file path, split offset and read order."""
    text = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    storage = Storage(spark)
    gzip_flags = set()
    placeholder_rows = []
    for file in (file for path in paths for file in storage.walk(path)):
        is_gzipped = file.uri.endswith(".gz")
        if file.size and not file.hidden:
            gzip_flags.add(is_gzipped)
        elif file.uri.endswith(CSV_SUFFIXES):
            line = (
                (HIDDEN_LINE, None)
                if file.hidden
                else (DAMAGED_LINE, None) if is_gzipped else (1, "")
            )
            placeholder_rows.append(
                dict(zip(_TAGGED_LINES_SCHEMA.names, (file.uri, 0, *line), strict=True))
            )
    dfs = [
        (_decompress_archives if is_gzipped else _read_uncompressed_lines)(
            text.where(f"endswith(_metadata.file_name, '.gz') = {is_gzipped}")
        )
        for is_gzipped in gzip_flags
    ]
    if placeholder_rows:
        dfs.append(
            spark.createDataFrame(
                pa.Table.from_pylist(placeholder_rows), _TAGGED_LINES_SCHEMA
            )
        )
    return union_all(dfs or [empty_frame(spark, _TAGGED_LINES_SCHEMA)])


def _tag_lines(text: DataFrame) -> DataFrame:
    position_columns = aliased_columns(
        split_start="_metadata.file_block_start",
        read_order="monotonically_increasing_id()",
    )
    return text.select(
        "_metadata.file_path", *position_columns, *aliased_columns(line_text="value")
    )


def _read_uncompressed_lines(text: DataFrame) -> DataFrame:
    """Read uncompressed files without copying them.

    The scan is planned once, so line numbering is deterministic across passes and retries.
    Lines are passed through as binary to preserve any invalid UTF-8.
    """
    spark = text.sparkSession
    tagged_jdf = (
        _tag_lines(text).withColumn("line_text", col("line_text").cast("binary"))._jdf
    )
    fixed_plan_df = DataFrame(
        spark._jsparkSession.createDataFrame(tagged_jdf.rdd(), tagged_jdf.schema()),
        spark,
    )
    return fixed_plan_df.withColumn("line_text", col("line_text").cast("string"))


def _decompress_archives(archives: DataFrame) -> DataFrame:
    """Decompress archives once and materialize their lines, since gzip is not splittable.

    If that fails, fall back to streaming and validating each archive on the executors.
    """
    try:
        return materialize(_tag_lines(archives))
    except SPARK_ERRORS:
        spark = archives.sparkSession
        paths = create_urls_df(
            spark, [path for path in archives.inputFiles() if path.endswith(".gz")]
        )
    repartitioned_paths = paths.repartition(spark.sparkContext.defaultParallelism)
    lines = repartitioned_paths.mapInArrow(
        decoding.read_archive_lines, from_arrow_schema(decoding.LINES_SCHEMA)
    )
    tag_columns = aliased_columns(
        file_path="file_name",
        split_start="0L",
        read_order=f"coalesce(line_no, {DAMAGED_LINE})",
    )
    return materialize(lines.select(*tag_columns, "line_text"))

"""Convert and compact source files into read-optimized Parquet tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripyard.datasets import get_dataset, get_trip_dataset
from tripyard.errors import require_settings
from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.values import finite_or_null, sum_money
from tripyard.functions.wallclock import month_label
from tripyard.jobs.loading import LoadReport, LoadTimer
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.numbering import with_exclusive_prefix_sum
from tripyard.sinks.lake import Lake
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.lines import CSV_SUFFIXES, Source, read_delivery

# File systems limit folder name length, so long names are truncated and prefixed with a hash.
_OUTPUT_FOLDER = """
    if(octet_length(parquet_name) <= 80, parquet_name, concat(md5(parquet_name), right(parquet_name, 40))) AS output"""

CONSOLIDATED_FILE_ROWS = 1_000_000

# Leave headroom in each file so that random hash skew rarely exceeds the row limit.
_TARGET_FILL_RATIO = 0.8


def convert_csv(
    spark: SparkSession, kind: str, source: Source, lake: Lake, table: str
) -> LoadReport:
    """Convert each CSV file to its own Parquet partition, using strict validation.

    Rows include ``parquet_name``: the source file name with a ``.parquet`` extension. Each name maps to
    one ``output`` partition of ``table``, which multiple tasks can write. Reconverting a file overwrites
    only its partition, even if the file now has no records. Nothing is written for rejected files.
    """
    require_settings(kind=kind, source=source, lake=lake, table=table)
    dataset = get_dataset(kind)
    target = lake.partitioned_table(table, "output")
    timer = LoadTimer()
    scan = scan_csv(
        read_delivery(spark, source), dataset.schema, strict=True, suffixes=CSV_SUFFIXES
    )
    parquet_name_expr = f"regexp_replace(file_name, {literal(r'[.]csv([.]gz)?\z')}, '.parquet') AS parquet_name"
    output_df = (
        scan.rows()
        .selectExpr(parquet_name_expr, "* EXCEPT (file_name)")
        .selectExpr("*", _OUTPUT_FOLDER)
    )
    empty_files_df = (
        scan.accepted.frame.filter("records = 0")
        .selectExpr(parquet_name_expr)
        .selectExpr(_OUTPUT_FOLDER)
    )
    partitions_to_clear = (
        partition for (partition,) in empty_files_df.toLocalIterator()
    )
    return timer.finish(
        target,
        target.replace_partitions(output_df, clear=partitions_to_clear),
        scan.files,
    )


def consolidate(
    spark: SparkSession,
    kind: str,
    source: str,
    lake: Lake,
    table: str,
    max_file_rows: int = CONSOLIDATED_FILE_ROWS,
) -> LoadReport:
    """Compact the Parquet trips at ``source``, partitioned by the ``pickup_month`` of each trip's timestamp.

    Each month gets one task per planned output file. Rows are distributed by a hash of their source
    file and row index, which is deterministic across task retries and also spreads out duplicate rows.
    """
    require_settings(kind=kind, source=source, lake=lake, table=table)
    pickup_col = get_trip_dataset(kind).pickup
    target = lake.partitioned_table(table, "pickup_month")
    timer = LoadTimer()
    trips_df = spark.read.parquet(source, mergeSchema=True).select(
        "*",
        *aliased_columns(
            pickup_month=month_label(pickup_col),
            _place="xxhash64(_metadata.file_path, _metadata.row_index)",
        ),
    )
    months = Lookup.computed(
        trips_df.groupBy("pickup_month").agg(
            *aliased_columns(
                _files=f"ceil(count(*) / {max_file_rows * _TARGET_FILL_RATIO}D)"
            )
        ),
        files="sum(_files)",
    )
    num_partitions = max(months.measures["files"] or 0, 1)
    months = replace(
        months,
        frame=with_exclusive_prefix_sum(
            months, "pickup_month", "_files", "_first_task"
        ),
    )
    repartitioned_df = (
        join_lookup(trips_df, months, ["pickup_month"])
        .repartitionById(
            num_partitions, expr("int(_first_task + pmod(_place, _files))")
        )
        .drop("_place", "_files", "_first_task")
    )
    return timer.finish(target, target.replace(repartitioned_df, max_file_rows))


def describe_layout(trips_df: DataFrame, kind: str) -> DataFrame:
    """Return trip statistics and the file count for each ``pickup_month`` of a compacted table."""
    pickup_col = get_trip_dataset(kind).pickup
    trips_by_file = trips_df.selectExpr("*", "input_file_name() AS file").groupBy(
        "pickup_month", "source_month", "file"
    )
    return (
        trips_by_file.agg(
            *aliased_columns(
                trips="count(*)",
                first_pickup=f"min({pickup_col})",
                last_pickup=f"max({pickup_col})",
                total_amount=f"sum({finite_or_null('total_amount')})",
            )
        )
        .groupBy("pickup_month")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                source_months="count(DISTINCT source_month)",
                first_pickup="min(first_pickup)",
                last_pickup="max(last_pickup)",
                total_amount=sum_money("total_amount"),
                files="count(DISTINCT file)",
            )
        )
    )

"""Plans that preview, profile and convert the archived CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import GREEN, YELLOW
from tripyard.jobs.convert import convert_csv
from tripyard.plans.sql_parts import (
    NULL_MARKERS,
    column_list_sql,
    csv_ctes,
    matches_type_sql,
)
from tripyard.sinks.lake import scratch_lake
from tripyard.sources import csv_profile
from tripyard.sources.csv_scan import sample_csv, scan_csv
from tripyard.sources.tables import read_table, table_path


def csv_sample_scan(
    spark: SparkSession, data_dir: str, records: int = 100
) -> DataFrame:
    """Return the first ``records`` records of each green file, skipping files with a malformed record among them."""
    sample = sample_csv(
        read_table(spark, data_dir, "green_csv_lines"), GREEN.schema, records
    )
    return sample.rows(index="file").select("file_name", "index", *GREEN.columns)


def _sample_sql(records: int) -> str:
    return f"""WITH {csv_ctes(GREEN)}
SELECT file_name, "index", {column_list_sql(GREEN)} FROM green_records
WHERE "index" < {records}
QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_name)"""


CSV_SAMPLE_SQL = _sample_sql(100)


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each green file."""
    return csv_sample_scan(spark, data_dir, records=5)


HEAD_PREVIEW_SQL = _sample_sql(5)


def csv_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green files that also pass strict mode, which rejects missing fields and reads strings verbatim."""
    scan = scan_csv(
        read_table(spark, data_dir, "green_csv_lines"), GREEN.schema, strict=True
    )
    return scan.rows().select("file_name", *GREEN.columns)


CSV_STRICT_SQL = f"WITH {csv_ctes(GREEN, strict=True)} SELECT file_name, {column_list_sql(GREEN)} FROM green_loaded"


def csv_chunked_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each yellow file by chunk, flagging the chunks that would load before the first failure."""
    return csv_profile.summarize_chunks(
        read_table(spark, data_dir, "yellow_csv_lines"), YELLOW
    )


CSV_CHUNKS_SQL = f"""WITH {csv_ctes(YELLOW)},
chunks AS (
    SELECT file_name, "index" // 100000 AS chunk_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           count(*) AS records, count(*) FILTER (bad) AS bad_records,
           min(tpep_pickup_datetime) FILTER (NOT bad) AS first_pickup,
           max(tpep_pickup_datetime) FILTER (NOT bad) AS last_pickup
    FROM yellow_records GROUP BY ALL
)
SELECT *, max(bad_records) OVER (PARTITION BY file_name ORDER BY chunk_no) = 0 AS loadable FROM chunks"""


def schema_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inferred columns of each green file and its ``CREATE TABLE`` statement; return the columns."""
    lake = scratch_lake(spark)
    columns_table = lake.table("file_columns")
    columns_table.replace(
        csv_profile.infer_columns(read_table(spark, data_dir, "green_csv_lines"))
    )
    lake.table("file_definitions").replace(
        csv_profile.table_definitions(columns_table.read())
    )
    return columns_table.read()


INFERRED_COLUMNS_SQL = f"""WITH {csv_ctes(GREEN)},
header_columns AS (
    SELECT file_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM green_headers
),
found AS (
    SELECT * FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
        FROM green_records WHERE NOT garbled
    ) WHERE text NOT IN {NULL_MARKERS}
)
SELECT file_name, CAST(place - 1 AS INTEGER) AS column_no, column_name, count(text) AS n_values,
       CASE WHEN count(text) = 0 THEN 'double'
            WHEN bool_and({matches_type_sql("text", "BIGINT")}) THEN 'bigint'
            WHEN bool_and({matches_type_sql("text", "DOUBLE")}) THEN 'double'
            WHEN bool_and({matches_type_sql("text", "TIMESTAMP")}) THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type
FROM header_columns LEFT JOIN found USING (file_name, place)
GROUP BY file_name, place, column_name"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each yellow CSV file to its own Parquet output, and read the outputs back."""
    source_path = table_path(data_dir, "yellow_csv_lines")
    report = convert_csv(
        spark, "yellow", source_path, scratch_lake(spark), "yellow_converted"
    )
    return report.table.read().select("parquet_name", *YELLOW.columns)


CONVERTED_YELLOW_SQL = rf"""WITH {csv_ctes(YELLOW, strict=True)}
SELECT regexp_replace(file_name, '\.csv(\.gz)?$', '.parquet') AS parquet_name, {column_list_sql(YELLOW)}
FROM yellow_loaded WHERE file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz'"""

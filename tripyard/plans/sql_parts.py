"""SQL fragments shared by the plans' DuckDB queries. They reimplement the rules independently of the Spark code."""

from pyspark.sql.types import StructField

from tripyard.datasets import BIGINT, DOUBLE, TEXT, WALL_CLOCK, Dataset

ALL_TRIPS = """all_trips AS (
    SELECT 'yellow' AS service,
           * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS service,
           * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_tripdata
)"""

TRIP_SECONDS = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)"

LATEST_ISSUES = """newest_issues AS (
    SELECT * FROM (SELECT * FROM green_reissues UNION ALL BY NAME SELECT * FROM green_tripdata)
    QUALIFY issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY source_month)
)"""

NULL_MARKERS = "('', 'NA', 'N/A', 'NULL', 'NaN')"

_TYPE_NAMES = {
    BIGINT: "BIGINT",
    DOUBLE: "DOUBLE",
    WALL_CLOCK: "TIMESTAMP",
    TEXT: "VARCHAR",
}


def column_list_sql(dataset: Dataset) -> str:
    return ", ".join(dataset.columns)


def nan_to_null_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


def columns_nan_to_null_sql(dataset: Dataset) -> str:
    return ", ".join(
        nan_to_null_sql(c.name) if c.dataType == DOUBLE else c.name
        for c in dataset.schema
    )


def sum_amount_sql(column: str) -> str:
    return f"round(sum({column}) FILTER (isfinite({column})), 2) AS {column}"


def matches_type_sql(expr: str, type_name: str) -> str:
    return {
        "BIGINT": f"regexp_full_match({expr}, '-?[0-9]{{1,18}}')",
        "DOUBLE": rf"regexp_full_match({expr}, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')",
        "TIMESTAMP": (
            rf"(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
            f" AND {expr} >= '0001' AND TRY_CAST({expr} AS TIMESTAMP) IS NOT NULL)"
        ),
    }[type_name]


def csv_ctes(dataset: Dataset, strict: bool = False) -> str:
    """Build the CTEs that parse and validate ``<kind>_csv_lines``.

    ``<kind>_headers`` has each file's column names, ``<kind>_records`` has every record with its typed
    columns and validation flags, and ``<kind>_loaded`` has the records from accepted files.
    """
    kind = dataset.kind

    def field_sql(column: StructField) -> str:
        return f"fields[list_position(names, '{column.name}')]"

    def typed_column_sql(column: StructField) -> str:
        if strict and column.dataType == TEXT:
            return f"{field_sql(column)} AS {column.name}"
        field_or_null = f"CASE WHEN {field_sql(column)} NOT IN {NULL_MARKERS} THEN {field_sql(column)} END"
        return f"TRY_CAST({field_or_null} AS {_TYPE_NAMES[column.dataType]}) AS {column.name}"

    malformed_positions = ", ".join(
        f"CASE WHEN {field_sql(c)} NOT IN {NULL_MARKERS} AND NOT {matches_type_sql(field_sql(c), _TYPE_NAMES[c.dataType])}"
        f" THEN list_position(names, '{c.name}') END"
        for c in dataset.schema
        if c.dataType != TEXT
    )
    return rf"""
{kind}_split AS (
    SELECT file_name, line_no, line_text,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS "index",
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN list_transform(
               regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
           ) END AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM {kind}_csv_lines)
    WHERE text <> ''
),
{kind}_headers AS (
    SELECT file_name, CASE WHEN list_unique(fields) = len(fields) THEN fields ELSE [] END AS names
    FROM {kind}_split WHERE "index" = -1
),
{kind}_records AS (
    SELECT *, {", ".join(map(typed_column_sql, dataset.schema))},
           coalesce(len(fields) > len(names), true) AS garbled,
           coalesce(len(fields) < len(names), false) AS short,
           names[least({malformed_positions})] AS malformed,
           garbled OR malformed IS NOT NULL AS bad
    FROM {kind}_split JOIN {kind}_headers USING (file_name)
    WHERE "index" >= 0
),
{kind}_accepted AS (
    SELECT file_name FROM {kind}_csv_lines
    EXCEPT SELECT file_name FROM {kind}_records WHERE {"bad OR short" if strict else "bad"}
),
{kind}_loaded AS (SELECT * FROM {kind}_records SEMI JOIN {kind}_accepted USING (file_name)),
{kind}_latest AS (SELECT * FROM {kind}_records WHERE file_name = (SELECT max(file_name) FROM {kind}_accepted))"""

"""Compare plans over logged downloads with reference implementations that read each file individually."""

import csv
import gzip
import io
import math
import re
import zlib
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import parquet_bytes
from tests.support import create_df, sort_rows, get_executed_plan, collect_sorted_rows
from tripyard.datasets import BIGINT, DOUBLE, GREEN, ROUTE_COLUMNS, WALL_CLOCK
from tripyard.jobs import fleet_files
from tripyard.operators import partitioning
from tripyard.plans import fleets
from tripyard.sources import decoding
from tripyard.sources.responses import downloaded_files, limit_arrow_batch_size
from tripyard.sources.tables import RESPONSES_SCHEMA, read_table, table_path


def read_logged_files(data_dir: str) -> dict[str, bytes | None]:
    files = {}
    for row in (
        pq.read_table(table_path(data_dir, "fetch_responses"))
        .sort_by("attempt")
        .to_pylist()
    ):
        body = row["body"]
        is_complete = (
            row["http_status"] == 200
            and body is not None
            and row["content_length"] in (None, len(body))
        )
        if files.get(row["url"]) is None:
            files[row["url"]] = body if is_complete else None
    return files


def read_parquet_tables(data_dir: str) -> dict[str, pa.Table]:
    tables = {}
    for url, body in sorted(read_logged_files(data_dir).items()):
        if url.endswith(".parquet") and body is not None:
            try:
                tables[url] = pq.read_table(io.BytesIO(body))
            except (pa.ArrowException, OSError):
                continue
    return tables


def get_url_folder(url: str) -> str:
    return url[: url.rfind("/") + 1]


def parse_value(text: str, data_type):
    if text in ("", "NA", "N/A", "NULL", "NaN"):
        return None
    pattern, parse = {
        BIGINT: (r"-?[0-9]{1,18}", int),
        DOUBLE: (r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", float),
        WALL_CLOCK: (
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            lambda value: datetime(*map(int, re.split("[- :]", value))),
        ),
    }.get(data_type, ("(?s).*", str))
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return parse(text)


def parse_csv(text: str) -> list[dict]:
    lines = [
        line for line in (line.removesuffix("\r") for line in text.split("\n")) if line
    ]
    if len(lines) < 2:
        return []
    if not all(
        re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', line + ",") for line in lines
    ):
        raise ValueError("misused quotes")
    names, *records = csv.reader(line.replace("\r", " ") for line in lines)
    if len(set(names)) < len(names) or any(
        len(record) > len(names) for record in records
    ):
        raise ValueError("garbled")
    types = {column.name: column.dataType for column in GREEN.schema}
    return [
        {
            name: parse_value(field, types.get(name))
            for name, field in zip(names, record)
        }
        for record in records
    ]


def test_csv_downloads_match_reference(spark, data_dir):
    expected = []
    for url, body in read_logged_files(data_dir).items():
        if url.endswith((".csv", ".csv.gz")) and body is not None:
            try:
                records = parse_csv(
                    (gzip.decompress(body) if url.endswith(".gz") else body).decode()
                )
            except (ValueError, OSError, EOFError, zlib.error):
                continue
            output_columns = [GREEN.pickup, GREEN.dropoff, *ROUTE_COLUMNS, "tip_amount"]
            expected += [
                (url, index, *map(record.get, output_columns))
                for index, record in enumerate(records)
            ]
    assert collect_sorted_rows(fleets.csv_gzip_scan(spark, data_dir)) == sort_rows(
        expected
    )


def test_monthly_scan_matches_reference(spark, data_dir):
    files = read_logged_files(data_dir)
    tables = read_parquet_tables(data_dir)
    expected = []
    for folder in set(map(get_url_folder, files)):
        urls = {
            f"2022-{month:02d}": f"{folder}green_tripdata_2022-{month:02d}.parquet"
            for month in range(1, 13)
        }
        for month, url in urls.items():
            status = (
                "ok"
                if url in tables
                else "missing" if files.get(url) is None else "unreadable"
            )
            n_rows = len(tables[url]) if url in tables else None
            expected.append(
                (folder, month, status, n_rows, set(urls.values()) <= set(tables))
            )
    assert collect_sorted_rows(fleets.monthly_scan(spark, data_dir)) == sort_rows(
        expected
    )


def test_schema_drift_matches_reference(spark, data_dir):
    urls_by_column = defaultdict(list)
    for url, table in read_parquet_tables(data_dir).items():
        for column in table.schema:
            urls_by_column[column.name, str(column.type)].append(url)
    expected = [
        (*column, len(urls), len(set(map(get_url_folder, urls))), min(urls))
        for column, urls in urls_by_column.items()
    ]
    assert collect_sorted_rows(fleets.fleet_schema_drift(spark, data_dir)) == sort_rows(
        expected
    )


def test_union_by_name_matches_reference(spark, data_dir):
    target_columns = [name.lower() for name in fleets.FLEET_COLUMNS.names]
    expected = []
    for url, source_table in read_parquet_tables(data_dir).items():
        table = source_table.rename_columns(
            [name.lower() for name in source_table.column_names]
        )
        if not any(
            column.name in target_columns and column.type == pa.string()
            for column in table.schema
        ):
            for row in table.to_pylist():
                values = (
                    None if isinstance(v, float) and math.isnan(v) else v
                    for v in map(row.get, target_columns)
                )
                expected.append((url, *values))
    merged_df = fleets.union_by_name(spark, data_dir)
    assert merged_df.drop("url").schema == fleets.FLEET_COLUMNS
    assert collect_sorted_rows(merged_df) == sort_rows(expected)


def test_merge_keeps_all_columns_and_logs_skipped_files(spark, folders, lake, caplog):
    responses = read_table(spark, folders["awkward"], "fetch_responses")
    output_types = dict(
        fleet_files.merge_by_name(responses, fleets.FLEET_COLUMNS, lake.table("trips"))
        .table.read()
        .dtypes
    )
    assert set(output_types) == {"url", "booking_fee", *GREEN.columns}
    assert output_types["extra"] == "string"
    assert (
        "drift/green_tripdata_2022-08.parquet: it stores tip_amount as string"
        in caplog.text
    )
    assert "drift/green_tripdata_2022-12.parquet: it is unreadable" in caplog.text


def test_strict_union_merges_only_folders_with_matching_schemas(spark, data_dir, lake):
    tables_by_folder, expected = defaultdict(dict), []
    for url, table in read_parquet_tables(data_dir).items():
        tables_by_folder[get_url_folder(url)][url] = table
    for tables in tables_by_folder.values():
        reference_schema = tables[min(tables)].schema
        for url, table in tables.items():
            differences = {
                "names": set(table.schema.names) != set(reference_schema.names),
                "order": table.schema.names != reference_schema.names,
                "types": table.schema.types != reference_schema.types,
                "same": True,
            }
            is_merged = all(
                other.schema == reference_schema for other in tables.values()
            )
            expected.append(
                (url, len(table), next(filter(differences.get, differences)), is_merged)
            )
    assert collect_sorted_rows(fleets.union_strict(spark, data_dir)) == sort_rows(
        expected
    )
    report = fleet_files.merge_matching_folders(
        read_table(spark, data_dir, "fetch_responses"), lake.table("trips")
    )
    assert collect_sorted_rows(report.table.read().groupBy("url").count()) == sort_rows(
        (url, n_rows) for url, n_rows, _, is_merged in expected if is_merged and n_rows
    )


def test_merge_handles_column_name_collisions_and_uint64_values(spark, lake):
    source_table = pa.table(
        {
            "URL": ["own"],
            "fee": [1],
            "Fee": [2],
            "id": pa.array([2**64 - 1], pa.uint64()),
        }
    )
    responses = create_df(
        spark,
        RESPONSES_SCHEMA,
        [("a.parquet", 1, 200, None, parquet_bytes(source_table))],
    )
    merged_df = fleet_files.merge_by_name(
        responses, fleets.FLEET_COLUMNS, lake.table("trips")
    ).table.read()
    assert collect_sorted_rows(merged_df, "url", "URL_2", "fee", "Fee_2", "id") == [
        ("a.parquet", "own", 1, 2, str(2**64 - 1))
    ]


def test_response_bodies_are_selected_without_shuffle(spark, folders, monkeypatch):
    monkeypatch.setattr(partitioning, "is_small", lambda df: False)
    files = downloaded_files(
        read_table(spark, folders["sf0.01"], "fetch_responses"), [".parquet"]
    )
    assert "hashpartitioning" not in get_executed_plan(files)


def loadable_trips(url: str, response: dict) -> list[dict] | None:
    body = response["body"]
    types = {column.name.lower(): column.dataType for column in GREEN.schema}
    if (
        response["http_status"] != 200
        or body is None
        or response["content_length"] not in (None, len(body))
    ):
        return None
    try:
        if not url.endswith(".parquet"):
            return parse_csv(
                (gzip.decompress(body) if url.endswith(".gz") else body).decode()
            )
        rows = pq.read_table(io.BytesIO(body)).to_pylist()
    except (ValueError, OSError, EOFError, zlib.error):
        return None
    trips = [
        {name.lower(): v for name, v in row.items() if v is not None and v == v}
        for row in rows
    ]
    numeric_values = [
        (types[name], v)
        for trip in trips
        for name, v in trip.items()
        if types.get(name) in (BIGINT, DOUBLE)
    ]
    return (
        None
        if any(
            isinstance(v, str) or (data_type == BIGINT and v % 1)
            for data_type, v in numeric_values
        )
        else trips
    )


def test_two_run_backfill_matches_reference(spark, data_dir):
    attempts_by_url, expected = defaultdict(list), []
    for row in (
        pq.read_table(table_path(data_dir, "fetch_responses"))
        .sort_by("attempt")
        .to_pylist()
    ):
        if row["url"].endswith((".csv", ".csv.gz", ".parquet")):
            attempts_by_url[row["url"]].append(loadable_trips(row["url"], row))
    for url, attempts in attempts_by_url.items():
        n_requests, trips = next(
            ((n, t) for n, t in enumerate(attempts[:4], 1) if t is not None), (4, None)
        )
        pickups, counts, tips = (
            [trip[name] for trip in trips or [] if trip.get(name) is not None]
            for name in (GREEN.pickup, "passenger_count", "tip_amount")
        )
        tips = list(filter(math.isfinite, tips))
        sums = sum(counts) if counts and abs(sum(counts)) < 2**63 else None, (
            round(sum(tips), 2) if tips else None
        )
        run_number = None if trips is None else (n_requests + 1) // 2
        expected.append(
            (
                url,
                n_requests,
                run_number,
                len(trips or []),
                min(pickups, default=None),
                *map(pytest.approx, sums),
            )
        )
    assert collect_sorted_rows(fleets.fleet_backfill_job(spark, data_dir)) == sorted(
        expected
    )


def test_small_files_are_described_and_decoded_in_bounded_batches():
    urls = [f"{number}.parquet" for number in range(1000)]
    table = pa.table({"tip": [1.5]})
    body = io.BytesIO()
    pq.write_table(table, body)
    files = [
        pa.record_batch(
            {
                "url": urls,
                "attempt": [1] * len(urls),
                "body": [body.getvalue()] * len(urls),
            }
        )
    ]
    schema = table.schema.insert(0, pa.field("url", pa.string()))
    for batches in map(
        list,
        (decoding.describe_parquet(files), decoding.decode_parquet_rows(files, schema)),
    ):
        assert pa.Table.from_batches(batches)["url"].to_pylist() == urls
        assert max(map(len, batches)) <= 256


def test_arrow_batches_of_response_bodies_stay_under_size_limit(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"files": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    bodies = spark.range(200, numPartitions=1).selectExpr(
        "binary(rpad(string(id), 100000, 'x')) AS body"
    )
    with limit_arrow_batch_size(spark):
        file_counts, batch_bytes = zip(
            *bodies.mapInArrow(measure_batches, "files long, bytes long").collect(),
            strict=True,
        )
    assert sum(file_counts) == 200 and max(batch_bytes) < 4 * 2**20

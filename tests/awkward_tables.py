"""Generate small Parquet tables of edge-case values. All rows and files are synthetic test data."""

import gzip
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripyard.datasets import (
    BIGINT,
    DOUBLE,
    GREEN,
    TEXT,
    WALL_CLOCK,
    YELLOW,
    ZONE,
    Dataset,
)
from tripyard.sources.tables import SCHEMAS, table_path

MONTHS = [
    "2022-01",
    "2022-03",
    "2022-04",
    "2022-07",
    "2022-08",
    "2022-12",
    "2021-12",
    "2022-1",
    "",
    "a/b c%2F'=",
]
ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99, 0, -3, 2**63 - 1, -7 * 10**18, None]
AMOUNTS = [
    0.0,
    -0.0,
    0.5,
    2.5,
    2.5,
    9.0,
    9.0,
    9.0,
    14.25,
    40.0,
    -9.0,
    250.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
FLAGS = ["N", "N", "Y", "y", " Y", "", "ñ", "x" * 4000, None]
PICKUPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 3, 13, 1, 59, 59, 999_999),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 10, 31, 23, 59, 30),
    datetime(2022, 11, 1),
    datetime(2022, 11, 8, 12),
    datetime(2022, 12, 31, 23, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2199, 5, 5, 5),
    None,
]
SECONDS = [
    0,
    -60,
    0.25,
    59.999999,
    60,
    60.5,
    300,
    300,
    1800,
    3600,
    10800,
    10800.000001,
    86400,
    86401,
    900000,
    None,
]

ZONES = [
    (1, "North", "Astoria", "Outer"),
    (2, "South", "Market", None),
    (2, "South", "Market", None),
    (3, "East", None, "Core"),
    (4, None, None, None),
    (5, "West", "Astoria ", "Core"),
    (5, "Éast", 'The "Quay", Upper/Lower', "Core"),
    (6, "(none)", "ASTORIA", "Core"),
    (None, "North", "Nowhere", "Outer"),
]

GOOD_FIELDS = {
    BIGINT: ["1", "1", "2", "-0", "007", '"3"', "9" * 18, "", "NA", '"NULL"'],
    DOUBLE: ["9", "9", ".5", "5.", "-.25", '"2.50"', "1" * 30, "", "NaN", "N/A"],
    WALL_CLOCK: [
        "2021-03-14 02:30:00",
        '"2020-02-29 23:59:59"',
        "1500-01-01 00:00:00",
        "",
        "NULL",
    ],
    TEXT: [
        "N",
        " y ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '""',
        "",
        "NA",
        '"N/A"',
        "na",
        "ñ ",
        "a\rb",
        "\\",
    ],
}
BAD_FIELDS = {
    BIGINT: ["1.0", "+1", " 1", "9" * 19, "１", "null", "1\u0085"],
    DOUBLE: ["1e3", ".", "-", "Infinity", "nan", "1d", "1.2.3"],
    WALL_CLOCK: [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01T00:00:00",
        "2021-1-1 0:0:0",
        "2021-01-01",
    ],
    TEXT: ['a"b', '"a"b', '"open', ' "a"', "a,b"],
}


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, {name: [] for name in SCHEMAS})


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    green_trips = _generate_trips(rng, GREEN, 500)
    reissued_trips = [
        {**trip, "source_month": month, "issued_at": datetime(2023, 3, 12, 2, minute)}
        for month, minute in [
            ("2022-03", 1),
            ("2022-03", 2),
            ("2022-05", 1),
            ("2023-01", 2),
            ("", 3),
        ]
        for trip in rng.sample(green_trips, 60) + _generate_trips(rng, GREEN, 5)
    ]
    return write_tables(
        output_dir,
        {
            "yellow_tripdata": _generate_trips(rng, YELLOW, 900),
            "green_tripdata": green_trips,
            "green_reissues": reissued_trips,
            "taxi_zone_lookup": [
                dict(zip(ZONE.columns, zone, strict=True)) for zone in ZONES
            ],
            "yellow_csv_lines": _shuffled_line_rows(
                rng, _generate_csv_files(rng, YELLOW)
            ),
            "green_csv_lines": _shuffled_line_rows(
                rng, _generate_csv_files(rng, GREEN)
            ),
            "zone_csv_lines": _shuffled_line_rows(
                rng, _generate_csv_files(rng, ZONE) | _zone_snapshot_files()
            ),
            "fetch_responses": _generate_responses(rng),
        },
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def _generate_trips(rng: random.Random, dataset: Dataset, count: int) -> list[dict]:
    values_by_type = {
        BIGINT: [1, 1, 1, 1, 2, 0, None],
        DOUBLE: AMOUNTS,
        TEXT: FLAGS,
        WALL_CLOCK: PICKUPS,
    }
    trips = []
    for _ in range(count):
        trip = {
            column.name: rng.choice(values_by_type[column.dataType])
            for column in dataset.schema
        }
        trip |= {
            "PULocationID": rng.choice(ZONE_IDS),
            "DOLocationID": rng.choice(ZONE_IDS),
        }
        if trip[dataset.pickup] and (seconds := rng.choice(SECONDS)) is not None:
            trip[dataset.dropoff] = trip[dataset.pickup] + timedelta(seconds=seconds)
        trips.append(trip)
        if rng.random() < 0.2:
            trips.append(
                {name: _equivalent_value(value) for name, value in trip.items()}
            )
        if rng.random() < 0.1:
            trips.append({**trip, "total_amount": -(trip["total_amount"] or 0.0)})
    return [{"source_month": rng.choice(MONTHS), **trip} for trip in trips]


def _equivalent_value(value):
    """Return an equivalent value with a different binary representation, or the value itself if there is none."""
    if isinstance(value, float):
        return None if math.isnan(value) else -value if value == 0 else value
    return value


def _generate_csv_files(rng: random.Random, dataset: Dataset) -> dict[str, list[str]]:
    types = {column.name: column.dataType for column in dataset.schema}

    def make_record(columns: list[str], invalid_columns: tuple[str, ...] = ()) -> str:
        pools = (
            (BAD_FIELDS if name in invalid_columns else GOOD_FIELDS)[
                types.get(name, TEXT)
            ]
            for name in columns
        )
        return ",".join(map(rng.choice, pools))

    def make_csv(columns: list[str], num_records: int = 12) -> list[str]:
        return [",".join(columns), *(make_record(columns) for _ in range(num_records))]

    columns = dataset.columns
    files = {
        "plain.csv": make_csv(columns, 130),
        "plain.csv.gz": make_csv(columns),
        "crlf and gaps.csv.gz": [
            "",
            "\r",
            *(part for line in make_csv(columns) for part in (line + "\r", "")),
        ],
        "old.csv.d/shuffled.csv": make_csv(rng.sample(columns, len(columns))),
        "_few/.columns [1]*.csv": make_csv(columns[:2]),
        "unknown+é%20.csv": make_csv(
            [*columns, "booking_fee", columns[0].lower(), "index", "", "it's ${a}.`b`"]
        ),
        "short.csv": [*make_csv(columns), make_record(columns[:3]), "1"],
        "notes.txt": make_csv(columns),
        "UPPER.CSV": make_csv(columns),
        "header only.csv": make_csv(columns, 0),
        "blank.csv": ["", "\r"],
        "repeated name.csv": make_csv([*columns, columns[0]]),
        "broken header.csv": ['"' + ",".join(columns), make_record(columns)],
        "broken header only.csv": ['a"b,c'],
        "header again.csv": make_csv(columns) + make_csv(columns),
        "late fault.csv": [
            *make_csv(columns, 100),
            make_record(columns, (columns[0],)),
        ],
        "two returns.csv": [*make_csv(columns[:1], 3), "\r\r"],
        "many faults.csv": [
            *make_csv(columns),
            *(make_record(columns, tuple(rng.sample(columns, 2))) for _ in range(60)),
        ],
    }
    return files | {
        f"bad/{name}.csv": [
            *make_csv(columns[::-1], 2),
            make_record(columns[::-1], (name,)),
        ]
        for name in columns[:4]
    }


def _zone_snapshot_files() -> dict[str, list[str]]:
    return {
        "x/1.csv": [
            "LocationID,Zone,Borough",
            "1,Astoria,North",
            "2,N/A,South",
            "3,,East",
            "8,New,NA",
            "NA,Lost,West",
        ],
        "x/2.csv": [
            "LocationID,Borough,Zone",
            "1,North,Astoria",
            "2,South",
            "2,South,Market",
            "7,West,Quay",
        ],
        "x/3.csv": ["LocationID,Borough,Zone", "1,North,Astoria", '2,"South,Market'],
    }


def _shuffled_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line, in random order and with non-contiguous line numbers."""
    rows = []
    for name, lines in files.items():
        line_no = 0
        for line in lines:
            line_no += rng.choice([1, 1, 1, 2, 9000])
            rows.append({"file_name": name, "line_no": line_no, "line_text": line})
    return rng.sample(rows, len(rows))


def parquet_bytes(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def _generate_fleet_files(rng: random.Random) -> dict[str, bytes]:
    trips = pa.Table.from_pylist(
        _generate_trips(rng, GREEN, 6), to_arrow_schema(GREEN.schema)
    )
    baseline = parquet_bytes(trips)

    def with_column(name: str, values: pa.Array) -> bytes:
        return parquet_bytes(
            trips.set_column(trips.column_names.index(name), name, values)
        )

    drift_files = [
        baseline,
        parquet_bytes(trips.slice(0, 0)),
        parquet_bytes(trips.select(trips.column_names[::-1])),
        parquet_bytes(trips.rename_columns({"tip_amount": "Tip_Amount"})),
        parquet_bytes(
            trips.drop_columns("congestion_surcharge").append_column(
                "booking_fee", trips["extra"]
            )
        ),
        with_column("VendorID", trips["VendorID"].cast(pa.int32())),
        with_column("passenger_count", trips["passenger_count"].cast(pa.float64())),
        with_column("tip_amount", trips["tip_amount"].cast(pa.string())),
        with_column("extra", trips["extra"].cast(pa.string())),
        with_column("total_amount", pa.nulls(len(trips))),
        with_column(GREEN.pickup, trips[GREEN.pickup].cast(pa.timestamp("ns"))),
        baseline[:4] + bytes(200) + baseline[204:],
    ]
    csv_files = {
        name: "\n".join(lines).encode()
        for name, lines in _generate_csv_files(rng, GREEN).items()
    }
    compressed = gzip.compress(csv_files["plain.csv"])
    return {
        **{
            f"https://a.example/steady/green_tripdata_2022-{month:02d}.parquet": baseline
            for month in range(1, 13)
        },
        **{
            f"https://a.example/drift/green_tripdata_2022-{i + 1:02d}.parquet": b
            for i, b in enumerate(drift_files)
        },
        **{
            f"https://a.example/csv/{n}": gzip.compress(b) if n.endswith(".gz") else b
            for n, b in csv_files.items()
        },
        "green_tripdata_2022-02.parquet": baseline,
        "https://a.example/odd/green_tripdata_2022-1.parquet": baseline,
        "https://a.example/odd/old_green_tripdata_2022-02.parquet": baseline,
        "https://a.example/odd/green_tripdata_2022-03.parquet": b"<html>no such file</html>",
        "https://a.example/odd/green_tripdata_2022-04.parquet": b"",
        "https://a.example/odd/cut.csv.gz": compressed[:-5],
        "https://a.example/odd/two members.csv.gz": compressed
        + gzip.compress(b"\n2\n"),
        "https://a.example/odd/not packed.csv.gz": csv_files["plain.csv"],
        "https://a.example/odd/packed.csv": compressed,
        "https://a.example/odd/latin.csv": b"VendorID,note\n1,caf\xe9\n",
    }


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for i, (url, body) in enumerate(_generate_fleet_files(rng).items()):
        failures = [
            (503, 4, b"busy"),
            (None, None, None),
            (200, len(body) + 1, body),
            (200, None, None),
        ]
        responses = [
            *rng.sample(failures, rng.choice([0, 0, 1, 2])),
            (200, rng.choice([None, len(body)]), body),
        ]
        rows += _build_attempt_rows(url, [*responses, (200, 5, b"later")])
        if i % 9 == 0:
            rows += _build_attempt_rows(
                url.replace("a.example", "down.example"), [failures[i % 4]]
            )
    return rng.sample(rows, len(rows))


def _build_attempt_rows(url: str, responses: list[tuple]) -> list[dict]:
    return [
        {
            "url": url,
            "attempt": 3 * i + 2,
            "http_status": status,
            "content_length": length,
            "body": body,
        }
        for i, (status, length, body) in enumerate(responses)
    ]

"""Tests for backfilling from an unreliable server. The server and its corrupt files are simulated."""

import gzip
import math
from datetime import datetime

import pyarrow as pa
import pytest

from tests.awkward_tables import parquet_bytes, write_tables
from tests.support import reset_catalog, create_df, collect_sorted_rows
from tripyard.cli import main
from tripyard.datasets import GREEN
from tripyard.jobs import backfill
from tripyard.plans.fleets import fleet_backfill_job
from tripyard.sources.tables import RESPONSES_SCHEMA

PICKUP = datetime(2021, 11, 7, 1, 30)
CSV = b"tip_amount,passenger_count,lpep_pickup_datetime\n1.5,2,2021-11-07 01:30:00\n1.5,NA\n"


def parquet(**columns) -> bytes:
    return parquet_bytes(pa.table(columns))


def make_response_log(bodies_by_url: dict[str, list[bytes | None]]) -> list[dict]:
    return [
        {
            "url": url,
            "attempt": 2 * i,
            "http_status": 503 if body is None else 200,
            "body": body,
        }
        for url, bodies in bodies_by_url.items()
        for i, body in enumerate(bodies)
    ]


def test_retries_each_url_and_stops_after_successful_load(spark, tmp_path):
    bodies_by_url = {
        "a.csv": [CSV, b"never asked for"],
        "b.csv.gz": [gzip.compress(CSV)[:-9], gzip.compress(CSV)],
        "c.parquet": [
            None,
            b"<html>",
            parquet(
                Passenger_Count=[1.0, math.nan], tip_amount=[2, None], url=["x", "y"]
            ),
        ],
        "d.parquet": [
            parquet(passenger_count=[1.5]),
            parquet(tip_amount=["1"]),
            None,
            None,
            parquet(extra=[1.0]),
        ],
        "e.csv": [CSV + b"much,1\n"],
        "f.csv": [b""],
        "g.CSV": [CSV],
    }
    assert collect_sorted_rows(
        fleet_backfill_job(
            spark,
            write_tables(
                tmp_path, {"fetch_responses": make_response_log(bodies_by_url)}
            ),
        )
    ) == [
        ("a.csv", 1, 1, 2, PICKUP, 2, 3.0),
        ("b.csv.gz", 2, 1, 2, PICKUP, 2, 3.0),
        ("c.parquet", 3, 2, 2, None, 1, 2.0),
        ("d.parquet", 4, None, 0, None, None, None),
        ("e.csv", 4, None, 0, None, None, None),
        ("f.csv", 1, 1, 0, None, None, None),
    ]


def test_rerun_after_failure_before_ledger_write_is_idempotent(
    spark, lake, monkeypatch
):
    responses = create_df(
        spark, RESPONSES_SCHEMA, make_response_log({"a.csv": [CSV], "down.csv": [None]})
    )
    interrupted_backfill = backfill.open_backfill(lake, GREEN)
    fetcher = backfill.make_replay_fetcher(responses)
    monkeypatch.setattr(
        interrupted_backfill.ledger, "replace_partitions", lambda _: 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        backfill.run_backfill(interrupted_backfill, responses, fetcher)
    reset_catalog(lake)
    report = backfill.run_backfill(
        backfill.open_backfill(lake, GREEN), responses, fetcher
    )
    assert collect_sorted_rows(report.table.read(), "url") == [("a.csv",)] * 2
    assert collect_sorted_rows(report.files, "url", "problem") == [
        ("down.csv", "the server did not answer")
    ]


def test_cli_fetches_real_urls_and_fails_on_missing_files(spark, lake, tmp_path):
    (tmp_path / "a.csv").write_bytes(CSV)
    (tmp_path / "urls").write_text(
        "\n".join((tmp_path / name).as_uri() for name in ("a.csv", "absent.parquet"))
    )
    storage_args = [
        "--table",
        "trips",
        "--lake",
        lake.root,
        "--database",
        lake.database,
    ]
    assert main(["backfill", "green", str(tmp_path / "urls"), *storage_args]) == 1
    assert lake.read("trips").count() == 2

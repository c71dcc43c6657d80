"""Tests for the publishing jobs. All corrupt inputs are synthetic."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.awkward_tables import parquet_bytes
from tests.support import collect_sorted_rows, make_fake_opener, write_files
from tripyard.datasets import DATASETS, YELLOW
from tripyard.errors import (
    RunInProgressError,
    SchemaMismatchError,
    SettingsError,
    SourceError,
)
from tripyard.jobs import publish
from tripyard.sinks.lease import acquire_lease
from tripyard.sources import downloads

DST_GAP_TIME = datetime(2022, 3, 13, 2, 30, 0, 5)


def make_month_table(month: int, **overrides) -> pa.Table:
    columns = {
        "PULocationID": [month],
        "tip_amount": [1.5],
        "tpep_pickup_datetime": [DST_GAP_TIME],
    }
    return pa.table(columns | overrides)


def write_year(
    folder: Path, overrides: dict[int, pa.Table | bytes | None] | None = None
) -> str:
    folder.mkdir()
    for month, data in (
        {month: make_month_table(month) for month in range(1, 13)} | (overrides or {})
    ).items():
        if data is not None:
            content = data if isinstance(data, bytes) else parquet_bytes(data)
            (folder / f"{month:02d}.2022.parquet").write_bytes(content)
    return f"{folder}/{{month}}.{{year}}.parquet"


def test_green_months_with_schema_drift_are_unioned_by_name(spark, lake, tmp_path):
    drifted_months = {
        2: make_month_table(2).drop_columns("tip_amount"),
        3: make_month_table(3, PULocationID=[3.5], tip_amount=[math.nan]),
        4: make_month_table(4, PULocationID=pa.array([4], pa.int32())).select(
            [2, 1, 0]
        ),
        5: make_month_table(5, fee=["x"]).rename_columns({"tip_amount": "Tip_Amount"}),
        6: make_month_table(6).slice(0, 0),
        7: make_month_table(
            7, fee=[7], tpep_pickup_datetime=[DST_GAP_TIME.replace(tzinfo=UTC)]
        ),
        8: make_month_table(
            8, tpep_pickup_datetime=pa.array([DST_GAP_TIME], pa.timestamp("ns"))
        ),
    }
    report = publish.publish_green_year(
        spark,
        write_year(tmp_path / "in", drifted_months),
        2022,
        lake.root,
        lake.database,
    )
    published_df = report.table.read()
    assert published_df.columns == [
        "source_month",
        "PULocationID",
        "tip_amount",
        "tpep_pickup_datetime",
        "fee",
    ]
    assert collect_sorted_rows(
        published_df, "source_month", "PULocationID", "tip_amount", "fee"
    )[1:6] == [
        ("2022-02", 2.0, None, None),
        ("2022-03", 3.5, None, None),
        ("2022-04", 4.0, 1.5, None),
        ("2022-05", 5.0, 1.5, "x"),
        ("2022-07", 7.0, 1.5, "7"),
    ]
    assert (
        collect_sorted_rows(published_df, "tpep_pickup_datetime")
        == [(DST_GAP_TIME,)] * 11
    )
    assert all("/raw/green_tripdata/" in path for path in published_df.inputFiles())


def with_corrupt_pages(table: pa.Table) -> bytes:
    content = parquet_bytes(table)
    return content[:4] + bytes(40) + content[44:]


@pytest.mark.parametrize(
    ("june", "error", "complaint"),
    [
        (None, SourceError, "month 2022-06 is missing"),
        (b"<html>forbidden</html>", SourceError, "month 2022-06 is unreadable"),
        (
            with_corrupt_pages(make_month_table(6)),
            SourceError,
            "month 2022-06 is unreadable",
        ),
        (
            make_month_table(6, fee=[1]),
            SchemaMismatchError,
            r"2022-06 differs in column names \(fee\)",
        ),
        (
            make_month_table(6).select([1, 0, 2]),
            SchemaMismatchError,
            "2022-06 differs in column order",
        ),
        (
            make_month_table(6, PULocationID=[6.0]),
            SchemaMismatchError,
            r"2022-06 differs in column types \(PULocationID\)",
        ),
    ],
    ids=["missing", "error page", "broken pages", "names", "order", "types"],
)
def test_invalid_yellow_month_is_reported_and_leaves_table_unchanged(
    spark, lake, tmp_path, caplog, june, error, complaint
):
    table = publish.get_published_table(spark, YELLOW, lake.root, lake.database)
    table.replace(spark.range(1))
    with pytest.raises(error, match=complaint):
        publish.publish_yellow_year(
            spark,
            write_year(tmp_path / "in", {6: june}),
            2022,
            lake.root,
            lake.database,
        )
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert caplog.text.count("is tried again") == 1


def test_months_are_fetched_by_zero_padded_url(spark, lake, monkeypatch):
    tables_by_url = {
        f"https://files.example/2022-{month:02d}.parquet": make_month_table(month)
        for month in range(1, 13)
    }
    monkeypatch.setattr(
        downloads,
        "open_url",
        make_fake_opener(
            {url: parquet_bytes(table) for url, table in tables_by_url.items()}
        ),
    )
    template = "https://files.example/{year}-{month}.parquet"
    for _ in range(2):
        assert (
            publish.publish_yellow_year(spark, template, 2022, lake.root, lake.database)
            .table.read()
            .count()
            == 12
        )
    with pytest.raises(SourceError, match="2023-01"):
        publish.publish_yellow_year(spark, template, 2023, lake.root, lake.database)
    with pytest.raises(SettingsError, match="month"):
        publish.publish_yellow_year(
            spark,
            "https://files.example/{year}.parquet",
            2022,
            lake.root,
            lake.database,
        )


def test_refresh_retries_once_and_rejects_concurrent_runs(spark, lake):
    table = lake.table("trips")
    outcomes = [SourceError("busy"), "done"]

    def rebuild():
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    with acquire_lease(spark, table.folder), pytest.raises(RunInProgressError):
        publish.refresh_snapshot(table, rebuild)
    assert publish.refresh_snapshot(table, rebuild) == "done"


def test_rejected_zone_snapshot_raises_and_leaves_table_unchanged(
    spark, lake, tmp_path
):
    valid_dir = write_files(
        tmp_path / "good", {"zones.csv": "LocationID,Zone,since\n1,N/A,1990"}
    )
    table = publish.publish_zone_lookup(
        spark, valid_dir, lake.root, lake.database
    ).table
    malformed_dir = write_files(tmp_path / "short", {"zones.csv": "LocationID,Zone\n1"})
    with pytest.raises(publish.SnapshotRejectedError, match="line 2 has fewer fields"):
        publish.publish_zone_lookup(spark, malformed_dir, lake.root, lake.database)
    assert collect_sorted_rows(table.read()) == [(1, None, "N/A", None, "1990")]


def test_refresh_all_continues_after_dataset_failure(spark, lake, tmp_path):
    zones_dir = write_files(tmp_path / "zones", {"zones.csv": "LocationID\n1\n1\nNA"})
    yellow_template = write_year(tmp_path / "yellow")
    green_template = write_year(tmp_path / "green", {12: None})
    outcomes = publish.refresh_all(
        spark,
        yellow_template,
        green_template,
        zones_dir,
        2022,
        lake.root,
        lake.database,
    )
    assert [kind for kind, outcome in outcomes.items() if outcome.error] == ["green"]
    trip_stats_df, zone_stats_df = (
        publish.describe_dataset(outcomes[k].table.read(), DATASETS[k])
        for k in ("yellow", "zone")
    )
    assert collect_sorted_rows(trip_stats_df) == [
        ("yellow", 12, 12, DST_GAP_TIME, DST_GAP_TIME)
    ]
    assert collect_sorted_rows(zone_stats_df) == [("zone", 3, 1, None, None)]


def test_zone_snapshots_are_written_separately_and_any_rejection_raises(
    spark, lake, tmp_path
):
    snapshots_dir = write_files(
        tmp_path,
        {
            "1.csv": "LocationID\n1",
            "2.csv": "LocationID\ntwo",
            "3.csv": "LocationID\n3",
        },
    )
    with pytest.raises(
        publish.SnapshotRejectedError, match="2.csv is refused"
    ) as exc_info:
        publish.publish_zone_lookup(spark, snapshots_dir, lake.root, lake.database)
    report = exc_info.value.report
    (superseded_path,) = lake.superseded("taxi_zone_lookup")
    assert [
        spark.read.parquet(superseded_path).first()[0],
        report.table.read().first()[0],
    ] == [1, 3]
    assert [
        status for _, status in collect_sorted_rows(report.files, "file_name", "status")
    ] == ["loaded", "refused", "loaded"]


def test_nanosecond_timestamps_in_any_column_round_down_and_session_conf_is_restored(
    spark, lake, tmp_path
):
    (tmp_path / "a.parquet").write_bytes(
        parquet_bytes(pa.table({"at": pa.array([-1], pa.timestamp("ns")), "n": [5]}))
    )
    report = publish.publish_months(
        {"it's": str(tmp_path / "a.parquet")}, lake.table("trips")
    )
    assert collect_sorted_rows(report.table.read()) == [
        ("it's", datetime(1969, 12, 31, 23, 59, 59, 999_999), 5)
    ]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"

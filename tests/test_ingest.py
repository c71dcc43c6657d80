"""Tests for CSV ingestion jobs using files on disk. All malformed files are synthetic."""

import logging
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, make_fake_opener, write_files
from tripyard.errors import SettingsError, SourceError
from tripyard.jobs import convert, inferred, ingest
from tripyard.jobs.loading import describe_table, reset_table
from tripyard.sources import downloads

GREEN_FILES = {
    "01.csv.gz": "VendorID,lpep_pickup_datetime\r\n1,2019-03-10 02:30:00\r\n\r\n2,NA\r\n",
    "02.csv": "booking_fee,VendorID\n0.75,3\n",
    "03.csv": "VendorID,tip_amount\n4,1\n5,much\n6,1,1\n",
}


def test_invalid_settings_and_failed_downloads_write_nothing(spark, lake, monkeypatch):
    monkeypatch.setattr(downloads, "open_url", make_fake_opener({}))
    with pytest.raises(SettingsError, match="unknown dataset kind 'blue'"):
        ingest.ingest_csv(spark, "blue", "trips.csv", lake)
    with pytest.raises(SettingsError, match="missing settings: source, store"):
        ingest.ingest_csv(spark, "green", "", None)
    with pytest.raises(SourceError, match="could not fetch"):
        ingest.ingest_csv(spark, "green", "https://files.example/trips.csv", lake)
    assert not Path(lake.root.removeprefix("file:")).exists()


def test_reload_logs_preview_and_overwrites_table(spark, lake, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tripyard")
    lake.table("trips").replace(spark.range(9))
    for _ in range(2):
        report = ingest.reload_table(
            spark, "green", write_files(tmp_path, GREEN_FILES), lake, "trips"
        )
        assert collect_sorted_rows(report.table.read(), "index", "VendorID") == [
            (0, 1),
            (1, 2),
            (2, 3),
        ]
    assert "id" not in report.table.read().columns
    assert (
        "CREATE TABLE trips (\n  `index` BIGINT,\n  `VendorID` BIGINT," in caplog.text
    )
    assert '{"index":1,"VendorID":2}' in caplog.text


def test_invalid_snapshot_leaves_zone_table_unchanged(spark, lake, tmp_path):
    def reload_zones(version: str, text: str) -> list[tuple]:
        source = write_files(tmp_path / version, {"zones.csv": text})
        return collect_sorted_rows(
            ingest.reload_snapshots(spark, "zone", source, lake, "zones").table.read(),
            "Zone",
        )

    assert reload_zones("1", 'LocationID,Zone\n1,"Open') == []
    assert reload_zones("2", "LocationID,Zone\n1,Old") == [("Old",)]
    assert reload_zones("3", "LocationID,Zone\none,Broken") == [("Old",)]
    assert reload_zones("4", "LocationID,Zone\n1,New") == [("New",)]


def test_every_record_is_loaded_or_quarantined(spark, lake, tmp_path):
    (tmp_path / "04.csv.gz").write_bytes(b"VendorID\n7")
    loaded, quarantined = ingest.ingest_with_quarantine(
        spark, "green", write_files(tmp_path, GREEN_FILES), lake
    )
    assert collect_sorted_rows(loaded.table.read(), "VendorID", "booking_fee") == [
        (1, None),
        (2, None),
        (3, "0.75"),
        (4, None),
    ]
    assert collect_sorted_rows(quarantined.table.read()) == [
        ("03.csv", 3, "5,much", "malformed", "tip_amount"),
        ("03.csv", 4, "6,1,1", "garbled", None),
        ("04.csv.gz", None, None, "damaged", None),
    ]
    assert (loaded.rows, quarantined.rows) == (4, 3)


def test_reconverting_file_overwrites_only_its_output(spark, lake, tmp_path):
    initial_files = {
        "a.csv.d/a.csv": "VendorID,fee\n1,x",
        "b.csv.gz": "VendorID\n2",
        "c.txt": "VendorID\n3",
    }
    convert.convert_csv(
        spark, "yellow", write_files(tmp_path / "1", initial_files), lake, "trips"
    )
    updated_files = {"b.csv.gz": "VendorID\n4", "a.csv.d/a.csv": "VendorID,fee\n5"}
    output_df = convert.convert_csv(
        spark, "yellow", write_files(tmp_path / "2", updated_files), lake, "trips"
    ).table.read()
    expected = [("a.csv.d/a.parquet", 1, "x"), ("b.parquet", 4, None)]
    assert collect_sorted_rows(output_df, "parquet_name", "VendorID", "fee") == expected


def test_reset_table_is_empty_and_accepts_appends(spark, lake):
    table = lake.table("trips")
    table.replace(spark.range(3))
    trips = spark.range(2).selectExpr("double(id) AS Miles", "'N' AS flag")
    reset_table(trips, table)
    assert collect_sorted_rows(describe_table(table)) == [
        (0, "Miles", "double", 0),
        (1, "flag", "string", 0),
    ]
    table.append(trips)
    assert collect_sorted_rows(table.read()) == [(0.0, "N"), (1.0, "N")]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_sanitized_column_names_do_not_collide_across_appends(
    spark, lake, tmp_path, order
):
    texts = ["LocationID,fee %\n1,percent", "LocationID,fee $,fee %\n2,dollars,percent"]
    for index in order:
        report = ingest.ingest_csv(
            spark,
            "zone",
            write_files(tmp_path / str(index), {"a.csv": texts[index]}),
            lake,
        )
    output_df = report.table.read()
    fees = [
        {value for (value,) in collect_sorted_rows(output_df, name)}
        for name in output_df.columns
        if name.startswith("fee")
    ]
    assert sorted(fees, key=len) == [{"percent"}, {None, "dollars"}]


def test_parquet_source_without_lines_schema_leaves_table_unchanged(
    spark, lake, folders
):
    lake.table("zones").replace(spark.range(5))
    with pytest.raises(SourceError, match="not a table of lines"):
        ingest.reload_table(
            spark,
            "zone",
            f"{folders['awkward']}/taxi_zone_lookup.parquet",
            lake,
            "zones",
        )
    assert lake.read("zones").count() == 5


def test_bulk_reconversion_batches_statements_and_clears_output_of_empty_files(
    spark, lake, tmp_path, statements
):
    files = {f"{number}/é.csv": f"LocationID\n{number}" for number in range(30)}
    convert.convert_csv(
        spark, "zone", write_files(tmp_path / "1", files), lake, "zones"
    )
    statements.clear()
    updated_source = write_files(tmp_path / "2", files | {"0/é.csv": "LocationID"})
    output_df = convert.convert_csv(
        spark, "zone", updated_source, lake, "zones"
    ).table.read()
    assert collect_sorted_rows(output_df, "LocationID") == list(zip(range(1, 30)))
    assert len(output_df.inputFiles()) == 30 and len(statements) == 4


def test_inferred_load_does_not_require_timestamp_columns(spark, lake, tmp_path):
    result = inferred.load_inferred(
        spark,
        write_files(tmp_path, {"a.csv": "at\n2021-01-01 00:00:00"}),
        lake,
        "rides",
    )
    assert collect_sorted_rows(result.report.table.read()) == [
        (0, "2021-01-01 00:00:00")
    ]

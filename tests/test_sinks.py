import math
import os
import sys
import time
from pathlib import Path

import pytest

from tests.support import reset_catalog, create_df, collect_sorted_rows
from tripyard.errors import SPARK_ERRORS, RunInProgressError, SettingsError, SourceError
from tripyard.sinks import catalog
from tripyard.sinks.lease import acquire_lease
from tripyard.sinks.snapshots import read_snapshot, write_snapshot


def create_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def test_new_session_discovers_lake_tables_from_files(spark, lake):
    lake.table("plain").append(create_df(spark, "id long", [(1,)]))
    lake.table("plain").append(create_df(spark, "id long, fee double", [(2, 0.5)]))
    lake.table("published", "raw").replace(spark.range(1))
    lake.partitioned_table("divided", "a", "b").replace(
        create_df(spark, "id long, a string, b string", [(1, "07", "")])
    )
    reset_catalog(lake)
    lake.table("plain").append(create_df(spark, "id long", [(3,)]))
    assert collect_sorted_rows(lake.read("plain"), "id", "fee") == [
        (1, None),
        (2, 0.5),
        (3, None),
    ]
    assert collect_sorted_rows(lake.read("published")) == [(0,)]
    assert collect_sorted_rows(lake.read("divided")) == [(1, "07", "")]
    with pytest.raises(SourceError, match="absent"):
        lake.read("absent")


def test_readers_have_snapshot_isolation(spark, lake):
    table = lake.table("trips")
    table.replace(spark.range(2))
    old_df = table.read()
    old_files = list_parquet_files(table.folder)
    table.replace(spark.range(5, 6))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(5,)],
    )
    assert [list_parquet_files(folder) for folder in table.superseded()] == [old_files]


def test_replace_partitions_overwrites_only_affected_partitions(spark, lake):
    table = lake.partitioned_table("trips", "month")
    table.replace(create_df(spark, "id long, month string", [(0, "gone")]))
    table.replace(
        create_df(spark, "id long, month string", [(1, "01"), (2, "a/b='c'")])
    )
    unchanged_files = {path for path in table.read().inputFiles() if "month=01" in path}
    table.replace_partitions(
        create_df(spark, "month string, id long", [("a/b='c'", 3), ("new", 4)])
    )
    expected = [(1, "01"), (3, "a/b='c'"), (4, "new")]
    assert collect_sorted_rows(table.read()) == expected
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())
    assert len(table.superseded()) == 2
    with pytest.raises(SourceError, match="in parts"):
        read_snapshot(spark, table.folder)
    reset_catalog(lake)
    assert collect_sorted_rows(lake.read("trips")) == expected


def test_open_recovers_write_interrupted_before_catalog_registration(
    spark, lake, monkeypatch
):
    table = lake.partitioned_table("trips", "month")
    table.replace(create_df(spark, "id long, month string", [(1, "01")]))
    updated_df = create_df(spark, "id long, month string", [(2, "01")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "register_external", lambda *_, **__: 1 / 0)
        table.replace_partitions(updated_df)
    assert collect_sorted_rows(table.read()) == [(1, "01")]
    assert collect_sorted_rows(table.open(updated_df.schema)) == [(2, "01")]


def test_append_uses_latest_snapshot_even_if_unregistered(spark, lake):
    table = lake.table("trips")
    table.replace(spark.range(1))
    write_snapshot(spark.range(1, 2), table.folder)
    table.append(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_replace_rejects_managed_table(spark, lake):
    lake.table("first").replace(spark.range(1))
    spark.range(3).write.saveAsTable(f"{lake.database}.managed")
    with pytest.raises(SettingsError, match="not an external table"):
        lake.table("managed").replace(spark.range(1))
    assert lake.read("managed").count() == 3


def test_drop_database_preserves_data_files(spark, lake):
    lake.table("trips").replace(spark.range(3))
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    assert lake.read("trips").count() == 3


def test_read_snapshot_ignores_incomplete_snapshots(spark, tmp_path):
    with pytest.raises(SourceError):
        read_snapshot(spark, str(tmp_path))
    write_snapshot(spark.range(2), str(tmp_path))
    with pytest.raises(SPARK_ERRORS):
        write_snapshot(create_failing_df(spark), str(tmp_path))
    assert collect_sorted_rows(read_snapshot(spark, str(tmp_path))) == [(0,), (1,)]


def test_active_lease_blocks_concurrent_runs_past_initial_ttl(spark, tmp_path):
    with acquire_lease(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), acquire_lease(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    with acquire_lease(spark, str(tmp_path), lease_seconds=2):
        pass
    assert not list((tmp_path / "_leases").iterdir())


def test_stale_lease_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lease = tmp_path / "_leases" / "killed"
    stale_lease.parent.mkdir()
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 600))
    with acquire_lease(spark, str(tmp_path)):
        pass
    assert stale_lease.exists()


@pytest.mark.parametrize("partition_by", [(), ("month",)])
def test_table_stays_readable_throughout_schema_change(
    spark, lake, monkeypatch, partition_by
):
    table = (
        lake.partitioned_table("trips", *partition_by)
        if partition_by
        else lake.table("trips")
    )
    table.replace(create_df(spark, "id long, month string", [(1, "01")]))
    observed_states, original_sql = set(), spark.sql

    def run_and_record_state(statement: str):
        result = original_sql(statement)
        observed_states.add(tuple(collect_sorted_rows(spark.table(table.name))))
        return result

    monkeypatch.setattr(spark, "sql", run_and_record_state)
    table.replace(
        create_df(spark, "fee double, month string", [(0.5, "02"), (1.5, "03")])
    )
    assert observed_states == {((1, "01"),), ((0.5, "02"), (1.5, "03"))}


def test_open_skips_registration_when_table_is_up_to_date(spark, lake, statements):
    df = create_df(spark, "id long, month string", [(1, "01")])
    lake.partitioned_table("trips", "month").replace_partitions(df)
    statements.clear()
    assert (
        collect_sorted_rows(lake.partitioned_table("trips", "month").open(df.schema))
        == [(1, "01")]
        and not statements
    )

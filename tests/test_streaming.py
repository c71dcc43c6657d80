"""Test that streaming results match batch results regardless of arrival order, restarts, crashes and new sessions."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    reset_catalog,
    collect_sorted_rows,
    run_sql,
    write_files,
)
from tripyard.datasets import GREEN, YELLOW
from tripyard.errors import SettingsError, SourceError
from tripyard.jobs.maintenance import load_initial_revisions
from tripyard.operators import joins
from tripyard.plans import streams as statements
from tripyard.plans.upkeep import CURRENT_MONTHS_SQL
from tripyard.sinks import lake as lake_module
from tripyard.sources.tables import REISSUES_SCHEMA, SCHEMAS, read_table, table_path
from tripyard.streaming import trips as streams
from tripyard.streaming.ingest import ingest_arrivals
from tripyard.streaming.runner import append_stream, read_parquet_stream


@pytest.fixture
def awkward(folders):
    return folders["awkward"]


@pytest.fixture
def crashing(monkeypatch):
    """Run a job and crash it after a batch's files are written, before the catalog or checkpoint is updated."""

    def run(job) -> None:
        original_write = lake_module.write_snapshot

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(lake_module, "write_snapshot", write_then_fail)
            job()

    return run


@pytest.fixture
def deliver(spark, lake, awkward, tmp_path, crashing):
    """Stream randomly ordered rows to a job in three files: one before a stop, two before a restart in a new session."""

    def run(job, *table_names: str, crash: bool = False) -> None:
        schema = SCHEMAS[table_names[0]]
        rows = pa.concat_tables(
            pq.read_table(table_path(awkward, name), columns=schema.names)
            for name in table_names
        )
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))

        def write_parts(*parts: int) -> None:
            for part in parts:
                pq.write_table(
                    rows.take(shuffled_indices[part::3]), tmp_path / f"{part}.parquet"
                )

        def run_stream() -> None:
            job(read_parquet_stream(spark, str(tmp_path), schema, max_files=1))

        write_parts(0)
        run_stream()
        write_parts(1, 2)
        if crash:
            crashing(run_stream)
        else:
            reset_catalog(lake)
        run_stream()
        reset_catalog(lake)
        run_stream()

    return run


@pytest.mark.parametrize("crash", [False, True])
def test_hourly_totals(lake, awkward, deliver, crash):
    def job(trips_df):
        streams.update_hourly_zone_totals(
            trips_df, YELLOW, lake.partitioned_table("totals", "pickup_month")
        )

    deliver(job, "yellow_tripdata", crash=crash)
    totals_df = lake.read("totals").drop("pickup_month")
    assert_same_rows(
        totals_df.toArrow(), run_sql(statements.HOURLY_ZONE_TOTALS_SQL, awkward)
    )


@pytest.mark.parametrize("crash", [False, True])
def test_max_tip_by_zone(lake, awkward, deliver, crash):
    deliver(
        lambda trips_df: streams.update_max_tip_by_zone(
            trips_df, GREEN, lake.table("tips")
        ),
        "green_tripdata",
        crash=crash,
    )
    assert_same_rows(
        lake.read("tips").toArrow(), run_sql(statements.MAX_TIP_BY_ZONE_SQL, awkward)
    )


@pytest.mark.parametrize("crash", [False, True])
def test_upserts_latest_revisions(spark, lake, awkward, deliver, crash):
    def get_table():
        return lake.partitioned_table("trips", "source_month", "load_batch")

    load_initial_revisions(read_table(spark, awkward, "green_tripdata"), get_table())
    deliver(
        lambda revisions_df: streams.upsert_latest_issues(revisions_df, get_table()),
        "green_reissues",
        crash=crash,
    )
    assert_same_rows(
        get_table().read().select(*REISSUES_SCHEMA.names).toArrow(),
        run_sql(CURRENT_MONTHS_SQL, awkward),
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_appends_labelled_trips(
    spark, lake, awkward, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    zones_df = read_table(spark, awkward, "taxi_zone_lookup")
    deliver(
        lambda trips_df: streams.append_labelled_trips(
            trips_df, zones_df, GREEN, lake.table("trips")
        ),
        "green_tripdata",
    )
    data_file = Path(lake.read("trips").inputFiles()[0].removeprefix("file://"))
    data_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        data_file.read_bytes()
    )
    reset_catalog(lake)
    assert_same_rows(
        lake.read("trips").toArrow(),
        run_sql(statements.LABELLED_GREEN_TRIPS_SQL, awkward),
    )


@pytest.mark.parametrize("crash", [False, True])
def test_deduplicates_trips(lake, awkward, deliver, crash):
    def job(trips_df):
        streams.append_deduplicated_trips(
            trips_df, GREEN, lake.partitioned_table("trips", "load_batch")
        )

    deliver(job, "green_tripdata", "green_reissues", crash=crash)
    distinct_df = lake.read("trips").drop("load_batch")
    assert_same_rows(
        distinct_df.toArrow(), run_sql(statements.DISTINCT_GREEN_TRIPS_SQL, awkward)
    )


def test_mixing_streaming_and_batch_appends_raises(spark, lake, tmp_path):
    lake.table("trips").replace(spark.range(1))
    with pytest.raises(SettingsError, match="batch job"):
        append_stream(
            read_parquet_stream(spark, str(tmp_path), GREEN.schema), lake.table("trips")
        )
    append_stream(
        read_parquet_stream(spark, str(tmp_path), GREEN.schema), lake.table("streamed")
    )
    with pytest.raises(SettingsError, match="commit log"):
        lake.table("streamed").append(spark.range(1))


def test_missing_source_path_raises(spark, lake, tmp_path):
    with pytest.raises(SourceError, match="absent"):
        read_parquet_stream(spark, str(tmp_path / "absent"), GREEN.schema)
    with pytest.raises(SourceError, match="absent"):
        ingest_arrivals(spark, "green", str(tmp_path / "absent"), lake)


def test_new_csv_files_are_ingested_exactly_once(
    spark, lake, tmp_path, crashing, caplog
):
    def ingest():
        return [
            report.rows
            for report in ingest_arrivals(
                spark, "yellow", str(tmp_path), lake, max_files=2
            )
        ]

    # The malformed file is synthetic test data.
    write_files(
        tmp_path, {"a b[1]%.csv": "VendorID\n1\n1", "bad.csv": "VendorID\n2\nx"}
    )
    assert ingest() == [2]
    write_files(tmp_path, {"late/b.csv.gz": "fee,VendorID\nx,3"})
    crashing(ingest)
    write_files(tmp_path, {"c.csv": "VendorID\n4"})
    assert ingest() == [1]
    reset_catalog(lake)
    assert ingest() == []
    assert collect_sorted_rows(
        lake.read("yellow_taxi_trips"), "VendorID", "file_name", "fee"
    ) == [
        (1, "a b[1]%.csv", None),
        (1, "a b[1]%.csv", None),
        (3, "late/b.csv.gz", "x"),
        (4, "c.csv", None),
    ]
    assert "refused bad.csv: line 3 has a malformed VendorID" in caplog.messages

"""Tests that maintenance jobs are idempotent and independent of delivery order."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from tripyard.datasets import GREEN, YELLOW
from tripyard.jobs import convert, maintenance, marts
from tripyard.jobs.loading import replace_rows
from tripyard.operators.duplicates import deduplicate_with_counts
from tripyard.plans import upkeep
from tripyard.sources.tables import REISSUES_SCHEMA, read_all_trips, read_table


@pytest.fixture
def green(spark, folders):
    return [
        read_table(spark, folders["awkward"], name)
        for name in ("green_tripdata", "green_reissues")
    ]


def test_merge_is_idempotent(lake, green):
    trips, revisions = green
    table = replace_rows(trips, lake.table("trips")).table
    n_inserted = maintenance.merge_new_trips(revisions, GREEN, table).count()
    assert (
        n_inserted > 0
        and maintenance.merge_new_trips(revisions, GREEN, table).isEmpty()
    )
    assert table.read().count() == trips.count() + n_inserted


def test_revision_upserts_are_idempotent_and_order_independent(lake, green, folders):
    trips, revisions = green
    table = lake.partitioned_table("trips", "source_month")
    maintenance.load_initial_revisions(trips, table)
    january_files = {path for path in table.read().inputFiles() if "=2022-01/" in path}
    for minute in (2, 3, 1, 2):
        last_report = maintenance.upsert_months(
            revisions.filter(f"minute(issued_at) = {minute}"), table
        )
    expected = run_sql(upkeep.CURRENT_MONTHS_SQL, folders["awkward"])
    assert_same_rows(table.read().select(*REISSUES_SCHEMA.names).toArrow(), expected)
    assert last_report.rows == 0
    assert january_files and january_files < set(table.read().inputFiles())


def test_compaction_writes_one_file_per_month(spark, data_dir):
    months = upkeep.parquet_consolidate(spark, data_dir).toArrow()
    assert_same_rows(
        months.drop_columns("files"), run_sql(upkeep.PICKUP_MONTHS_SQL, data_dir)
    )
    assert set(months["files"].to_pylist()) <= {1}


def test_compaction_bounds_file_size_and_count_for_skewed_month(
    spark, lake, folders, tmp_path
):
    trips = read_table(spark, folders["sf0.001"], "yellow_tripdata")
    duplicates = (
        trips.limit(1)
        .selectExpr("*", "explode(sequence(1, 5000)) AS copy")
        .drop("copy")
    )
    trips.union(duplicates).write.parquet(source := str(tmp_path / "trips"))
    output_df = convert.consolidate(
        spark, "yellow", source, lake, "trips", max_file_rows=500
    ).table.read()
    assert_same_rows(
        output_df.select(*YELLOW.monthly_schema.names).toArrow(),
        spark.read.parquet(source).toArrow(),
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in output_df.inputFiles()) <= 500
    )
    for n_trips, n_files in collect_sorted_rows(
        convert.describe_layout(output_df, "yellow"), "trips", "files"
    ):
        assert n_files <= 3 * math.ceil(n_trips / 500)


def test_deduplication_avoids_sort_aggregate(green):
    assert "SortAggregate" not in get_executed_plan(
        deduplicate_with_counts(green[0], GREEN.columns, "source_month")
    )


def test_clean_trips_uses_two_shuffles_and_no_joins(spark, folders):
    physical_plan = get_executed_plan(
        marts.clean_trips(read_all_trips(spark, folders["awkward"]))
    )
    assert physical_plan.count("Exchange") == 2 and "Join" not in physical_plan


def test_revision_split_across_batches_writes_each_row_once(spark, lake):
    def make_batch(day: int):
        return create_df(
            spark,
            REISSUES_SCHEMA,
            [{"source_month": "2022-01", "issued_at": datetime(2023, 1, day)}] * 3,
        )

    table = lake.partitioned_table("trips", "source_month", "load_batch")
    maintenance.load_initial_revisions(make_batch(1).drop("issued_at"), table)
    rows_written = [
        maintenance.write_revision_batch(make_batch(day), table, f"part{n}").rows
        for n, day in enumerate([1, 2, 2, 1, 2])
    ]
    assert rows_written == [3, 3, 3, 0, 3]
    assert (
        collect_sorted_rows(table.read(), "issued_at") == [(datetime(2023, 1, 2),)] * 9
    )

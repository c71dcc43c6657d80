"""Test report behaviour not covered by the SQL comparisons: errors, error bounds, limits and query plans."""

import math
from collections import Counter

import pytest

from tests.support import create_df, get_executed_plan, collect_sorted_rows, run_sql
from tripyard.datasets import YELLOW
from tripyard.errors import AmbiguousNameError
from tripyard.plans import basics, labels, quality, tips
from tripyard.plans.sql_parts import ALL_TRIPS, column_list_sql, columns_nan_to_null_sql
from tripyard.reports.quality import reconcile_months
from tripyard.reports.tips import max_tip_dropoffs

ZONES = [
    (1, "Harbor"),
    (2, "Market"),
    (3, None),
    (5, "Twin"),
    (5, "Twin"),
    (7, "Quiet"),
    (None, "Lost"),
]
TRIPS = [
    (1, 2, 9.0),
    (1, 3, 9.0),
    (1, 2, math.nan),
    (1, 99, 9.0),
    (2, 1, 9.0),
    (2, 3, 20.0),
    (7, 2, None),
    (None, 2, 9.0),
]


@pytest.fixture
def ask(spark):
    trips_df = create_df(
        spark, "PULocationID long, DOLocationID long, tip_amount double", TRIPS
    )
    zones_df = create_df(spark, "LocationID long, Zone string", ZONES)
    return lambda zone, **options: collect_sorted_rows(
        max_tip_dropoffs(trips_df, zones_df, zone, **options), "PULocationID", "Zone"
    )


def test_max_tip_matches_all_pickup_zones_unless_within_zone_is_set(ask):
    assert ask("Harbor") == [(None, "Market"), (1, None), (1, "Market"), (2, "Harbor")]
    assert ask("Harbor", within_zone=True) == [(1, None), (1, "Market")]


@pytest.mark.parametrize("zone", ["Quiet", "harbor", "Harbor ", "Lost", "O'Hare"])
def test_zone_without_tip_data_returns_no_rows(ask, zone):
    assert ask(zone) == []


def test_duplicate_zone_name_raises(ask):
    with pytest.raises(AmbiguousNameError, match="Twin"):
        ask("Twin")


@pytest.mark.parametrize(
    ("plan", "whole"),
    [
        (labels.trip_zone_labels, labels.labelled_trips_sql(YELLOW)),
        (basics.limit_rows, "FROM yellow_tripdata"),
    ],
    ids=["labels", "trips"],
)
def test_limit_returns_subset_of_full_result(spark, data_dir, plan, whole):
    limited_rows = Counter(map(repr, plan(spark, data_dir).toArrow().to_pylist()))
    all_rows = Counter(map(repr, run_sql(whole, data_dir).to_pylist()))
    assert limited_rows <= all_rows and limited_rows.total() == min(
        100, all_rows.total()
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_sql = f"""WITH {ALL_TRIPS} SELECT service, source_month, list_sort(list(total_amount)) AS amounts
                  FROM all_trips WHERE isfinite(total_amount) GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted_rows(quality.approx_amount_quantiles(spark, data_dir))
    for (*key, trip_count, p50, p90, p99), group in zip(
        actual, run_sql(amounts_sql, data_dir).to_pylist(), strict=True
    ):
        assert (key, trip_count) == (
            [group["service"], group["source_month"]],
            len(group["amounts"]),
        )
        for probability, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [
                index + 1
                for index, amount in enumerate(group["amounts"])
                if amount == estimate
            ]
            assert (
                min(abs(rank - probability * trip_count) for rank in ranks)
                <= trip_count / 1000 + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT source_month, count(*) AS n_rows, count(DISTINCT ({column_list_sql(YELLOW)})) AS trips,
               count(DISTINCT (PULocationID, DOLocationID))
                   FILTER (PULocationID IS NOT NULL AND DOLocationID IS NOT NULL) AS routes
        FROM (SELECT source_month, {columns_nan_to_null_sql(YELLOW)} FROM yellow_tripdata)
        GROUP BY ROLLUP (source_month) ORDER BY source_month NULLS FIRST"""
    assert collect_sorted_rows(quality.approx_distinct_trips(spark, data_dir)) == [
        (
            row["source_month"],
            row["n_rows"],
            *(
                pytest.approx(row[column], rel=0.05, abs=2)
                for column in ("trips", "routes")
            ),
        )
        for row in run_sql(exact_counts_sql, data_dir).to_pylist()
    ]


def test_reconciliation_detects_swapped_values_but_ignores_row_order_nan_vs_null_and_signed_zero(
    spark,
):
    def create_trips_df(*rows):
        return create_df(
            spark, "source_month string, extra double, mta_tax double", rows
        )

    loaded_df = create_trips_df(
        ("a", 0.0, math.nan), ("a", 1.0, 1.0), ("b", 0.5, None), ("c", 1.0, 1.0)
    )
    source_df = create_trips_df(
        ("a", 1.0, 1.0), ("a", -0.0, None), ("b", None, 0.5), ("d", 1.0, 1.0)
    )
    assert collect_sorted_rows(reconcile_months(loaded_df, source_df, YELLOW)) == [
        ("a", 2, 2, "same"),
        ("b", 1, 1, "changed"),
        ("c", 1, 0, "extra"),
        ("d", 0, 1, "missing"),
    ]


@pytest.mark.parametrize(
    "plan",
    [
        labels.trip_zone_labels,
        tips.max_tip_dropoffs,
        tips.window_max,
        basics.lookup_join,
    ],
)
def test_common_queries_do_not_shuffle_trips(spark, folders, plan):
    physical_plan = get_executed_plan(plan(spark, folders["sf0.001"]))
    assert "hashpartitioning" not in physical_plan and "Window" not in physical_plan


def test_zone_filter_and_projection_are_pushed_down(spark, folders):
    physical_plan = get_executed_plan(basics.global_max(spark, folders["awkward"]))
    assert "EqualTo(PULocationID,1)" in physical_plan
    assert "ReadSchema: struct<PULocationID:bigint,tip_amount:double>" in physical_plan

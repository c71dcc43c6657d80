"""Test reports on small synthetic datasets against manually calculated results."""

import math
from datetime import date, datetime

import pytest

from tests.awkward_tables import write_tables
from tests.support import collect_sorted_rows
from tripyard.datasets import GREEN, YELLOW, Dataset
from tripyard.plans import activity, loads, quality, tips, upkeep
from tripyard.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(
        spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
    )


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2022, 3, day, hour)


def make_trip(dataset: Dataset, route=(1, 2), start=None, end=None, **columns) -> dict:
    base_columns = {
        "PULocationID": route[0],
        "DOLocationID": route[1],
        dataset.pickup: start,
        dataset.dropoff: end,
    }
    return {"source_month": "2022-03", **base_columns, **columns}


def test_max_tip_matches_trips_from_any_zone_once_per_dropoff_lookup_row(run):
    route_tips = [
        ((1, 2), 9.0),
        ((1, 3), 9.0),
        ((1, 2), math.nan),
        ((None, 3), 9.0),
        ((2, 3), 9.0),
        ((2, 99), 20.0),
    ]
    trips = [
        make_trip(GREEN, route, tip_amount=tip)
        for route, tip in [*route_tips, ((4, 2), None)]
    ]
    zones = [{"LocationID": zone} for zone in (2, 2, 3)]
    result_df = run(
        tips.max_tip_matches_all_zones, green_tripdata=trips, taxi_zone_lookup=zones
    )
    assert collect_sorted_rows(result_df) == [(1, 9.0, 5, 3, 2), (2, 20.0, 0, 0, 0)]


def test_concurrent_trips_span_midnight_and_exclude_dropoff_time(run):
    intervals = [
        (march_datetime(1, 8), march_datetime(1, 10)),
        (march_datetime(1, 10), march_datetime(1, 12)),
        (march_datetime(1, 23), march_datetime(3, 5)),
    ]
    intervals += [
        (march_datetime(1, 9), march_datetime(1, 9)),
        (march_datetime(1, 9), None),
    ]
    yellow = [make_trip(YELLOW, (1, 2), *interval) for interval in intervals]
    green = [make_trip(GREEN, (1, 2), march_datetime(3, 4), march_datetime(3, 6))] * 2
    result_df = run(
        activity.peak_concurrent_trips, yellow_tripdata=yellow, green_tripdata=green
    )
    assert collect_sorted_rows(result_df) == [
        (date(2022, 3, 1), 3, 1, march_datetime(1, 8)),
        (date(2022, 3, 3), 2, 3, march_datetime(3, 4)),
    ]


def test_each_charge_matches_at_most_one_reversal(run):
    totals = [10.0, -10.0, -10.0, 7.0, 7.0, -7.0, -3.0, 5.0, 0.0, -math.inf]
    result_df = run(
        quality.reversal_matching,
        yellow_tripdata=[make_trip(YELLOW, total_amount=total) for total in totals],
    )
    expected = [(3.0, 0, 1, 1), (7.0, 2, 1, 0), (10.0, 1, 2, 1)]
    assert (
        collect_sorted_rows(result_df, "amount", "charges", "reversals", "unmatched")
        == expected
    )


def test_diff_uses_latest_revision_and_emits_two_rows_per_correction(run):
    loaded_trips = [
        make_trip(GREEN, tip_amount=tip) for tip in (1.0, 2.0, math.nan)
    ] + [make_trip(GREEN, source_month="2022-04")]
    revised_tips = [
        (march_datetime(20), 8.0),
        (march_datetime(21), 1.0),
        (march_datetime(21), 1.0),
        (march_datetime(21), 2.5),
        (march_datetime(21), None),
    ]
    revisions = [
        make_trip(GREEN, issued_at=issued_at, tip_amount=tip)
        for issued_at, tip in revised_tips
    ]
    revisions.append(
        make_trip(
            GREEN, source_month="2023-01", issued_at=march_datetime(1), tip_amount=4.0
        )
    )
    result_df = run(
        upkeep.reissue_diff, green_tripdata=loaded_trips, green_reissues=revisions
    )
    assert collect_sorted_rows(
        result_df, "source_month", "tip_amount", "copies_before", "copies_after"
    ) == [
        ("2022-03", 1.0, 1, 2),
        ("2022-03", 2.0, 1, 0),
        ("2022-03", 2.5, 0, 1),
        ("2023-01", 4.0, 0, 1),
    ]


def test_borough_totals_count_trips_once_per_grouping_set_using_min_borough(run):
    zones = [
        {"LocationID": zone, "Borough": borough}
        for zone, borough in [(1, "North"), (1, "East"), (2, None)]
    ]
    yellow = [
        make_trip(YELLOW, (1, 2), total_amount=10.0),
        make_trip(YELLOW, (1, 1), total_amount=math.nan),
    ]
    green = [make_trip(GREEN, (1, None), total_amount=2.5)]
    result_df = run(
        activity.borough_flow_totals,
        yellow_tripdata=yellow,
        green_tripdata=green,
        taxi_zone_lookup=zones,
    )
    assert collect_sorted_rows(result_df) == [
        ("all", None, None, 3, 1, 12.5),
        ("dropoff", None, "(none)", 2, 1, 12.5),
        ("dropoff", None, "East", 1, 0, None),
        ("pair", "East", "(none)", 2, 1, 12.5),
        ("pair", "East", "East", 1, 0, None),
        ("pickup", "East", None, 3, 1, 12.5),
    ]


def test_weekly_trend_uses_date_range_not_row_offsets(run):
    trip_values = [
        (march_datetime(1, 23), march_datetime(2), 3.0),
        (march_datetime(1, 5), march_datetime(1, 6), math.inf),
        (march_datetime(7), None, None),
        (march_datetime(8), march_datetime(8, 1), 1.0),
    ]
    yellow = [
        make_trip(YELLOW, (1, 2), start, end, trip_distance=miles)
        for start, end, miles in [*trip_values, (None, march_datetime(1), 9)]
    ]
    result_df = run(
        activity.daily_trip_summary,
        yellow_tripdata=yellow,
        green_tripdata=[make_trip(GREEN, start=march_datetime(8))],
    )
    assert collect_sorted_rows(result_df) == [
        ("green", date(2022, 3, 8), 1, 0, None, 1, 0),
        ("yellow", date(2022, 3, 1), 2, 1, 3.0, 2, 0),
        ("yellow", date(2022, 3, 7), 1, 0, None, 3, 0),
        ("yellow", date(2022, 3, 8), 1, 1, 1.0, 2, 2),
    ]


def test_zone_history_closes_versions_on_label_change_or_removal_and_skips_invalid_files(
    run,
):
    snapshots = {
        "2022-03-02": ["1,N,Harbor", "2,S,Quay", "2,S,Market", "NA,W,Lost"],
        "2022-03-04": ["1,N,Harbor"],
        "2022-03-05": ['1,N,"Garbled'],
        "2022-03-06": ["1,NA,Port", "2,S,Market"],
        "2022-02-30": ["1,N,No such day"],
    }
    lines = [
        {
            "file_name": f"{day}/taxi_zone_lookup.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for day, records in snapshots.items()
        for line_no, text in enumerate(["LocationID,Borough,Zone", *records], 1)
    ]
    intervals = [
        (march_datetime(1, 23), march_datetime(2)),
        (march_datetime(3, 23), march_datetime(4)),
        (march_datetime(5, 23), march_datetime(6)),
        (march_datetime(6), None),
    ]
    trips = [make_trip(YELLOW, (1, 2), *interval) for interval in intervals]
    assert collect_sorted_rows(
        run(loads.zone_history_job, zone_csv_lines=lines, yellow_tripdata=trips)
    ) == [
        (1, date(2022, 3, 2), date(2022, 3, 6), "N/Harbor", 2, 0),
        (1, date(2022, 3, 6), None, "/Port", 1, 0),
        (2, date(2022, 3, 2), date(2022, 3, 4), "S/Market", 0, 1),
        (2, date(2022, 3, 6), None, "S/Market", 0, 1),
    ]

"""Tests for models using reference solutions, holdout accuracy and injected anomalies."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from tripyard.datasets import YELLOW
from tripyard.models import anomalies, duration, forecast, rhythms, tariff, tipping
from tripyard.plans import models
from tripyard.plans.sql_parts import ALL_TRIPS, TRIP_SECONDS
from tripyard.sources.tables import read_all_trips, read_table, standardize_trip_columns

RIDES_SQL = f"""WITH {ALL_TRIPS} SELECT *, {TRIP_SECONDS} / 60 AS minutes FROM all_trips
            WHERE minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100"""
NOON = datetime(2022, 6, 1, 12)


def create_yellow_trips_df(spark, rows: list[dict]):
    return standardize_trip_columns(
        create_df(spark, YELLOW.monthly_schema, rows), YELLOW
    )


def make_ride(miles: float, minutes: float, start: datetime = NOON, **columns) -> dict:
    timestamps = {
        YELLOW.pickup: start,
        YELLOW.dropoff: start + timedelta(minutes=minutes),
    }
    return {
        "RatecodeID": 1,
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_distance": miles,
        **timestamps,
        **columns,
    }


@pytest.fixture
def delivered(spark, folders):
    return standardize_trip_columns(
        read_table(spark, folders["sf0.01"], "yellow_tripdata"), YELLOW
    )


def test_tariffs_match_numpy_least_squares(spark, data_dir):
    rides = run_sql(
        f"{RIDES_SQL} AND RatecodeID = 1 AND fare_amount > 0 AND fare_amount <= 1000",
        data_dir,
    ).to_pandas()
    expected = []
    for service, group in rides.groupby("service"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group["trip_distance"], group["minutes"]]
        )
        coefficients, rss, *_ = np.linalg.lstsq(design_matrix, group["fare_amount"])
        expected.append(
            (
                service,
                len(group),
                *map(pytest.approx, [*coefficients, np.sqrt(rss[0] / len(group))]),
            )
        )
    assert collect_sorted_rows(models.fare_regression(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "rides",
    [[(1, 5), (2, 7)], [(0.1, 3), (0.2, 6), (0.7, 21)], [(0.1, 3), (0.1, 6), (0.1, 8)]],
)
def test_rank_deficient_tariff_fit_returns_nulls(spark, rides):
    trips = create_yellow_trips_df(
        spark,
        [
            make_ride(miles, minutes, fare_amount=3 + minutes)
            for miles, minutes in rides
        ],
    )
    assert collect_sorted_rows(tariff.fit_tariffs(trips)) == [
        ("yellow", len(rides), None, None, None, None)
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_duration_model_outperforms_median_baseline(spark, folders, size):
    rides = run_sql(
        f"{RIDES_SQL} AND service = 'yellow' AND PULocationID + DOLocationID IS NOT NULL",
        folders[size],
    )
    training_set = rides.to_pandas().query("pickup_datetime < '2022-11-01'")
    predictions = models.trip_duration_model(spark, folders[size]).toPandas()
    assert len(predictions) == len(rides) - len(training_set)
    mae = (
        (predictions["actual_minutes"] - predictions["predicted_minutes"]).abs().mean()
    )
    assert (
        mae
        < 0.5
        * (predictions["actual_minutes"] - training_set["minutes"].median())
        .abs()
        .mean()
    )


def test_tip_classifier_meets_auc_and_calibration_thresholds(spark, folders):
    predictions = models.generous_tip_classifier(spark, folders["sf0.01"]).toPandas()
    n_positive = predictions["generous"].sum()
    positive_ranks = predictions["probability"].rank()[predictions["generous"]]
    assert (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(predictions) - n_positive)
    ) > 0.75
    assert predictions["probability"].between(0, 1).all()
    assert predictions["probability"].mean() == pytest.approx(
        predictions["generous"].mean(), abs=0.03
    )


def test_models_trained_on_one_trip_handle_unseen_categories_and_nulls(spark):
    payment = {"payment_type": 1, "fare_amount": 8.0, "tip_amount": 2.0}
    outlier = {
        **payment,
        "PULocationID": -(2**63),
        "RatecodeID": None,
        "fare_amount": 1e300,
    }
    trips = create_yellow_trips_df(
        spark,
        [
            make_ride(2, 10, **payment),
            make_ride(100, 60, datetime(2031, 1, 1), **outlier),
        ],
    )
    assert duration.backtest_durations(
        trips, date(2022, 11, 1)
    ).first().predicted_minutes == pytest.approx(10)
    assert tipping.backtest_tipping(trips, date(2022, 11, 1)).first().probability == 1
    assert duration.backtest_durations(trips, date(2000, 1, 1)).isEmpty()
    assert tipping.backtest_tipping(trips, date(2000, 1, 1)).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_zones_are_assigned_to_nearest_centroid_with_low_inertia(spark, folders, size):
    counts_sql = """SELECT PULocationID, hour(tpep_pickup_datetime) AS hour, count(*) AS trips FROM yellow_tripdata
                WHERE PULocationID IS NOT NULL AND hour IS NOT NULL GROUP BY ALL"""
    hourly = (
        run_sql(counts_sql, folders[size])
        .to_pandas()
        .pivot(index="PULocationID", columns="hour", values="trips")
    )
    hourly = hourly.fillna(0)[hourly.sum(axis=1) >= 50]
    profiles = hourly.div(hourly.sum(axis=1), axis=0)
    zones = (
        models.zone_demand_clusters(spark, folders[size])
        .toPandas()
        .set_index("PULocationID")
        .sort_index()
    )
    centroids = profiles.groupby(zones["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(zones["trips"]) == list(hourly.sum(axis=1))
    assert list(centroids.index) == [
        members.index.min() for _, members in zones.groupby("cluster_id")
    ]
    assert len(centroids) == 4
    assert zones["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (zones["distance"] ** 2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    pickups = [(1, 8, 50), (2, 8, 70), (3, 22, 50), (4, 3, 49)]
    rows = [
        make_ride(1, 5, NOON.replace(hour=hour), PULocationID=zone)
        for zone, hour, n in pickups
        for _ in range(n)
    ]
    assert collect_sorted_rows(
        rhythms.cluster_zones(create_yellow_trips_df(spark, rows))
    ) == [(1, 50, 1, 0), (2, 70, 1, 0), (3, 50, 3, 0)]


def test_five_distinct_profiles_produce_four_clusters(spark):
    rows = [
        make_ride(1, 5, NOON.replace(hour=min(zone, 4)), PULocationID=zone)
        for zone in range(9)
        for _ in range(50)
    ]
    zones = rhythms.cluster_zones(create_yellow_trips_df(spark, rows))
    assert zones.select("cluster_id").distinct().count() == 4


def test_forecast_outperforms_zone_mean_baseline(spark, folders):
    baseline_sql = """SELECT PULocationID, count(*) / 334 AS mean FROM yellow_tripdata WHERE PULocationID IS NOT NULL
                 AND tpep_pickup_datetime >= '2022-01-01' AND tpep_pickup_datetime < '2022-12-01' GROUP BY ALL"""
    actuals_sql = """SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
                  FROM yellow_tripdata GROUP BY ALL"""
    means, counts = (
        run_sql(sql, folders["sf0.1"]).to_pandas()
        for sql in (baseline_sql, actuals_sql)
    )
    forecasts = (
        models.zone_demand_forecast(spark, folders["sf0.1"])
        .toPandas()
        .merge(means)
        .merge(counts, how="left")
    )
    assert (
        len(forecasts) == 31 * len(means)
        and (forecasts["actual_trips"] == forecasts["trips"].fillna(0)).all()
    )
    assert (forecasts["forecast_trips"] >= 0).all()
    squared_error = (
        (forecasts["actual_trips"] - forecasts["forecast_trips"]) ** 2
    ).sum()
    assert (
        squared_error
        < 0.65 * ((forecasts["actual_trips"] - forecasts["mean"]) ** 2).sum()
    )


def test_forecast_has_no_data_leakage(delivered):
    def collect_forecasts(trips):
        forecasts = forecast.forecast_pickups(
            trips, date(2022, 1, 1), date(2022, 11, 30), 31
        )
        return collect_sorted_rows(forecasts.drop("actual_trips"))

    assert collect_forecasts(delivered) == collect_forecasts(
        delivered.where("month(pickup_datetime) < 12")
    )


@pytest.mark.parametrize(
    "rarity",
    [{}, {"DOLocationID": 7777}, {"RatecodeID": 6}],
    ids=["usual", "route", "rate"],
)
def test_injected_anomalies_score_high_with_expected_reason(spark, folders, rarity):
    trips = read_all_trips(spark, folders["sf0.01"])
    top_route = (
        trips.groupBy("PULocationID", "DOLocationID")
        .count()
        .orderBy("count", ascending=False)
        .first()
    )
    baseline_trip = (
        anomalies.score_trips(trips)
        .where(
            f"PULocationID = {top_route[0]} AND DOLocationID = {top_route[1]} AND payment_type = 1 AND RatecodeID = 1"
        )
        .dropna(
            subset=[
                "dropoff_datetime",
                "trip_distance",
                "fare_amount",
                "tip_amount",
                "total_amount",
            ]
        )
        .orderBy("anomaly_score")
        .select(*trips.columns)
        .first()
        .asDict()
    )
    null_fields = dict.fromkeys(["dropoff_datetime", "fare_amount", "total_amount"])
    overrides_by_reason = {
        "distance_for_route": {"trip_distance": 60.0, **null_fields},
        "duration_for_distance": {
            "dropoff_datetime": baseline_trip["pickup_datetime"] + timedelta(hours=9)
        },
        "fare_for_distance": {
            name: baseline_trip[name] + 150 for name in ("fare_amount", "total_amount")
        },
        "tip_for_fare": {
            name: baseline_trip[name] + 900 for name in ("tip_amount", "total_amount")
        },
        "total_for_charges": {"total_amount": baseline_trip["total_amount"] + 400},
    }
    injected_rows = [
        baseline_trip | rarity | overrides | {"source_month": reason}
        for reason, overrides in overrides_by_reason.items()
    ]
    scores = (
        anomalies.score_trips(
            trips.union(create_df(spark, trips.schema, injected_rows))
        )
        .toArrow()
        .to_pandas()
    )
    injected_scores = scores[scores["source_month"].isin(overrides_by_reason)]
    assert (
        len(scores) == trips.count() + len(overrides_by_reason)
        and np.isfinite(scores["anomaly_score"]).all()
    )
    assert list(injected_scores["main_reason"]) == list(injected_scores["source_month"])
    assert injected_scores["anomaly_score"].min() > max(
        6, scores["anomaly_score"].quantile(0.95)
    )


def test_edge_case_trips_get_finite_anomaly_scores(spark, folders):
    scores = (
        models.trip_anomaly_scores(spark, folders["awkward"])
        .select("anomaly_score")
        .toPandas()
    )
    assert len(scores) == read_all_trips(spark, folders["awkward"]).count()
    assert np.isfinite(scores["anomaly_score"]).all()

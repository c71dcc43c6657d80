"""Plans that fit models on the stored year of trips. Predictive models use the final months as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import ROUTE_COLUMNS, YELLOW
from tripyard.models import anomalies, duration, forecast, rhythms, tariff, tipping
from tripyard.sources.tables import read_all_trips, read_table, standardize_trip_columns

HOLDOUT_START = date(2022, 11, 1)

_TRIP_KEY = [f"pickup_datetime AS {YELLOW.pickup}", *ROUTE_COLUMNS]


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_trip_columns(
        read_table(spark, data_dir, "yellow_tripdata"), YELLOW
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's standard tariff by regression on its trips."""
    return tariff.fit_tariffs(read_all_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual durations in minutes for yellow trips on or after ``cutoff``."""
    predictions = duration.backtest_durations(
        _read_yellow_trips(spark, data_dir), cutoff
    )
    return predictions.selectExpr(
        *_TRIP_KEY, "trip_distance", "actual_minutes", "predicted_minutes"
    )


def generous_tip_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the generous-tip probability and actual label for card-paid yellow trips on or after ``cutoff``."""
    scored = tipping.backtest_tipping(_read_yellow_trips(spark, data_dir), cutoff)
    return scored.selectExpr(*_TRIP_KEY, "fare_amount", "generous", "probability")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group yellow pickup zones into four clusters by daily demand profile."""
    return rhythms.cluster_zones(_read_yellow_trips(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Forecast daily yellow pickups per zone for December, training on January through November."""
    return forecast.forecast_pickups(
        _read_yellow_trips(spark, data_dir), date(year, 1, 1), date(year, 11, 30), 31
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every yellow and green trip with its anomaly score and the main reason for that score."""
    trip_columns = [
        "service",
        "source_month",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
    ]
    measure_columns = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    scored = anomalies.score_trips(read_all_trips(spark, data_dir))
    return scored.select(
        *trip_columns, *measure_columns, "anomaly_score", "main_reason"
    )

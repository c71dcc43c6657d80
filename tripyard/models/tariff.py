"""Estimation of the standard tariff from trips billed at the standard rate."""

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.functions.trips import TRIP_MINUTES, is_plausible_ride

STANDARD_RATE = 1
MAX_FARE = 1000

# Relative tolerance: a smaller fraction of a variance is treated as floating-point error.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` for each service by least squares, and report the ``rmse``.

    With two predictors the fit has a closed form in means and covariances, so one aggregation covers
    all services. The results are null where there is no unique solution.
    """
    moments_df = (
        trips.selectExpr("*", f"{TRIP_MINUTES} AS minutes")
        .filter(
            f"RatecodeID = {STANDARD_RATE} AND fare_amount > 0 AND fare_amount <= {MAX_FARE}"
        )
        .filter(is_plausible_ride("minutes"))
        .groupBy("service")
        .agg(
            *aliased_columns(
                trips="count(*)",
                both_vary="min(trip_distance) < max(trip_distance) AND min(minutes) < max(minutes)",
                mean_miles="avg(trip_distance)",
                mean_minutes="avg(minutes)",
                mean_fare="avg(fare_amount)",
                var_miles="var_pop(trip_distance)",
                var_minutes="var_pop(minutes)",
                var_fare="var_pop(fare_amount)",
                miles_minutes="covar_pop(trip_distance, minutes)",
                miles_fare="covar_pop(trip_distance, fare_amount)",
                minutes_fare="covar_pop(minutes, fare_amount)",
            )
        )
    )
    has_unique_solution = f"trips > 2 AND both_vary AND determinant > {_EPSILON} * var_miles * var_minutes"
    return (
        moments_df.selectExpr(
            "*",
            "var_miles * var_minutes - miles_minutes * miles_minutes AS determinant",
        )
        .selectExpr("*", f"if({has_unique_solution}, determinant, NULL) AS divisor")
        .selectExpr(
            "*",
            "(miles_fare * var_minutes - minutes_fare * miles_minutes) / divisor AS per_mile",
            "(minutes_fare * var_miles - miles_fare * miles_minutes) / divisor AS per_minute",
        )
        .selectExpr(
            "*",
            "var_fare - per_mile * miles_fare - per_minute * minutes_fare AS unexplained",
        )
        .selectExpr(
            "service",
            "trips",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
            "per_mile",
            "per_minute",
            f"sqrt(if(unexplained < {_EPSILON} * var_fare, 0, unexplained)) AS rmse",
        )
    )

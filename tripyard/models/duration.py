"""Trip duration prediction from features available at booking time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tripyard.functions import trips as trip
from tripyard.functions.sql import aliased_columns
from tripyard.models.features import ZONE_SLOTS, Features, LinearModel
from tripyard.workspace import materialize_with_metrics

FEATURES = Features(
    numeric={
        "log_miles": "ln(trip_distance + 0.1)",
        "log_miles_squared": "pow(ln(trip_distance + 0.1), 2)",
    },
    categorical={
        "traffic_hour": (trip.TRAFFIC_HOUR, trip.TRAFFIC_HOURS),
        "pickup_zone": ("PULocationID", ZONE_SLOTS),
        "dropoff_zone": ("DOLocationID", ZONE_SLOTS),
    },
)

# L2 regularization strength, as a pseudo-count of trips. Shrinks zone and hour coefficients towards zero.
PRIOR_TRIPS = 3


def filter_valid_rides(trips: DataFrame) -> DataFrame:
    """Return the plausible rides that have a route, adding ``actual_minutes``."""
    durations_df = trips.selectExpr("*", f"{trip.TRIP_MINUTES} AS actual_minutes")
    return durations_df.filter(
        f"{trip.HAS_ROUTE} AND {trip.is_plausible_ride('actual_minutes')}"
    )


def fit_durations(rides: DataFrame) -> LinearModel | None:
    """Regress log minutes on distance, hour and both zones, giving multiplicative effects. Return None if no rides.

    Rides are pre-aggregated by hour, zones and distance bucket, so the size of the training set
    depends on the city and not on the number of trips.
    """
    mean_exprs = {name: f"avg({name})" for name in FEATURES.numeric}
    train_df, metrics = materialize_with_metrics(
        FEATURES.add_to(rides)
        .groupBy(
            *FEATURES.categorical,
            *aliased_columns(distance_band="floor(2 * log_miles)"),
        )
        .agg(
            *aliased_columns(
                rides="count(*)", label="avg(ln(actual_minutes))", **mean_exprs
            )
        ),
        rides="sum(rides)",
    )
    if not metrics["rides"]:
        return None
    regression = LinearRegression(
        weightCol="rides",
        solver="normal",
        standardization=False,
        regParam=PRIOR_TRIPS / metrics["rides"],
    )
    return FEATURES.fit(regression, train_df)


def predict_durations(model: LinearModel, rides: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the range of plausible ride durations."""
    minutes_expr = f"least(greatest(exp(linear_score), {trip.MIN_RIDE_MINUTES}), {trip.MAX_RIDE_MINUTES})"
    return model.add_score(rides).select(
        *rides.columns, *aliased_columns(predicted_minutes=minutes_expr)
    )


def backtest_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on rides picked up before ``cutoff`` and predict durations for the rest."""
    rides = filter_valid_rides(trips)
    model = fit_durations(rides.filter(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'"))
    test_df = rides.filter(f"pickup_datetime >= TIMESTAMP_NTZ '{cutoff}'")
    if model is None:
        return test_df.limit(0).selectExpr("*", "double(NULL) AS predicted_minutes")
    return predict_durations(model, test_df)

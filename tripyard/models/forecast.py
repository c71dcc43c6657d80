"""Daily pickup forecasts for each zone, based on its level and weekly seasonality."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.workspace import materialize

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 180

# A zone's own weekday factor outweighs the citywide prior once it is based on about this many trips.
PRIOR_TRIPS = 30

# Weights are integers, so sums do not depend on the order in which tasks finish.
_FULL_WEIGHT = 1000

_WEEKDAYS = range(7)


def forecast_pickups(
    trips: DataFrame, first_day: date, last_day: date, horizon_days: int
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon_days``, alongside ``actual_trips``.

    A forecast is the zone's recency-weighted daily mean times a weekday factor. For low-volume zones
    that factor is shrunk towards the citywide one. Days without trips count as zero.
    """
    forecast_end = last_day + timedelta(horizon_days)
    daily_df = materialize(
        trips.filter(
            f"PULocationID IS NOT NULL AND date(pickup_datetime) BETWEEN '{first_day}' AND '{forecast_end}'"
        )
        .groupBy("PULocationID", *aliased_columns(pickup_date="date(pickup_datetime)"))
        .agg(*aliased_columns(actual_trips="count(*)"))
    )
    ages = range((last_day - first_day).days + 1)
    weights = [
        max(1, round(_FULL_WEIGHT / 2 ** (age / HALF_LIFE_DAYS))) for age in ages
    ]
    weekday_weights = [
        sum(weights[(last_day.weekday() - weekday) % 7 :: 7]) for weekday in _WEEKDAYS
    ]
    history_df = daily_df.filter(f"pickup_date <= '{last_day}'").selectExpr(
        "*",
        f"actual_trips * {_array(weights)}[datediff(DATE '{last_day}', pickup_date)] AS weighted",
    )
    level_expr = f"sum(weighted) / {sum(weekday_weights)}"
    weekday_totals_expr = _array(
        f"sum(if(weekday(pickup_date) = {weekday}, weighted, 0))"
        for weekday in _WEEKDAYS
    )
    stats_expr = f"struct({level_expr} AS level, {weekday_totals_expr} AS by_weekday)"

    def build_weekday_factor(stats_col: str, prior_factor: str) -> str:
        prior_weight = PRIOR_TRIPS * _FULL_WEIGHT
        observed = f"{stats_col}.by_weekday[weekday(pickup_date)]"
        expected = (
            f"{stats_col}.level * {_array(weekday_weights)}[weekday(pickup_date)]"
        )
        return f"(({observed} + {prior_weight} * {prior_factor}) / ({expected} + {prior_weight}))"

    return (
        history_df.groupBy("PULocationID")
        .agg(*aliased_columns(zone=stats_expr))
        .withColumn("city", history_df.selectExpr(stats_expr).scalar())
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{last_day + timedelta(1)}', DATE '{forecast_end}')) AS pickup_date",
        )
        .join(daily_df, ["PULocationID", "pickup_date"], "left")
        .selectExpr(
            "PULocationID",
            "pickup_date",
            "coalesce(actual_trips, 0) AS actual_trips",
            f"zone.level * {build_weekday_factor('zone', build_weekday_factor('city', '1'))} AS forecast_trips",
        )
    )


def _array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"

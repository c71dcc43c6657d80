"""Demand time series. Trips are pre-aggregated, so window functions run over time buckets, not individual trips."""

from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.functions.trips import TRIP_MINUTES, is_plausible_ride
from tripyard.functions.values import finite_or_null
from tripyard.functions.wallclock import iso_weekday


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Compute trip counts, same-day drop-offs, maximum distance and the weekly trend per service and day."""
    service_window = "PARTITION BY service ORDER BY unix_date(pickup_date)"
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("service", *aliased_columns(pickup_date="date(pickup_datetime)"))
        .agg(
            *aliased_columns(
                trips="count(*)",
                same_day_trips="count_if(date(dropoff_datetime) = date(pickup_datetime))",
                longest_distance=f"max({finite_or_null('trip_distance')})",
            )
        )
        .select(
            "*",
            *aliased_columns(
                trips_7_days=f"sum(trips) OVER ({service_window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)",
                trips_week_before=f"sum(trips) OVER ({service_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)",
            ),
        )
        .fillna(0, ["trips_week_before"])
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Count trips by service, weekday and hour, with the mean duration and average speed of plausible rides."""
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .selectExpr("*", f"{TRIP_MINUTES} AS minutes")
        .selectExpr("*", f"{is_plausible_ride('minutes')} AS timed")
        .groupBy(
            "service",
            *aliased_columns(
                pickup_weekday=iso_weekday("pickup_datetime"),
                pickup_hour="hour(pickup_datetime)",
            ),
        )
        .agg(
            *aliased_columns(
                trips="count(*)",
                timed_trips="count_if(timed)",
                mean_minutes="avg(if(timed, minutes, NULL))",
                miles_per_hour="60 * sum(if(timed, trip_distance, NULL)) / sum(if(timed, minutes, NULL))",
            )
        )
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow per zone and day."""
    endpoints_expr = "stack(2, PULocationID, date(pickup_datetime), false, DOLocationID, date(dropoff_datetime), true)"
    return (
        trips.selectExpr(f"{endpoints_expr} AS (LocationID, flow_date, arrives)")
        .filter("LocationID IS NOT NULL AND flow_date IS NOT NULL")
        .groupBy("LocationID", "flow_date")
        .agg(
            *aliased_columns(
                departures="count_if(NOT arrives)", arrivals="count_if(arrives)"
            )
        )
        .selectExpr("*", "arrivals - departures AS net_flow")
        .selectExpr(
            "*",
            "sum(net_flow) OVER (PARTITION BY LocationID ORDER BY flow_date) AS running_net_flow",
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips, measured at pickups, and when it was first reached.

    Concurrency is a running total of pickups minus drop-offs. To avoid a global sort of all timestamps,
    each minute is aggregated to its net change and local peak, and minutes are rolled up into days.
    Only the daily rows, 365 a year, are sorted globally.
    """
    deltas = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (peak_at, step)"
        )
        .groupBy("peak_at")
        .agg(*aliased_columns(trips="count_if(step = 1)", change="sum(step)"))
        .select(
            "*",
            *aliased_columns(
                peak="if(trips > 0, change, NULL)",
                pickup_date="date(peak_at)",
                minute="1440L * unix_date(date(peak_at)) + 60 * hour(peak_at) + minute(peak_at)",
            ),
        )
    )
    by_minute = _merge_consecutive_spans(
        deltas, within=["minute", "pickup_date"], order="peak_at"
    )
    by_day = _merge_consecutive_spans(by_minute, within=["pickup_date"], order="minute")
    peak_trips_expr = (
        "sum(change) OVER (ORDER BY pickup_date) - change + peak AS peak_trips"
    )
    return by_day.selectExpr("pickup_date", "trips", peak_trips_expr, "peak_at").filter(
        "trips > 0"
    )


def _merge_consecutive_spans(
    spans: DataFrame, within: list[str], order: str
) -> DataFrame:
    """Roll up consecutive time spans into longer ones. A span's ``peak`` is relative to the running total at its start."""
    start_level_expr = (
        f"sum(change) OVER (PARTITION BY {', '.join(within)} ORDER BY {order}) - change"
    )
    first_peak_at_expr = "min(if(level IS NULL, NULL, struct(-level, peak_at))).peak_at"
    return (
        spans.selectExpr("*", f"{start_level_expr} + peak AS level")
        .groupBy(*within)
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                change="sum(change)",
                peak="max(level)",
                peak_at=first_peak_at_expr,
            )
        )
    )

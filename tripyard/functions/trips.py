"""Trip-level expressions over the column names shared by the yellow and green services."""

from tripyard.functions.wallclock import iso_weekday, minutes_between, seconds_between

MIN_RIDE_MINUTES = 1
MAX_RIDE_MINUTES = 180
MAX_RIDE_MILES = 100

TRIP_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")
TRIP_MINUTES = minutes_between("pickup_datetime", "dropoff_datetime")
HAS_ROUTE = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"

# The pickup hour, 0 to 23 on weekdays and 24 to 47 on weekends.
TRAFFIC_HOUR = (
    f"hour(pickup_datetime) + if({iso_weekday('pickup_datetime')} > 5, 24, 0)"
)
TRAFFIC_HOURS = 48


def is_plausible_ride(minutes: str) -> str:
    """Check that trip duration and distance are within plausible bounds. Null and NaN never pass."""
    return (
        f"({minutes} BETWEEN {MIN_RIDE_MINUTES} AND {MAX_RIDE_MINUTES}"
        f" AND trip_distance > 0 AND trip_distance <= {MAX_RIDE_MILES})"
    )

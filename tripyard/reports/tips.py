"""Maximum tips and tip rates by zone."""

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS, Dataset
from tripyard.functions.sql import aliased_columns
from tripyard.functions.values import is_finite, null_if_nan
from tripyard.operators.extremes import (
    filter_by_max_of,
    lookup_key_by_name,
    filter_by_group_max,
    with_global_max,
)
from tripyard.operators.joins import Lookup, join_lookup, join_roles


def filter_by_pickup_zone(trips: DataFrame, zones: DataFrame, zone: str) -> DataFrame:
    """Return the trips whose pickup zone name exactly matches ``zone``. A duplicate name in the lookup is an error."""
    return trips.filter(
        trips["PULocationID"] == lookup_key_by_name(zones, "LocationID", "Zone", zone)
    )


def with_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the drop-off ``Zone`` column. An unmatched id drops the trip and a duplicate lookup key duplicates it."""
    return join_roles(
        trips, Lookup.stored(zones), "LocationID", "Zone", {"DOLocationID": "Zone"}
    )


def max_tip_dropoffs(
    trips: DataFrame, zones: DataFrame, zone: str, within_zone: bool = False
) -> DataFrame:
    """Return every trip whose tip equals the maximum among pickups in ``zone``, with its drop-off zone.

    Trips from any pickup zone can match, unless ``within_zone`` restricts them to ``zone``. Ties are kept.
    """
    tips = trips.select("tip_amount", *ROUTE_COLUMNS)
    zone_tips = filter_by_pickup_zone(tips, zones, zone)
    max_tip_trips = filter_by_max_of(
        zone_tips if within_zone else tips, zone_tips, "tip_amount"
    )
    return with_dropoff_zone(max_tip_trips, zones).select(
        "tip_amount", "Zone", *ROUTE_COLUMNS
    )


def tips_with_zone_max(
    trips: DataFrame, zones: DataFrame, zone: str, dataset: Dataset
) -> DataFrame:
    """Return each trip picked up in ``zone``, with that zone's maximum tip as ``max_tip``."""
    tips = trips.select(
        dataset.pickup,
        *ROUTE_COLUMNS,
        *aliased_columns(tip_amount=null_if_nan("tip_amount")),
    )
    return with_global_max(
        filter_by_pickup_zone(tips, zones, zone), "tip_amount", "max_tip"
    )


def max_tip_dropoffs_all_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips with the maximum tip per service and pickup zone, with their drop-off zones. Ties are kept."""
    tips = (
        _filter_valid_tips(trips)
        .filter("PULocationID IS NOT NULL")
        .select("service", "tip_amount", *ROUTE_COLUMNS)
    )
    max_tip_trips = filter_by_group_max(tips, ["service", "PULocationID"], "tip_amount")
    return with_dropoff_zone(max_tip_trips, zones).select(
        "service", "tip_amount", "Zone", *ROUTE_COLUMNS
    )


def max_tip_matches_all_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows and distinct drop-off zones that :func:`max_tip_dropoffs` would return for each pickup zone.

    Zones can share the same maximum tip, so matches are counted once per tip amount instead of once per zone.
    """
    tips = _filter_valid_tips(trips).selectExpr("tip_amount AS max_tip", *ROUTE_COLUMNS)
    zone_max_tips = Lookup.computed(
        tips.filter("PULocationID IS NOT NULL")
        .groupBy("PULocationID")
        .agg(*aliased_columns(max_tip="max(max_tip)"))
    )
    lookup_counts = Lookup.stored(zones).narrowed(
        lambda df: df.groupBy(*aliased_columns(DOLocationID="LocationID")).agg(
            *aliased_columns(listed="count(*)")
        )
    )
    by_route = (
        join_lookup(tips, zone_max_tips, ["max_tip"], "semi")
        .groupBy("max_tip", *ROUTE_COLUMNS)
        .agg(*aliased_columns(trips="count(*)"))
    )
    matches = join_lookup(by_route, lookup_counts, ["DOLocationID"])
    global_counts = matches.groupBy("max_tip").agg(
        *aliased_columns(
            n_matches="sum(trips * listed)",
            dropoff_zones="count(DISTINCT DOLocationID)",
        )
    )
    in_zone_counts = matches.groupBy("max_tip", "PULocationID").agg(
        *aliased_columns(n_matches_in_zone="sum(trips * listed)")
    )
    count_columns = ["n_matches", "n_matches_in_zone", "dropoff_zones"]
    return (
        zone_max_tips.frame.join(global_counts, "max_tip", "left")
        .join(in_zone_counts, ["max_tip", "PULocationID"], "left")
        .select("PULocationID", "max_tip", *count_columns)
        .fillna(0, count_columns)
    )


def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    """Compute tip frequency, amounts and rate per service, pickup zone and payment type, excluding reversals."""
    return (
        trips.filter(
            f"{is_finite('fare_amount')} AND fare_amount > 0 AND {is_finite('tip_amount')} AND tip_amount >= 0"
        )
        .groupBy("service", "PULocationID", "payment_type")
        .agg(
            *aliased_columns(
                trips="count(*)",
                tipped_trips="count_if(tip_amount > 0)",
                mean_tip="avg(tip_amount)",
                max_tip="max(tip_amount)",
                tip_rate="sum(tip_amount) / sum(fare_amount)",
            )
        )
    )


def _filter_valid_tips(trips: DataFrame) -> DataFrame:
    return trips.filter("tip_amount IS NOT NULL AND NOT isnan(tip_amount)")

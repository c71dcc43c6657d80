"""Revenue by zone and borough. The zone lookup only adds labels here; it never drops or duplicates a trip."""

from pyspark.sql import DataFrame

from tripyard.datasets import ROUTE_COLUMNS
from tripyard.functions.sql import aliased_columns
from tripyard.functions.values import finite_or_null, sum_money
from tripyard.functions.wallclock import month_start
from tripyard.operators.joins import Lookup, join_roles
from tripyard.reports.labels import deduplicate_zones

NO_BOROUGH = "(none)"


def monthly_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, fares, tips and totals per service, actual pickup month and pickup zone. Amounts are net of reversals."""
    sum_exprs = {
        column: sum_money(column)
        for column in ("fare_amount", "tip_amount", "total_amount")
    }
    grouped = trips.groupBy(
        "service",
        *aliased_columns(pickup_month=month_start("pickup_datetime")),
        "PULocationID",
    )
    totals = grouped.agg(*aliased_columns(trips="count(*)", **sum_exprs))
    zone_lookup = Lookup.stored(zones).narrowed(
        lambda df: deduplicate_zones(df, Zone="Zone")
    )
    labelled = join_roles(
        totals,
        zone_lookup,
        "LocationID",
        "Zone",
        {"PULocationID": "pickup_zone"},
        "left",
    )
    return labelled.select(
        "service", "pickup_month", "PULocationID", "pickup_zone", "trips", *sum_exprs
    )


def borough_flow_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per borough pair, with subtotals by origin and by destination and a grand total.

    Trips are pre-aggregated by route, so the lookup joins and the four grouping sets process routes instead of trips.
    """
    route_totals = trips.groupBy(*ROUTE_COLUMNS).agg(
        *aliased_columns(
            trips="count(*)",
            green_trips="count_if(service = 'green')",
            billed=f"sum({finite_or_null('total_amount')})",
        )
    )
    borough_lookup = Lookup.stored(zones).narrowed(
        lambda df: deduplicate_zones(df, Borough="Borough")
    )
    roles = {"PULocationID": "pickup_borough", "DOLocationID": "dropoff_borough"}
    return (
        join_roles(route_totals, borough_lookup, "LocationID", "Borough", roles, "left")
        .fillna(NO_BOROUGH, list(roles.values()))
        .cube(*roles.values())
        .agg(
            *aliased_columns(
                breakdown="array('pair', 'pickup', 'dropoff', 'all')[grouping_id()]",
                trips="sum(trips)",
                green_trips="sum(green_trips)",
                total_amount="round(sum(billed), 2)",
            )
        )
        .select("breakdown", *roles.values(), "trips", "green_trips", "total_amount")
    )

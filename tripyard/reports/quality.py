"""Data quality audits. The load jobs do not filter rows, so invalid records are reported here."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tripyard.datasets import CHARGE_COLUMNS, ROUTE_COLUMNS, Dataset
from tripyard.functions.sql import literal, aliased_columns, quote_identifier
from tripyard.functions.values import (
    finite_or_null,
    is_finite,
    row_hash,
    normalize_floats,
)
from tripyard.functions.wallclock import month_label, month_start
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.unions import conform_to_schema

# Maps each rule name to a predicate that is true when a trip violates the rule.
TRIP_RULES = {
    "missing_time": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
    "missing_zone": "PULocationID IS NULL OR DOLocationID IS NULL",
    "not_after_pickup": "dropoff_datetime <= pickup_datetime",
    "over_a_day": "dropoff_datetime - pickup_datetime > INTERVAL 24 HOURS",
    "no_passengers": "passenger_count <= 0",
    "no_distance": "trip_distance <= 0",
    "negative_total": "total_amount < 0",
}
VIOLATES_ANY_RULE = " OR ".join(TRIP_RULES.values())

AMOUNT_TOLERANCE = "0.005D"

# The billed total minus the sum of the itemised charges; null if the total is null or not finite.
BILLING_DISCREPANCY = f"{finite_or_null('total_amount')} - ({' + '.join(f'coalesce({finite_or_null(charge)}, 0)' for charge in CHARGE_COLUMNS)})"


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute row counts, exact distinct count, min, max and mean of every numeric column per source month.

    Pre-aggregating by value avoids skew by spreading a large month's distinct count across all tasks.
    """
    numeric_columns = [
        column.name
        for column in trips.schema
        if isinstance(column.dataType, NumericType)
    ]
    value_exprs = ", ".join(
        f"double({quote_identifier(name)})" for name in numeric_columns
    )
    return (
        trips.selectExpr(
            "source_month", f"posexplode(array({value_exprs})) AS (column_no, value)"
        )
        .groupBy("source_month", "column_no", "value")
        .agg(*aliased_columns(times="count(*)"))
        .selectExpr("*", f"{finite_or_null('value')} AS number")
        .groupBy(
            "source_month",
            *aliased_columns(
                column_name=f"array({', '.join(map(literal, numeric_columns))})[column_no]"
            ),
        )
        .agg(
            *aliased_columns(
                n_rows="sum(times)",
                n_null="sum(if(value IS NULL, times, 0))",
                n_not_finite="sum(if(value IS NOT NULL AND number IS NULL, times, 0))",
                n_distinct="count(number)",
                min_value="min(number)",
                max_value="max(number)",
                mean_value="sum(number * times) / sum(if(number IS NULL, NULL, times))",
            )
        )
    )


def trip_rule_audit(trips: DataFrame) -> DataFrame:
    """Count the trips that violate each of ``TRIP_RULES``, and those that violate any, per service and source month."""
    rules = {**TRIP_RULES, "any_rule": VIOLATES_ANY_RULE}
    count_exprs = {name: f"count_if({predicate})" for name, predicate in rules.items()}
    return trips.groupBy("service", "source_month").agg(
        *aliased_columns(trips="count(*)", **count_exprs)
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Count each source month's trips by actual pickup month, to detect late-arriving data and meter clock errors."""
    timing_expr = """CASE
        WHEN month IS NULL THEN 'undated'
        WHEN pickup_month = source_month THEN 'in_month'
        WHEN pickup_month < source_month THEN 'late'
        ELSE 'future'
    END"""
    return (
        trips.groupBy(
            "service",
            "source_month",
            *aliased_columns(month=month_start("pickup_datetime")),
        )
        .agg(*aliased_columns(trips="count(*)"))
        .selectExpr("*", f"{month_label('month')} AS pickup_month")
        .selectExpr(
            "service",
            "source_month",
            "pickup_month",
            f"{timing_expr} AS timing",
            "trips",
            "trips / sum(trips) OVER (PARTITION BY service, source_month) AS share",
        )
    )


def reconcile_fare_totals(trips: DataFrame) -> DataFrame:
    """Report how often and by how much the billed total differs from the summed charges, per source month and vendor.

    ``surcharge_twice`` counts the mismatches explained by the congestion surcharge being double-counted in ``extra``.
    """
    is_mismatch = f"abs(gap) > {AMOUNT_TOLERANCE}"
    return (
        trips.select(
            "source_month",
            "VendorID",
            *aliased_columns(
                gap=BILLING_DISCREPANCY,
                surcharge=finite_or_null("congestion_surcharge"),
            ),
        )
        .groupBy("source_month", "VendorID")
        .agg(
            *aliased_columns(
                trips="count(*)",
                checked="count(gap)",
                mismatched=f"count_if({is_mismatch})",
                surcharge_twice=f"count_if({is_mismatch} AND abs(gap + surcharge) <= {AMOUNT_TOLERANCE})",
                gap_amount=f"sum(if({is_mismatch}, abs(gap), 0))",
            )
        )
    )


def reconcile_months(
    loaded: DataFrame, source: DataFrame, dataset: Dataset
) -> DataFrame:
    """Compare a table with its source, marking each ``source_month`` as ``same``, ``changed``, ``missing`` or ``extra``.

    Each side is aggregated to a row count and a sum of row hashes per month, both independent of
    row order. No trip rows are shuffled, so this is cheap enough to run after every load.
    """

    def compute_monthly_checksums(trips: DataFrame, prefix: str) -> DataFrame:
        checksum_expr = f"sum(CAST({row_hash(dataset.columns)} AS DECIMAL(28, 0)))"
        by_month = normalize_floats(
            conform_to_schema(trips, dataset.monthly_schema)
        ).groupBy("source_month")
        return by_month.agg(
            *aliased_columns(
                **{f"{prefix}_trips": "count(*)", f"{prefix}_checksum": checksum_expr}
            )
        )

    status_expr = """CASE
        WHEN loaded_trips IS NULL THEN 'missing'
        WHEN source_trips IS NULL THEN 'extra'
        WHEN loaded_trips = source_trips AND loaded_checksum = source_checksum THEN 'same'
        ELSE 'changed'
    END"""
    joined = compute_monthly_checksums(loaded, "loaded").join(
        compute_monthly_checksums(source, "source"), "source_month", "full"
    )
    return joined.select(
        "source_month",
        "loaded_trips",
        "source_trips",
        *aliased_columns(status=status_expr),
    ).fillna(0)


def match_reversals(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each reversed charge with its charge and reversal counts; ``unmatched`` counts reversals with no original.

    Reversals are rare. If their hashes are small enough to broadcast, a semi join filters the trips before the shuffle.
    Grouping uses the actual key columns, so hash collisions do not affect the result.
    """
    charge_key_columns = [
        "VendorID",
        dataset.pickup,
        dataset.dropoff,
        *ROUTE_COLUMNS,
        "amount",
    ]
    transactions = (
        trips.filter(f"{is_finite('total_amount')} AND total_amount <> 0")
        .selectExpr("*", "abs(total_amount) AS amount")
        .selectExpr(
            *charge_key_columns,
            "total_amount",
            f"xxhash64({', '.join(charge_key_columns)}) AS charge_hash",
        )
    )
    reversal_hashes = Lookup.computed(
        transactions.filter("total_amount < 0").select("charge_hash").distinct()
    )
    if reversal_hashes.fits_broadcast:
        transactions = join_lookup(
            transactions, reversal_hashes, ["charge_hash"], "semi"
        )
    return (
        transactions.groupBy(*charge_key_columns)
        .agg(
            *aliased_columns(
                charges="count_if(total_amount > 0)",
                reversals="count_if(total_amount < 0)",
            )
        )
        .filter("reversals > 0")
        .selectExpr("*", "greatest(reversals - charges, 0) AS unmatched")
    )

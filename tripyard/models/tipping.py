"""Prediction of generous tips, defined as at least 25% of the fare."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tripyard.functions.sql import aliased_columns
from tripyard.functions.trips import TRAFFIC_HOUR, TRAFFIC_HOURS
from tripyard.functions.values import is_finite
from tripyard.models.features import ZONE_SLOTS, Features, LinearModel
from tripyard.workspace import materialize_with_metrics

CARD_PAYMENT = 1

_FARE_BUCKET = "floor(4 * ln(greatest(fare_amount, 1)))"

FEATURES = Features(
    numeric={"log_fare": f"{_FARE_BUCKET} / 4 - 2.5D"},
    categorical={
        "fare_band": (_FARE_BUCKET, 25),
        "traffic_hour": (TRAFFIC_HOUR, TRAFFIC_HOURS),
        "pickup_zone": ("PULocationID", ZONE_SLOTS),
        "vendor": ("VendorID", 10),
        "rate": ("RatecodeID", 10),
    },
)

# L2 regularization strength, which keeps rare zones and codes from getting extreme coefficients.
PRIOR_STRENGTH = 2

# The solver stops once the relative improvement in loss falls below this, with no practical iteration limit.
SOLVER_TOLERANCE = 1e-3


def label_card_payments(trips: DataFrame) -> DataFrame:
    """Return valid card payments with a ``generous`` label. Cash trips are excluded as their tips are not recorded."""
    return trips.filter(
        f"payment_type = {CARD_PAYMENT} AND pickup_datetime IS NOT NULL"
        f" AND {is_finite('fare_amount')} AND fare_amount > 0 AND {is_finite('tip_amount')} AND tip_amount >= 0"
    ).selectExpr("*", "4 * tip_amount >= fare_amount AS generous")


def fit_tipping(payments: DataFrame) -> LinearModel | None:
    """Fit a logistic regression on fare, hour, pickup zone, vendor and rate. Return None if there are no payments.

    Payments are pre-aggregated by features and label, so the trips are scanned once and the
    solver iterates over the counts.
    """
    train_df, metrics = materialize_with_metrics(
        FEATURES.add_to(payments)
        .groupBy(
            *FEATURES.categorical,
            *FEATURES.numeric,
            *aliased_columns(label="double(generous)"),
        )
        .agg(*aliased_columns(payments="count(*)")),
        payments="sum(payments)",
    )
    if not metrics["payments"]:
        return None
    regression = LogisticRegression(
        family="binomial",
        weightCol="payments",
        standardization=False,
        regParam=PRIOR_STRENGTH / metrics["payments"],
        tol=SOLVER_TOLERANCE,
        maxIter=2**31 - 1,
    )
    return FEATURES.fit(regression, train_df)


def predict_tipping(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip."""
    return model.add_score(trips).select(
        *trips.columns, *aliased_columns(probability="1 / (1 + exp(-linear_score))")
    )


def backtest_tipping(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on card-paid trips picked up before ``cutoff`` and score the rest."""
    payments = label_card_payments(trips)
    model = fit_tipping(payments.filter(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'"))
    test_df = payments.filter(f"pickup_datetime >= TIMESTAMP_NTZ '{cutoff}'")
    if model is None:
        return test_df.limit(0).selectExpr("*", "double(NULL) AS probability")
    return predict_tipping(model, test_df)

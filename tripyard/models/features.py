"""Linear models over trip columns, trained with Spark ML and scored as SQL expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.sql import aliased_columns

# Exceeds the number of zones in the city, so known zones never share a category index.
ZONE_SLOTS = 300


@dataclass(frozen=True)
class Features:
    """Features as named SQL expressions: ``numeric`` ones, and integer ``categorical`` ones with their cardinality.

    An in-range code is its own category index. Nulls get one extra index and out-of-range codes share another.
    This avoids an indexing pass over the data, and an unknown code never gets a known code's coefficient.
    """

    numeric: Mapping[str, str]
    categorical: Mapping[str, tuple[str, int]]

    def add_to(self, trips: DataFrame) -> DataFrame:
        index_cols = [
            F.expr(
                f"int(coalesce(if(({expr}) NOT BETWEEN 0 AND {size - 1}, {size + 1}, {expr}), {size}))"
            ).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 2}}
            )
            for name, (expr, size) in self.categorical.items()
        ]
        return trips.select("*", *aliased_columns(**self.numeric), *index_cols)

    def fit(self, estimator: Estimator, train_df: DataFrame) -> "LinearModel":
        """Fit a Spark ML linear estimator on ``train_df``, which must already contain the feature columns."""
        one_hot_cols = [f"{name}_indicator" for name in self.categorical]
        encoder = OneHotEncoder(
            inputCols=list(self.categorical), outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *one_hot_cols], outputCol="features"
        )
        model = (
            Pipeline(stages=[encoder, assembler, estimator]).fit(train_df).stages[-1]
        )
        coefficients = iter(model.coefficients.toArray().tolist())
        slopes = {name: next(coefficients) for name in self.numeric}
        effects = {
            name: list(islice(coefficients, size + 2))
            for name, (_, size) in self.categorical.items()
        }
        return LinearModel(self, model.intercept, slopes, effects)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with a coefficient per numeric feature (``slopes``) and per category (``effects``)."""

    features: Features
    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[str, Sequence[float]]

    def add_score(self, trips: DataFrame) -> DataFrame:
        """Add ``linear_score`` as a plain SQL expression, which supports codegen and builds no feature vectors."""
        terms = [f"double('{self.intercept}')"]
        terms += [f"{slope}D * {name}" for name, slope in self.slopes.items()]
        terms += [
            f"array({', '.join(f'{e}D' for e in effects)})[{name}]"
            for name, effects in self.effects.items()
        ]
        return self.features.add_to(trips).select(
            *trips.columns, *aliased_columns(linear_score=" + ".join(terms))
        )

"""Linear models that are fitted by MLlib on pre-aggregated rows and scored as native column expressions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize

# CountVectorizer treats vocabSize as an upper bound. This is the largest value it accepts.
_MAX_CATEGORY_VALUES = 2**31 - 1


@dataclass(frozen=True)
class AdditiveModel:
    """Linear model: score = intercept + sum(categorical weights) + sum(slope * numeric feature).

    Null or unseen categorical values contribute zero. All fields are JSON-serializable.
    """

    intercept: float = 0.0
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    slopes: dict[str, float] = field(default_factory=dict)

    def score(self, df: DataFrame) -> Column:
        """Return the score expression for `df`. It runs in codegen and avoids MLlib's per-row feature vectors."""
        dtypes = dict(df.dtypes)
        terms = [
            F.zeroifnull(
                F.try_element_at(_map_literal(weights, dtypes[name]), F.col(name))
            )
            for name, weights in self.weights.items()
        ]
        return sum(
            terms + [F.col(name) * slope for name, slope in self.slopes.items()],
            F.lit(self.intercept),
        )


def fit_additive_model(
    training_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    prior_trips: float,
) -> AdditiveModel | None:
    """Fit `label` on pre-aggregated rows weighted by `trips`. Return None if there are no trips.

    Trips are weighted equally, and every categorical value gets a coefficient.
    The estimator iterates over the aggregates only, so trips are scanned once. The ridge penalty is roughly
    equivalent to `prior_trips` trips, so regularization weakens as the training set grows.
    """
    training_df = materialize(training_df)
    total_trips = training_df.agg(F.sum("trips")).first()[0]
    if not total_trips:
        return None

    tokens = F.array_compact(
        F.array(
            *(
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in categorical_cols
            )
        )
    )
    stages = [
        CountVectorizer(
            inputCol="values", outputCol="indicators", vocabSize=_MAX_CATEGORY_VALUES
        ),
        VectorAssembler(inputCols=[*numeric_cols, "indicators"], outputCol="features"),
        estimator.setParams(
            weightCol="trips", regParam=prior_trips / total_trips, standardization=False
        ),
    ]
    vectorizer, _, model = (
        Pipeline(stages=stages).fit(training_df.withColumn("values", tokens)).stages
    )

    coefficients = model.coefficients.toArray().tolist()
    weights = {name: {} for name in categorical_cols}
    for term, weight in zip(
        vectorizer.vocabulary, coefficients[len(numeric_cols) :], strict=True
    ):
        name, _, value = term.partition("=")
        weights[name][value] = weight
    return AdditiveModel(
        model.intercept, weights, dict(zip(numeric_cols, coefficients))
    )


def _map_literal(weights: dict[str, float], key_type: str) -> Column:
    entries = json.dumps(
        [{"key": key, "value": weight} for key, weight in weights.items()]
    )
    parsed = F.from_json(F.lit(entries), "array<struct<key: string, value: double>>")
    return F.map_from_entries(
        parsed.cast(f"array<struct<key: {key_type}, value: double>>")
    )

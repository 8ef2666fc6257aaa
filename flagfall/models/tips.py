"""Predict whether a trip paid by card is tipped. Cash trips are excluded because cash tips aren't recorded."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.measures import log_band, pickup_hour
from flagfall.models.additive import AdditiveModel, fit_additive_model
from flagfall.operators.fact import ROUTE
from flagfall.schemas import CARD_PAYMENT

# Zones determine boroughs, so boroughs add no grouping cardinality. They provide a baseline for zones with few trips.
_CATEGORIES = [
    "vendor_id",
    *ROUTE,
    "pu_borough",
    "do_borough",
    "pickup_hour",
    "fare_band",
]


def card_trips(fact: DataFrame) -> DataFrame:
    """Filter to card-paid trips with a positive fare and a non-null tip amount, and add the `tipped` label."""
    tip = F.col("tip_amount")
    paid_by_card = (F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0)
    return fact.filter(paid_by_card & tip.isNotNull()).withColumn("tipped", tip > 0)


def fit_tip_model(labelled_trips: DataFrame) -> AdditiveModel:
    """Fit a logistic regression on the output of `card_trips`, using vendor, zones, hour and fare band.

    All features are categorical, so trips with the same features and label are aggregated into one weighted row.
    With no training data, the model predicts a probability of 0.5.
    """
    training_df = (
        _with_features(labelled_trips)
        .groupBy(*_CATEGORIES, F.col("tipped").cast("double").alias("label"))
        .agg(F.count("*").alias("trips"))
    )
    estimator = LogisticRegression(family="binomial", tol=1e-4)
    return (
        fit_additive_model(training_df, _CATEGORIES, [], estimator, prior_trips=3)
        or AdditiveModel()
    )


def predict_tips(model: AdditiveModel, fact: DataFrame) -> DataFrame:
    """Add `tip_probability`. Neither the tip nor the total amount is used as a feature."""
    trips = _with_features(fact)
    return trips.select(
        *fact.columns, (1 / (1 + F.exp(-model.score(trips)))).alias("tip_probability")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*", pickup_hour(), log_band(F.col("fare_amount"), 1).alias("fare_band")
    )

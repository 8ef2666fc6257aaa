"""Compute trip anomaly scores to detect data errors that fixed validation rules miss.

This is a histogram-based outlier score (Goldstein and Dengel, 2012) with conditional histograms. Each
feature is scored within a peer group of similar trips, so a 60 dollar fare is normal for an airport
trip but an outlier for a one-mile trip. Histograms need no training and are robust to extreme values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import join_lookup, materialize
from flagfall.functions.fingerprints import fingerprint
from flagfall.functions.measures import log_band, trip_minutes
from flagfall.operators.fact import ROUTE, with_zone_attributes
from flagfall.schemas import CARD_PAYMENT

# Maps each signal to the binned feature to score and the columns that define its peer group.
_SIGNALS = {
    "route": ("do_borough", ["pu_borough"]),
    "distance": ("distance_band", ["pu_borough", "do_borough"]),
    "detour": ("distance_band", ROUTE),
    "duration": ("duration_band", ["distance_band"]),
    "fare": ("fare_band", ["distance_band", "duration_band"]),
    "tip": ("tip_band", ["fare_band", "paid_by_card"]),
}

_BANDS_PER_DOUBLING = 2


def score_trips(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every valid trip with its per-signal scores, their Euclidean norm, and the highest-scoring signal.

    A signal's score is ln(count of the most frequent bin / count of the trip's bin) within the peer
    group: 0 is typical, and 7 is about a thousand times rarer. Null features and unknown zones are
    treated as separate values, so every trip gets a score.

    One scan builds all histograms and a second joins the scores back; trips aren't shuffled.
    """
    features = {
        "distance": F.col("trip_distance"),
        "duration": F.col("trip_minutes"),
        "fare": F.col("fare_amount"),
        "tip": F.col("tip_amount"),
    }
    trips = (
        with_zone_attributes(valid, zones, ["borough"], how="left")
        .withColumns(
            {
                "trip_minutes": trip_minutes(),
                "paid_by_card": F.col("payment_type") == CARD_PAYMENT,
            }
        )
        .withColumns(
            {
                f"{name}_band": log_band(value, _BANDS_PER_DOUBLING)
                for name, value in features.items()
            }
        )
    )

    bin_keys = {
        signal: fingerprint([*peer_cols, feature])
        for signal, (feature, peer_cols) in _SIGNALS.items()
    }
    bin_structs = [
        F.struct(
            F.lit(signal).alias("signal"),
            fingerprint(peer_cols).alias("peers"),
            bin_keys[signal].alias("cell"),
        )
        for signal, (_, peer_cols) in _SIGNALS.items()
    ]
    max_bin_count = F.max("count").over(Window.partitionBy("signal", "peers"))
    bin_scores = materialize(
        trips.select(F.inline(F.array(*bin_structs)))
        .groupBy("signal", "peers", "cell")
        .count()
        .select("signal", "cell", F.log(max_bin_count / F.col("count")).alias("score"))
    )

    score_cols = {signal: f"{signal}_score" for signal in _SIGNALS}
    for signal, bin_key in bin_keys.items():
        lookup = bin_scores.filter(F.col("signal") == signal).select(
            "cell", F.col("score").alias(score_cols[signal])
        )
        trips = join_lookup(trips.withColumn("cell", bin_key), lookup, ["cell"], "left")

    max_score = F.greatest(*score_cols.values())
    main_signal = F.coalesce(
        *(
            F.when(F.col(name) == max_score, signal)
            for signal, name in score_cols.items()
        )
    )
    return trips.select(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        "trip_minutes",
        "fare_amount",
        "tip_amount",
        *score_cols.values(),
        F.sqrt(sum(F.col(name) * F.col(name) for name in score_cols.values())).alias(
            "anomaly_score"
        ),
        F.when(max_score > 0, main_signal).otherwise("none").alias("main_signal"),
    )

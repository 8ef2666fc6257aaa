"""Cluster zones by hourly demand profile, such as morning, evening or night peaks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize
from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.functions.measures import (
    pickup_hour,
    sum_or_zero,
    sum_columns,
    trip_count,
)

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def hourly_profiles(fact: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute each pickup zone's `profile`: an array of its share of trips in each of the 24 hours of the day."""
    shares = [
        sum_or_zero("trip_count", where=F.col("pickup_hour") == hour)
        / F.sum("trip_count")
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        fact.groupBy(F.col("pu_location_id").alias("location_id"), pickup_hour())
        .agg(trip_count())
        .groupBy("location_id")
        .agg(*sum_columns("trip_count"), F.array(*shares).alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the output of `hourly_profiles` until the assignments converge.

    `cluster_id` is the smallest zone id in the cluster, and `distance` is the zone's distance to the centroid.
    """
    # K-means initialization depends on row order, so sort to make the clusters deterministic.
    profiles = materialize(profiles.sortWithinPartitions("location_id"))
    assignments = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    centroids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"),
        F.array(
            *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
        ).alias("centre"),
    )
    diffs = F.zip_with("profile", "centre", lambda share, mean: share - mean)
    return assignments.join(centroids, "cluster").select(
        "location_id",
        "trip_count",
        (F.array_position("profile", F.array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        ).alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add the `cluster` column, retrying with a new seed if the initialization leaves a cluster empty."""
    if num_clusters <= 1:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in range(_MAX_STARTS):
        estimator = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
        )
        model = estimator.setPredictionCol("cluster").fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"K-means did not settle in {_MAX_ITERATIONS} iterations."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"K-means found no {num_clusters} non-empty clusters in {_MAX_STARTS} starts."
    )

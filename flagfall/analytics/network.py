"""Graph analytics with zones as nodes and passenger flows as edges.

Trips are first aggregated to one row per zone pair. Each iteration joins over those rows
and materializes its state in shared scratch storage, so it survives executor loss.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import broadcast_if_small, materialize, union_all
from flagfall.functions.measures import sum_columns, trip_whole_seconds
from flagfall.operators.fact import with_zone_attributes
from flagfall.operators.percentiles import exact_percentiles
from flagfall.schemas import PLACEHOLDER_SERVICE

EDGE = ["origin", "destination"]

_POWER_ITERATIONS_PER_PASS = 8


def trips_between_zones(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips between two distinct non-placeholder zones, with the zone ids as `origin` and `destination`."""
    valid_zones = zones.filter(F.col("service_zone") != PLACEHOLDER_SERVICE)
    return (
        with_zone_attributes(fact, valid_zones, [])
        .withColumnsRenamed(
            {"pu_location_id": "origin", "do_location_id": "destination"}
        )
        .filter(F.col("origin") != F.col("destination"))
    )


def zone_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the `trips` on each edge."""
    return (
        trips_between_zones(fact, zones).groupBy(*EDGE).agg(F.count("*").alias("trips"))
    )


def rank_zones(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each zone's PageRank over `zone_flows`, weighted by trip count.

    With probability `damping` the random walk follows an outgoing edge; otherwise, or at a dangling node,
    it teleports to a random zone. The L1 error of the scores is at most `tolerance`.

    Teleportation is uniform, so its total mass only scales the result. It is therefore held constant
    and the scores are normalized at the end, which avoids a global sum in every iteration.
    """
    transitions = materialize(_moves(flows, damping))
    traffic = transitions.filter(_is_self_loop()).select(
        F.col("origin").alias("location_id"), "trips_out", "trips_in"
    )
    zone_count, total_trips = traffic.agg(F.count("*"), F.sum("trips_in")).first()
    if not zone_count:
        return traffic.withColumn("score", F.lit(0.0))

    teleport = (1 - damping) / zone_count
    initial_score = teleport + damping * F.col("trips_in") / total_trips
    scores = traffic.select("location_id", initial_score.alias("score"))
    while True:
        iterates = materialize(_walk(scores, broadcast_if_small(transitions), teleport))
        score, total, residual = _extrapolate(iterates)
        if 2 * residual * damping / (1 - damping) <= tolerance * total:
            return traffic.join(
                iterates.select("location_id", (score / total).alias("score")),
                "location_id",
            )
        scores = iterates.select("location_id", score.alias("score"))


def median_edge_durations(
    fact: DataFrame, zones: DataFrame, min_trips: int = 3, min_seconds: int = 60
) -> DataFrame:
    """Compute the median `seconds` of trips lasting at least `min_seconds`, for edges with `min_trips` or more."""
    timed_trips = (
        trips_between_zones(fact, zones)
        .withColumn("elapsed", trip_whole_seconds())
        .filter(F.col("elapsed") >= min_seconds)
    )
    medians = exact_percentiles(timed_trips, EDGE, "elapsed", {"seconds": 50})
    return medians.filter(F.col("group_size") >= min_trips).drop("group_size")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times and their hop counts over `median_edge_durations`.

    Each iteration extends only the paths improved in the previous one, by one edge (Bellman-Ford). A
    path replaces the current best only if strictly faster, so ties keep the path with fewer hops.
    """
    edges = materialize(edges)
    best_paths = edges.withColumn("legs", F.lit(1))
    hops = 1
    while not (frontier := best_paths.filter(F.col("legs") == hops)).isEmpty():
        hops += 1
        optimal_edges = best_paths.filter(F.col("legs") == 1).select(*EDGE, "seconds")
        # The join has a high fan-out, so repartition first instead of letting the input size set the parallelism.
        candidate_paths = (
            frontier.repartition(
                edges.sparkSession.sparkContext.defaultParallelism, "origin"
            )
            .withColumnRenamed("destination", "via")
            .join(
                broadcast_if_small(
                    optimal_edges.toDF("via", "destination", "leg_seconds")
                ),
                "via",
            )
            .filter(F.col("origin") != F.col("destination"))
            .select(*EDGE, (F.col("seconds") + F.col("leg_seconds")).alias("offered"))
        )
        current_cost = F.min("seconds")
        new_cost = F.min("offered")
        best_paths = materialize(
            union_all([best_paths, candidate_paths])
            .groupBy(*EDGE)
            .agg(
                F.least(current_cost, new_cost).alias("seconds"),
                F.when(current_cost.isNull() | (new_cost < current_cost), hops)
                .otherwise(F.min("legs"))
                .alias("legs"),
            )
        )
    return best_paths.join(
        edges.withColumnRenamed("seconds", "direct_seconds"), EDGE, "left"
    ).select(
        F.col("origin").alias("from_location_id"),
        F.col("destination").alias("to_location_id"),
        F.col("seconds").alias("best_seconds"),
        "legs",
        "direct_seconds",
    )


def _is_self_loop() -> Column:
    return F.col("origin") == F.col("destination")


def _moves(flows: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (`chance`) and add a zero-probability self-loop per zone.

    The self-loop stores the zone's `trips_out` and `trips_in`, and keeps zones with no incoming edges
    from being dropped during iteration.
    """

    def make_edge(origin: str, destination: str, count_col: str) -> Column:
        counts = (
            (F.col("trips") * int(name == count_col)).alias(name)
            for name in ("trips", "trips_out", "trips_in")
        )
        return F.struct(
            F.col(origin).alias("origin"),
            F.col(destination).alias("destination"),
            *counts,
        )

    edges = F.array(
        make_edge("origin", "destination", "trips"),
        make_edge("origin", "origin", "trips_out"),
        make_edge("destination", "destination", "trips_in"),
    )
    share_of_origin = F.try_divide(
        "trips", F.sum("trips").over(Window.partitionBy("origin"))
    )
    return (
        flows.select(F.inline(edges))
        .groupBy(*EDGE)
        .agg(*sum_columns("trips", "trips_out", "trips_in"))
        .withColumn("chance", damping * F.zeroifnull(share_of_origin))
    )


def _walk(scores: DataFrame, transitions: DataFrame, teleport: float) -> DataFrame:
    """Run one pass of power iterations from `scores`, keeping each iterate as a column: `step_0`, `step_1`, ..."""
    join_cond = F.col("origin") == F.col("location_id")
    to_zone = F.col("destination").alias("location_id")
    iterates = scores.withColumnRenamed("score", "step_0")
    history = []
    for i in range(_POWER_ITERATIONS_PER_PASS):
        score_col = f"step_{i}"
        history.append(
            F.max(F.when(_is_self_loop(), F.col(score_col))).alias(score_col)
        )
        next_score = F.sum(F.col("chance") * F.col(score_col)) + teleport
        iterates = (
            iterates.join(transitions, join_cond)
            .groupBy(to_zone)
            .agg(*history, next_score.alias(f"step_{i + 1}"))
        )
    return iterates


def _extrapolate(iterates: DataFrame) -> tuple[Column, float, float]:
    """Return the best score estimate from a pass, its sum and its L1 residual.

    Combining the iterates so that their deltas cancel (reduced rank extrapolation; Sidi, 2008) gets much
    closer to the limit than the last iterate. That iterate is the fallback, so every pass makes progress.
    """
    scores = [F.col(name) for name in iterates.columns if name != "location_id"]
    deltas = [after - before for before, after in pairwise(scores)]
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    pairs = combinations_with_replacement(deltas, 2)
    gram_matrix[np.triu_indices_from(gram_matrix)] = iterates.agg(
        *(F.sum(a * b) for a, b in pairs)
    ).first()
    gram_matrix = gram_matrix + np.triu(gram_matrix, 1).T

    # The deltas are nearly collinear, so a small ridge term keeps the system nonsingular.
    ridge = np.diag(gram_matrix.diagonal() * 1e-13 + 1e-200)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(deltas)))

    def weighted_average(columns: list[Column]) -> Column:
        return sum(
            column * float(weight / weights.sum())
            for column, weight in zip(columns, weights, strict=True)
        )

    candidates = [
        (scores[-1], deltas[-1]),
        (weighted_average(scores[1:]), weighted_average(deltas)),
    ]
    metrics = iterates.agg(
        *(F.array(F.sum(score), F.sum(F.abs(delta))) for score, delta in candidates)
    ).first()
    results = [
        (score, total, residual)
        for (score, _), (total, residual) in zip(candidates, metrics, strict=True)
    ]
    return min(results, key=lambda result: result[2])

"""Cluster zones into service districts by community detection on the trip graph.

The objective is modularity (Newman and Girvan, 2004). From an initial assignment, zones move iteratively to the
district with the highest gain, as in the first phase of the Louvain method (Blondel et al., 2008).
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.cluster import broadcast_if_small, run_in_parallel, materialize
from flagfall.functions.measures import sum_or_zero, sum_columns

# A zone with at least this share of all trip endpoints is a hub and seeds its own district.
HUB_SHARE = 0.02


def group_into_districts(
    flows: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign each zone in `zone_flows` to a district, identified by its smallest zone id.

    Modularity is at least that of grouping by borough, and no single move improves it by more than `min_gain`.
    The search is seeded from the hubs, because single moves alone rarely split a large borough.
    """
    undirected = flows.select("origin", "destination", "trips").union(
        flows.select("destination", "origin", "trips")
    )
    links = materialize(
        undirected.toDF("location_id", "neighbour", "trips")
        .groupBy("location_id", "neighbour")
        .agg(*sum_columns("trips"))
    )
    members = materialize(
        links.groupBy("location_id")
        .agg(F.sum("trips").alias("trip_ends"))
        .join(
            zones.select(
                "location_id",
                _district_label("borough", F.col("borough")).alias("district"),
            ),
            "location_id",
        )
    )

    modularity = 0.0
    if total_degree := members.agg(F.sum("trip_ends")).first()[0]:
        graph = _ZoneGraph(links, total_degree)
        best, borough_baseline = run_in_parallel(
            flows.sparkSession,
            [
                lambda: graph.improve(
                    graph.assess(graph.around_hubs(members)), min_gain
                ),
                partial(graph.assess, members),
            ],
        )
        if best.modularity < borough_baseline.modularity:
            best = graph.improve(borough_baseline, min_gain)
        members, modularity = best.members, best.modularity
    return members.select(
        "location_id",
        "trip_ends",
        F.min("location_id").over(Window.partitionBy("district")).alias("district_id"),
        F.lit(modularity).alias("modularity"),
    )


@dataclass(frozen=True)
class _DistrictAssignment:
    """Each zone's `district`, and the modularity `gain` from moving only that zone to its `target`."""

    members: DataFrame
    modularity: float
    best_gain: float
    best_zone: int


@dataclass(frozen=True)
class _ZoneGraph:
    """An undirected zone graph: `links` holds edges weighted by `trips`; `all_ends` is the total weighted degree."""

    links: DataFrame
    all_ends: int

    def affinity(self, trips: Column, district_degree: Column) -> Column:
        """Return the modularity gain from adding a zone to a district with which it shares `trips`."""
        return (
            2
            * (trips - F.col("trip_ends") * (district_degree / self.all_ends))
            / self.all_ends
        )

    def around_hubs(self, members: DataFrame) -> DataFrame:
        """Assign each zone to its highest-affinity hub. Zones with no positive affinity keep their district."""
        is_hub = F.col("trip_ends") >= HUB_SHARE * self.all_ends
        hubs = (
            members.filter(is_hub)
            .select("location_id", "trip_ends")
            .toDF("neighbour", "hub_ends")
        )
        hub_affinity = self.affinity(F.col("trips"), F.col("hub_ends"))
        best_hubs = (
            self.links.join(hubs, "neighbour")
            .join(members, "location_id")
            .filter(hub_affinity > 0)
            .groupBy("location_id")
            .agg(
                F.max(F.struct(hub_affinity, "neighbour"))["neighbour"].alias(
                    "favourite"
                )
            )
        )
        hub = F.when(is_hub, F.col("location_id")).otherwise(F.col("favourite"))
        district = F.coalesce(_district_label("hub", hub), "district")
        return members.join(best_hubs, "location_id", "left").withColumn(
            "district", district
        )

    def improve(
        self, assignment: _DistrictAssignment, min_gain: float
    ) -> _DistrictAssignment:
        """Move zones in batches until no single move gains more than `min_gain`.

        Simultaneous moves can cancel out, so smaller batches are tried until modularity improves.
        The final fallback, the single best move, always improves it, which guarantees termination.
        """
        zone = F.col("location_id")
        gain = F.col("gain")
        step = 0
        while assignment.best_gain > min_gain:
            step += 1
            target_district = F.coalesce(
                "target", _district_label(f"step {step}", zone)
            )
            for should_move in (
                gain > 0,
                gain > assignment.best_gain / 2,
                zone == assignment.best_zone,
            ):
                district = F.when(should_move, target_district).otherwise(
                    F.col("district")
                )
                candidate = self.assess(
                    assignment.members.withColumn("district", district)
                )
                if candidate.modularity > assignment.modularity + min_gain:
                    break
            assignment = candidate
        return assignment

    def assess(self, members: DataFrame) -> _DistrictAssignment:
        """Compute modularity and each zone's best move. A null `target` means a new singleton district."""
        members = members.select("location_id", "trip_ends", "district")
        with_degrees = broadcast_if_small(
            members.withColumn(
                "district_ends", F.sum("trip_ends").over(Window.partitionBy("district"))
            )
        )
        neighbours = with_degrees.select(
            "location_id", "district", "district_ends"
        ).toDF("neighbour", "other", "other_ends")
        zone_district_trips = (
            self.links.join(neighbours, "neighbour")
            .join(with_degrees, "location_id")
            .groupBy(*with_degrees.columns, "other", "other_ends")
            .agg(*sum_columns("trips"))
        )

        is_external = F.col("other") != F.col("district")
        move = F.struct(
            self.affinity(F.col("trips"), F.col("other_ends")).alias("affinity"),
            "other",
        )
        internal_trips = F.col("inside")
        district_degree = F.col("district_ends")
        current_affinity = self.affinity(
            internal_trips, district_degree - F.col("trip_ends")
        )
        scored = materialize(
            zone_district_trips.groupBy(*with_degrees.columns)
            .agg(
                sum_or_zero("trips", where=~is_external).alias("inside"),
                F.max(F.when(is_external, move)).alias("best"),
            )
            .select(
                *members.columns,
                F.when(F.col("best.affinity") > 0, F.col("best.other")).alias("target"),
                (F.greatest("best.affinity", F.lit(0.0)) - current_affinity).alias(
                    "gain"
                ),
                (self.affinity(internal_trips, district_degree) / 2).alias(
                    "contribution"
                ),
            )
        )
        modularity, best_move = scored.agg(
            F.sum("contribution"), F.max(F.struct("gain", "location_id"))
        ).first()
        return _DistrictAssignment(
            scored, modularity, best_move.gain, best_move.location_id
        )


def _district_label(prefix: str, name: Column) -> Column:
    """Build a temporary district label, or null if `name` is null."""
    return F.concat(F.lit(f"{prefix}: "), name.cast("string"))

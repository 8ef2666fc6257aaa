"""Test the graph jobs against dense-matrix reference implementations."""

import numpy as np
import pytest

from flagfall.analytics import districts, network, queries
from flagfall.cluster import create_local_df
from tests.compare import select
from tests.tables import zone_frame

INTERZONE_TRIPS = "trips WHERE pu_location_id <> do_location_id AND 'N/A' NOT IN (pu_service, do_service)"


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_edge_frame(spark, edges, weight_col):
    return create_local_df(
        spark, edges, f"origin long, destination long, {weight_col} long"
    )


def query_flows(data_dir):
    sql = f"SELECT pu_location_id, do_location_id, count(*) FROM {INTERZONE_TRIPS} GROUP BY ALL"
    return select(data_dir, sql).values.tolist()


def build_adjacency_matrix(edges, fill_value=0.0):
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    matrix = np.full((len(zones), len(zones)), fill_value)
    for origin, destination, weight in edges:
        matrix[zones.index(origin), zones.index(destination)] = weight
    return zones, matrix


def assert_is_stationary(ranks_df, flows):
    zones, adjacency = build_adjacency_matrix(flows)
    n_zones = len(zones)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / n_zones
    )
    scores = np.linalg.solve(
        np.eye(n_zones) - 0.85 * transition_matrix.T, np.full(n_zones, 0.15 / n_zones)
    )
    rows = sorted(ranks_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(zones, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert np.abs([row.score for row in rows] - scores).sum() <= 1e-10


def test_pagerank_on_trip_flows(spark, data_dir):
    assert_is_stationary(queries.zone_flow_rank(spark, data_dir), query_flows(data_dir))


@pytest.mark.parametrize(
    "flows",
    [
        pytest.param([(1, zone, zone) for zone in range(2, 9)], id="dead ends"),
        pytest.param(
            [(1, 2, 5), (2, 1, 1), (3, 1, 1), (4, 5, 10**12)],
            id="a closed loop beside another part",
        ),
        pytest.param([(1, 2, 3), (2, 1, 3)], id="right from the start"),
    ],
)
def test_pagerank_on_degenerate_graphs(spark, flows):
    assert_is_stationary(
        network.rank_zones(create_edge_frame(spark, flows, "trips")), flows
    )


def floyd_warshall(edges):
    """Compute all-pairs shortest paths, encoding cost and hop count in one number to break ties by fewest hops."""
    zones, cost = build_adjacency_matrix(
        [
            (origin, destination, seconds * 1000 + 1)
            for origin, destination, seconds in edges
        ],
        np.inf,
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    direct_seconds = {
        (origin, destination): seconds for origin, destination, seconds in edges
    }
    return [
        (
            zones[i],
            zones[j],
            *divmod(int(cost[i, j]), 1000),
            direct_seconds.get((zones[i], zones[j])),
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]


def test_shortest_paths_on_trip_data(spark, data_dir):
    edges = select(
        data_dir,
        f"""SELECT pu_location_id, do_location_id, list_sort(list(CAST(floor(seconds) AS BIGINT)))[(count(*) + 1) // 2]
            FROM {INTERZONE_TRIPS} AND seconds >= 60 GROUP BY ALL HAVING count(*) >= 3""",
    )
    assert sorted(
        queries.zone_travel_time_paths(spark, data_dir).collect()
    ) == floyd_warshall(edges.values.tolist())


def test_shortest_paths_handle_long_chains_ties_and_slower_direct_edges(spark):
    edges = [(zone, zone + 1, 60) for zone in range(1, 12)] + [
        (1, 3, 120),
        (4, 8, 900),
        (6, 5, 60),
        (20, 21, 70),
    ]
    assert sorted(
        network.shortest_paths(create_edge_frame(spark, edges, "seconds")).collect()
    ) == floyd_warshall(edges)


def assert_valid_communities(communities_df, flows, boroughs):
    zones, adjacency = build_adjacency_matrix(flows)
    adjacency = adjacency + adjacency.T
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    rows = sorted(communities_df.collect())
    labels = np.array([row.district_id for row in rows])
    assert [row[:2] for row in rows] == list(zip(zones, degrees))
    assert all(label == np.array(zones)[labels == label].min() for label in labels)
    assert [row.modularity for row in rows] == pytest.approx(
        [modularity(labels)] * len(rows), abs=1e-12
    )
    assert modularity(labels) >= modularity(
        np.array([boroughs[zone] for zone in zones], dtype=object)
    )

    np.fill_diagonal(modularity_matrix, 0)
    gains = {
        label: 2 * modularity_matrix[:, labels == label].sum(axis=1)
        for label in [*set(labels), -1]
    }
    assert all(
        gains[candidate][i] - gains[label][i] <= 1e-4
        for i, label in enumerate(labels)
        for candidate in gains
    )
    return labels


def test_community_detection_on_trip_flows(spark, data_dir):
    boroughs = dict(
        select(data_dir, "SELECT locationid, borough FROM zone_lookup").values
    )
    assert_valid_communities(
        queries.zone_flow_districts(spark, data_dir), query_flows(data_dir), boroughs
    )


def test_community_detection_converges_without_label_oscillation(spark):
    flows = [(1, 2, 50), (3, 4, 50), (2, 3, 1)]
    boroughs = {1: "North", 2: "South", 3: "North", 4: "South"}
    zones_df = zone_frame(
        spark, [(zone, borough, "", "Outer") for zone, borough in boroughs.items()]
    )
    communities_df = districts.group_into_districts(
        create_edge_frame(spark, flows, "trips"), zones_df
    )
    assert list(assert_valid_communities(communities_df, flows, boroughs)) == [
        1,
        1,
        3,
        3,
    ]

"""Tests comparing the iterative graph algorithms on the zone network with exact reference solutions."""

import random

import numpy as np

from cabpulse.operators import network
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_jobs,
    query_duckdb,
    collect_sorted_rows,
)

RIDES_SCHEMA = "pulocationid int, dolocationid int, duration_seconds bigint"


def to_adjacency_matrix(edges, fill_value):
    zones = sorted(
        {zone for origin, destination, _ in edges for zone in (origin, destination)}
    )
    matrix = np.full((len(zones), len(zones)), fill_value, dtype=float)
    for origin, destination, weight in edges:
        matrix[zones.index(origin), zones.index(destination)] = weight
    return zones, matrix


def reference_shortest_paths(edges):
    """Compute all-pairs shortest paths with the Floyd-Warshall algorithm."""
    zones, distances = to_adjacency_matrix(edges, np.inf)
    for via in range(len(zones)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    direct_seconds = {
        (origin, destination): seconds for origin, destination, seconds in edges
    }
    reachable_pairs = (
        (zones[a], zones[b], int(distances[a, b]))
        for a, b in np.argwhere(np.isfinite(distances))
        if a != b
    )
    return [
        (a, b, seconds, direct_seconds.get((a, b))) for a, b, seconds in reachable_pairs
    ]


def assert_solves_flow_equations(rank_rows, flows):
    zones, trip_counts = to_adjacency_matrix(flows, 0)
    rank_rows, num_zones = sorted(rank_rows), max(len(zones), 1)
    totals = zip(zones, trip_counts.sum(axis=1), trip_counts.sum(axis=0), strict=True)
    assert [
        (row.location_id, row.departures, row.arrivals) for row in rank_rows
    ] == list(totals)
    trip_counts[trip_counts.sum(axis=1) == 0] = 1
    transition_matrix = trip_counts / trip_counts.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / num_zones),
    )
    np.testing.assert_allclose(
        [row.score for row in rank_rows], expected_scores, rtol=1e-4
    )


@parametrize_jobs("zone_flow_rank")
def test_flow_rank_matches_exact_pagerank(run, data_dir):
    flows_sql = "SELECT COLUMNS('locationid'), count(*) FROM trips WHERE COLUMNS('locationid') IS NOT NULL GROUP BY ALL"
    assert_solves_flow_equations(run.rows, query_duckdb(data_dir, flows_sql))


def test_flow_rank_converges_with_rank_sink_and_dangling_node(spark):
    flows = [(1, 2, 1), (2, 1, 1), (3, 1, 1), (3, 4, 1), (5, 3, 1)]
    assert_solves_flow_equations(
        network.flow_rank(create_df(spark, RIDES_SCHEMA, flows)).collect(), flows
    )


@parametrize_jobs("zone_travel_times")
def test_travel_times_match_shortest_paths(run, data_dir):
    edges_sql = "SELECT DISTINCT pulocationid, dolocationid, route_median FROM rides WHERE pulocationid <> dolocationid"
    assert_same_rows(
        run.rows, reference_shortest_paths(query_duckdb(data_dir, edges_sql))
    )


def test_travel_times_match_shortest_paths_on_sparse_graph(spark):
    rng = random.Random(2)
    edges = [
        (a, b, rng.randrange(1, 900))
        for a in range(12)
        for b in range(14)
        if a != b and rng.random() < 0.25
    ]
    travel_times_df = network.travel_times(create_df(spark, RIDES_SCHEMA, edges))
    assert_same_rows(
        collect_sorted_rows(travel_times_df), reference_shortest_paths(edges)
    )


def test_travel_times_prefer_multi_hop_path_over_slower_direct_edges(spark):
    zones = random.Random(3).sample(range(500), 130)
    edges = [(a, b, 10) for a, b in zip(zones, zones[1:], strict=False)]
    edges += [(a, b, 171) for a, b in zip(zones, zones[17:], strict=False)]
    assert_same_rows(
        collect_sorted_rows(
            network.travel_times(create_df(spark, RIDES_SCHEMA, edges))
        ),
        reference_shortest_paths(edges),
    )


def test_catchments_match_connected_components_for_long_paths_and_cycles(spark):
    zones = random.Random(4).sample(range(-50, 500), 100)
    path, cycle = zones[:63], zones[63:]
    edges = [
        *zip(path, path[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    catchments_df = network.catchments(
        create_df(spark, "pulocationid int, dolocationid int", edges)
    )
    expected = [
        (zone, min(component), len(component))
        for component in (path, cycle)
        for zone in component
    ]
    assert_same_rows(
        collect_sorted_rows(
            catchments_df, "location_id", "catchment_id", "catchment_size"
        ),
        expected,
    )

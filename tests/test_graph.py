"""Tests for the graph jobs against plain Python implementations of standard algorithms."""

import heapq
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ridemill.graph import queries
from ridemill.graph.communities import find_communities
from ridemill.graph.fleet import minimum_fleet_size
from ridemill.graph.pagerank import pagerank
from ridemill.graph.retries import near_duplicate_groups
from ridemill.graph.shortest_paths import shortest_paths
from ridemill.operators.cleaning import add_service_name
from tests.builders import at, make_df, make_trip, make_trips_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows

INTERZONE_TRIPS_SQL = """FROM trips WHERE pulocationid <> dolocationid
    AND pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones)"""


def build_flow_matrix(data_dir):
    zones = fetch_sql_rows(data_dir, "SELECT locationid, borough FROM zones")
    zone_index = {zone: index for index, (zone, _) in enumerate(zones)}
    flows = np.zeros((len(zones), len(zones)))
    for source, target in fetch_sql_rows(
        data_dir, f"SELECT pulocationid, dolocationid {INTERZONE_TRIPS_SQL}"
    ):
        flows[zone_index[source], zone_index[target]] += 1
    return zones, flows


def compute_exact_pagerank(flows):
    node_count = max(len(flows), 1)
    out_degree = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, flows / np.maximum(out_degree, 1), 1 / node_count
    )
    return np.linalg.solve(
        np.eye(len(flows)) - 0.85 * transition_matrix.T,
        np.full(len(flows), 0.15 / node_count),
    )


def test_pagerank_converges_on_chain_ending_in_cycle(spark):
    flows = np.eye(30, k=1, dtype=int)
    flows[28] = np.eye(30)[20]
    edges_df = make_df(
        spark,
        "source target weight",
        [(*pair, 1) for pair in np.argwhere(flows).tolist()],
    )

    scores = sorted(collect_rows(pagerank(spark.range(30).toDF("node"), edges_df)))

    assert (
        np.abs(
            np.array([score for _, score in scores]) - compute_exact_pagerank(flows)
        ).sum()
        < 1e-8
    )


def test_zone_flow_rank_matches_exact_pagerank(spark, data_dir):
    zones, flows = build_flow_matrix(data_dir)
    exact_scores = compute_exact_pagerank(flows)

    result_by_zone = {
        zone: values
        for zone, *values in collect_rows(queries.zone_flow_rank(spark, data_dir))
    }

    assert len(result_by_zone) == len(zones)
    assert [result_by_zone[zone][:2] for zone, _ in zones] == [
        [outflow, inflow] for outflow, inflow in zip(flows.sum(1), flows.sum(0))
    ]
    assert (
        np.abs(
            np.array([result_by_zone[zone][2] for zone, _ in zones]) - exact_scores
        ).sum()
        < 1e-8
    )


def test_airport_connections_match_dijkstra(spark, data_dir):
    edge_costs = defaultdict(dict)
    medians_sql = f"SELECT pulocationid, dolocationid, quantile_disc(trip_time, 0.5) {INTERZONE_TRIPS_SQL} AND trip_time > 0"
    for source, target, cost in fetch_sql_rows(
        data_dir, f"{medians_sql} GROUP BY ALL HAVING count(*) >= 2"
    ):
        edge_costs[source][target] = cost
    expected = []
    for (airport,) in fetch_sql_rows(
        data_dir, "SELECT locationid FROM zones WHERE service_zone = 'Airports'"
    ):
        best_paths, queue = {}, [(0, 0, airport)]
        while queue:
            total_cost, hops, zone = heapq.heappop(queue)
            if zone not in best_paths:
                best_paths[zone] = (total_cost, hops)
                for target, cost in edge_costs[zone].items():
                    heapq.heappush(queue, (total_cost + cost, hops + 1, target))
        expected += [
            (airport, zone, *path, edge_costs[airport].get(zone))
            for zone, path in best_paths.items()
            if zone != airport
        ]

    assert_same_rows(queries.fastest_airport_connections(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [(node, node + 1, 1) for node in range(10)] + [
        (0, 10, 50),
        (0, 2, 2),
        (11, 0, 1),
    ]
    paths_df = shortest_paths(
        make_df(spark, "origin", [(0,)]), make_df(spark, "source target cost", edges)
    )
    assert_same_rows(
        paths_df,
        [(0, node, node, node if node < 2 else node - 1) for node in range(11)],
    )


def compute_modularity(adjacency, labels):
    membership = np.array(
        [[label == community for community in set(labels)] for label in labels], float
    )
    mixing_matrix = membership.T @ adjacency @ membership / adjacency.sum()
    return np.trace(mixing_matrix) - (mixing_matrix.sum(axis=1) ** 2).sum()


def assert_locally_optimal(adjacency, labels, tolerance):
    communities = set(labels)
    modularity = compute_modularity(adjacency, labels)
    moves = (
        [*labels[:index], community, *labels[index + 1 :]]
        for index in range(len(labels))
        for community in communities
    )
    merges = (
        [a if label == b else label for label in labels]
        for a, b in combinations(communities, 2)
    )
    assert (
        max(compute_modularity(adjacency, candidate) for candidate in (*moves, *merges))
        <= modularity + tolerance
    )


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    zones, flows = build_flow_matrix(data_dir)
    adjacency = flows + flows.T
    active_indices = np.flatnonzero(adjacency.sum(axis=1))

    result_by_zone = {
        zone: values
        for zone, *values in collect_rows(queries.zone_communities(spark, data_dir))
    }

    assert {zone: degree for zone, (degree, _) in result_by_zone.items()} == {
        zones[i][0]: adjacency[i].sum() for i in active_indices
    }
    if result_by_zone:
        adjacency, labels = adjacency[np.ix_(active_indices, active_indices)], [
            result_by_zone[zones[i][0]][1] for i in active_indices
        ]
        assert all(
            label
            == min(zone for zone in result_by_zone if result_by_zone[zone][1] == label)
            for label in labels
        )
        assert compute_modularity(adjacency, labels) >= compute_modularity(
            adjacency, [zones[i][1] for i in active_indices]
        )
        assert_locally_optimal(adjacency, labels, 0.001)


def test_find_communities_recovers_cliques_from_singletons(spark):
    cliques = [range(start, start + 5) for start in (0, 10, 20)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (4, 10, 1),
        (14, 20, 1),
    ]
    singletons_df = make_df(
        spark, "node community", [(node, node) for clique in cliques for node in clique]
    )

    communities_df = find_communities(
        make_df(spark, "source target weight", edges), singletons_df
    )

    assert_same_rows(
        communities_df.drop("degree"),
        [(node, clique[0]) for clique in cliques for node in clique],
    )


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(4)
    points = [(10 * rng.randrange(130), 10 * rng.randrange(130)) for _ in range(330)]
    # Add a long chain in which consecutive trips differ by exactly the tolerance.
    points += [(10_000 + 60 * step, 40_000 - 60 * step) for step in range(300)]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(pickup_datetime=at(pickup), dropoff_datetime=at(dropoff))
            for pickup, dropoff in points
        ),
    )

    groups = []
    for pickup, dropoff in points:
        matching_groups = [
            group
            for group in groups
            if any(
                abs(pickup - other_pickup) <= 60 and abs(dropoff - other_dropoff) <= 60
                for other_pickup, other_dropoff in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [(pickup, dropoff)])
        ]
    expected = [
        ("B1", 1, 2, *map(at, min(group)), at(max(group)[0]), len(group))
        for group in groups
        if len(group) > 1
    ]
    assert_same_rows(near_duplicate_groups(trips_df), expected)


def compute_min_path_cover_size(trips):
    """Return the trip count minus the size of a maximum matching, found using augmenting paths.

    Each trip is a tuple of (pickup zone, drop-off zone, pickup time, drop-off time).
    """
    successors = [
        [
            j
            for j, b in enumerate(trips)
            if b[0] == a[1] and 0 <= (b[2] - a[3]).total_seconds() <= 900
        ]
        for a in trips
    ]
    predecessor = {}

    def augment(i, visited):
        for j in successors[i]:
            if j not in visited:
                visited.add(j)
                if j not in predecessor or augment(predecessor[j], visited):
                    predecessor[j] = i
                    return True
        return False

    return len(trips) - sum(augment(i, set()) for i in range(len(trips)))


def test_fleet_size_matches_minimum_path_cover(spark, data_dir):
    daily_trips = fetch_sql_rows(
        data_dir,
        """SELECT service_name, pickup_datetime::DATE,
                  list((pulocationid, dolocationid, pickup_datetime, dropoff_datetime))
           FROM named WHERE year(pickup_datetime) = 2022 AND dropoff_datetime > pickup_datetime
            AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (name, day, len(trips), compute_min_path_cover_size(trips))
        for name, day, trips in daily_trips
    ]
    assert_same_rows(queries.minimum_fleet_size(spark, data_dir), expected)


@pytest.mark.parametrize("piece_length", [3, 4096])
def test_fleet_size_on_busy_day_is_independent_of_chunk_size(spark, piece_length):
    rng = random.Random(5)
    pickup_offsets = [100 * rng.randrange(300) for _ in range(400)]
    trips = [
        (
            rng.randrange(3),
            rng.randrange(3),
            at(offset),
            at(offset + 100 * rng.randint(1, 20)),
        )
        for offset in pickup_offsets
    ]
    columns = ("pulocationid", "dolocationid", "pickup_datetime", "dropoff_datetime")
    trips_df = add_service_name(
        make_trips_df(spark, *(make_trip(**dict(zip(columns, trip))) for trip in trips))
    )

    fleet_df = minimum_fleet_size(trips_df, 2022, piece_length=piece_length)

    assert_same_rows(
        fleet_df.select("trips", "vehicle_runs"),
        [(400, compute_min_path_cover_size(trips))],
    )

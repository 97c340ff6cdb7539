"""Tests comparing the graph jobs with brute-force reference implementations."""

import heapq
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.functions.geometry import CITY_BOUNDS
from meterline.graph.communities import location_communities, find_service_areas
from meterline.graph.interpolation import estimate_points, infer_missing_coordinates
from meterline.graph.nearby import group_nearby, merge_nearby_addresses
from meterline.graph.pagerank import location_pagerank, rank_locations
from meterline.graph.travel_times import (
    fastest_travel_times,
    travel_times_from_busiest_pickup,
)
from meterline.operators.graphs import Graph
from meterline.schema import GAZETTEER_SCHEMA
from meterline.session import session_settings
from tests.helpers import assert_rows, collect_sorted_rows, sql_rows, table

# On tiny inputs, code generation and adaptive replanning take longer than execution.
SMALL_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_routes(data_dir, condition="true"):
    not_null_filter = "pu_location IS NOT NULL AND do_location IS NOT NULL"
    columns = "pu_location, do_location"
    return sql_rows(
        data_dir, f"SELECT {columns} FROM trips WHERE {not_null_filter} AND {condition}"
    )


def create_route_df(spark, routes):
    return table(spark, "pu_location string, do_location string", routes)


def build_weight_matrix(routes):
    names = sorted({node for route in routes for node in route})
    index_by_name = {name: index for index, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for source, target in routes:
        weights[index_by_name[source], index_by_name[target]] += 1
    return names, weights


def reference_component_labels(adjacency):
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def assert_pagerank(scores_df, routes):
    names, weights = build_weight_matrix(routes)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(names), 0.15 / len(names))
    expected = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix.T, teleport_vector
    )
    actual = dict(scores_df.collect())
    assert actual == pytest.approx(dict(zip(names, expected, strict=True)), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1)


def test_pagerank_converges_to_fixed_point(spark, data_dir):
    assert_pagerank(location_pagerank(spark, data_dir), query_routes(data_dir))


@pytest.mark.usefixtures("no_broadcast")
def test_pagerank_handles_dangling_nodes_self_loops_and_cycles(spark):
    routes = [("hub", f"end {n}") for n in range(30)] + [
        ("a", "b"),
        ("b", "a"),
        ("c", "c"),
    ]
    routes.append(("hub", "a"))
    assert_pagerank(
        rank_locations(create_route_df(spark, [*routes, (None, "x")])), routes
    )


def test_travel_times_match_dijkstra(spark, data_dir):
    adjacency = defaultdict(list)
    departures = Counter()
    for source, target, cost, trip_count in sql_rows(
        data_dir,
        "SELECT pu_location, do_location, median(date_range), count(*) FROM trips"
        " WHERE pu_location <> do_location AND date_range > 0 GROUP BY ALL",
    ):
        adjacency[source].append((target, cost))
        departures[source] += trip_count
    shortest_paths = {}
    queue = [(0.0, 0, min(departures, key=lambda name: (-departures[name], name)))]
    while queue:
        seconds, hops, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (node, seconds, hops)
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (seconds + cost, hops + 1, target))
    assert_rows(fastest_travel_times(spark, data_dir), shortest_paths.values())


def test_shortest_path_minimizes_time_then_hop_count(spark):
    chain = [(f"{n:02}", f"{n + 1:02}", 10.0) for n in range(12)]
    trips = [
        *chain,
        ("00", "12", 121.0),
        ("00", "02", 20.0),
        ("far", "00", 1.0),
        ("00", "x", 0.0),
    ]
    schema = "pu_location string, do_location string, date_range double"
    expected = [(f"{n:02}", 10.0 * n, n if n < 2 else n - 1) for n in range(13)]
    assert (
        collect_sorted_rows(
            travel_times_from_busiest_pickup(table(spark, schema, trips))
        )
        == expected
    )


def assert_interpolated(estimates_df, routes, anchors):
    names, weights = build_weight_matrix(routes)
    weights += weights.T
    anchor_mask = np.array([name in anchors for name in names])
    labels = reference_component_labels(weights > 0)
    free_mask = ~anchor_mask & np.isin(labels, labels[anchor_mask])
    points = np.array([anchors.get(name, (np.nan, np.nan)) for name in names])
    laplacian = (
        np.diag(weights.sum(axis=1))[free_mask][:, free_mask]
        - weights[free_mask][:, free_mask]
    )
    points[free_mask] = np.linalg.solve(
        laplacian, weights[free_mask][:, anchor_mask] @ points[anchor_mask]
    )
    coordinates = [
        [None if math.isnan(value) else value for value in p] for p in points.tolist()
    ]
    rows = zip(names, anchor_mask.tolist(), coordinates, strict=True)
    assert_rows(
        estimates_df, [(name, is_anchor, *point) for name, is_anchor, point in rows]
    )


def test_estimated_points_solve_linear_system(spark, data_dir):
    known_borough_filter = (
        "'Unknown' NOT IN (pick_up_neighborhood, drop_off_neighborhood)"
    )
    routes = query_routes(
        data_dir, f"pu_location <> do_location AND {known_borough_filter}"
    )
    anchors = {city: (x, y) for city, x, y in sql_rows(data_dir, "FROM zones")}
    assert_interpolated(infer_missing_coordinates(spark, data_dir), routes, anchors)


def test_coordinates_propagate_along_paths_but_not_to_unanchored_components(spark):
    routes = [(f"{n}", f"{n + 1}") for n in range(12)] + [("island", "islet")]
    routes += [("middle", "x"), ("x", "y"), *[("y", "z")] * 500]
    anchors = {"0": (-31.7, 44.4), "9": (-31.1, 44.8), "middle": CITY_BOUNDS.centre}
    entries = [(name, *point) for name, point in anchors.items()] + [
        ("island", 10.0, 10.0)
    ]
    estimates_df = estimate_points(
        create_route_df(spark, routes), table(spark, GAZETTEER_SCHEMA, entries)
    )
    assert_interpolated(estimates_df, routes, anchors)


def test_low_degree_nodes_are_solved_without_iteration(spark, monkeypatch):
    zones = [f"zone {n}" for n in range(5)]
    routes = [*itertools.combinations(zones, 2), ("west", zones[0]), (zones[1], "east")]
    for n in range(60):
        neighbors = [
            *(zones * 2)[n % 5 :][: n % 4],
            *["west", "east"][: n % 3],
            f"yard {n}",
        ]
        routes += [(f"house {n}", neighbor) for neighbor in neighbors] + [
            (neighbors[0], f"house {n}")
        ] * (n % 7)
    anchors = {"west": (-31.7, 44.4), "east": (-31.1, 44.8)}
    gazetteer_df = table(
        spark, GAZETTEER_SCHEMA, [(name, *point) for name, point in anchors.items()]
    )
    graph_sizes = []
    original_messenger = Graph.messenger

    def spy_messenger(graph):
        graph_sizes.append(graph.size)
        return original_messenger(graph)

    monkeypatch.setattr(Graph, "messenger", spy_messenger)
    monkeypatch.setattr("meterline.graph.elimination.MIN_LINKS_PER_TASK", 25)
    assert_interpolated(
        estimate_points(create_route_df(spark, routes), gazetteer_df), routes, anchors
    )
    assert graph_sizes == [len(zones)]


def modularity(weights, labels):
    same_community = np.equal.outer(labels, labels)
    degrees = weights.sum(axis=1)
    return (
        (weights - np.outer(degrees, degrees) / weights.sum()) * same_community
    ).sum() / weights.sum()


def test_communities_are_connected_and_exceed_borough_modularity(spark, data_dir):
    names, weights = build_weight_matrix(
        query_routes(data_dir, "pu_location <> do_location")
    )
    weights += weights.T
    rows = collect_sorted_rows(location_communities(spark, data_dir))
    locations, trip_counts, communities = zip(*rows, strict=True)
    assert (list(locations), list(trip_counts)) == (names, weights.sum(axis=1).tolist())

    labels = np.array([names.index(community) for community in communities])
    assert (
        reference_component_labels((weights > 0) & np.equal.outer(labels, labels))
        == labels
    ).all()
    borough_labels = np.unique(
        [name.split(",")[0] for name in names], return_inverse=True
    )[1]
    assert modularity(weights, labels) >= modularity(weights, borough_labels) + 0.01


@pytest.mark.usefixtures("no_broadcast")
def test_two_bridged_cliques_form_two_communities(spark):
    routes = [
        *itertools.combinations("abcd", 2),
        *itertools.combinations("wxyz", 2),
        ("d", "w"),
    ]
    areas_df, modularity_score = find_service_areas(create_route_df(spark, routes))
    assert (
        "".join(community for _, _, community in collect_sorted_rows(areas_df))
        == "aaaawwww"
    )
    assert modularity_score == pytest.approx(12 / 13 - 0.5)


def test_communities_match_boroughs_when_boroughs_are_optimal(spark):
    north, south = ([f"{borough},{n}" for n in range(3)] for borough in "NS")
    routes = [*itertools.combinations(north, 2), *itertools.combinations(south, 2)] * 2
    routes += zip(north, south, strict=True)
    areas_df, modularity_score = find_service_areas(create_route_df(spark, routes))
    assert [community for _, _, community in collect_sorted_rows(areas_df)] == [
        "N,0"
    ] * 3 + ["S,0"] * 3
    assert modularity_score == pytest.approx(12 / 15 - 0.5)


def test_community_detection_escapes_local_optimum_on_ring(spark):
    names = [f"{'NS'[n // 4]},{n}" for n in range(8)]
    routes = [
        (names[n], names[(n + 1) % 8]) for n in range(8) for _ in range(21 - n % 2)
    ]
    assert find_service_areas(create_route_df(spark, routes))[1] == pytest.approx(
        0.2843, abs=1e-4
    )


def test_community_detection_escapes_local_optimum_on_ring_of_large_communities(spark):
    names = [f"{'NS'[n // 4]},{n}" for n in range(8)]
    routes = [
        (names[n], names[(n + 1) % 8]) for n in range(8) for _ in range(21 - n % 2)
    ]
    ring_df = spark.range(100_000).crossJoin(create_route_df(spark, routes)).drop("id")
    # An extra address in every other zone makes the first moves pair up zones, which is suboptimal.
    zones_df = table(
        spark, "zone string, n int", [(names[n], 30_000 + n % 2) for n in range(8)]
    )
    zones_df = zones_df.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    areas_df, modularity_score = find_service_areas(
        ring_df.union(zones_df.select("zone", F.concat_ws(" ", "zone", "n")))
    )
    community_sizes = sorted(
        size for _, size in areas_df.groupBy("community").count().collect()
    )
    assert modularity_score == pytest.approx(
        1 - 6_100_000 / 16_640_004 - (4 + 9 + 9) / 64
    )
    assert [size // 30_000 for size in community_sizes] == [2, 3, 3]


def enumerate_set_partitions(size):
    partitions = [[0]]
    for _ in range(size - 1):
        partitions = [
            [*labels, label]
            for labels in partitions
            for label in range(max(labels) + 2)
        ]
    return partitions


@pytest.mark.parametrize("seed", range(10))
def test_service_areas_maximize_modularity_when_target_gain_is_unreachable(
    spark, monkeypatch, seed
):
    monkeypatch.setattr("meterline.graph.communities.WANTED_LEAD", math.inf)
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandas", None)
    rng = random.Random(seed)
    routes = [[f"N,{n}" for n in rng.sample(range(5 + seed % 5), 2)] for _ in range(25)]
    names, weights = build_weight_matrix(routes)
    weights += weights.T
    with session_settings(spark, SMALL_TABLE_CONF):
        areas_df, _ = find_service_areas(create_route_df(spark, routes))
    actual_labels = [
        names.index(community) for *_, community in collect_sorted_rows(areas_df)
    ]
    max_modularity = max(
        modularity(weights, labels) for labels in enumerate_set_partitions(len(weights))
    )
    assert modularity(weights, actual_labels) == pytest.approx(max_modularity)


def assert_places(clusters_df, points):
    names, longitudes, latitudes = zip(*sorted(points), strict=True)
    x = np.radians(longitudes)
    y = np.radians(latitudes)
    haversine = (
        np.sin(np.subtract.outer(y, y) / 2) ** 2
        + np.outer(np.cos(y), np.cos(y)) * np.sin(np.subtract.outer(x, x) / 2) ** 2
    )
    labels = reference_component_labels(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 15
    ).tolist()
    cluster_sizes = Counter(labels)
    assert collect_sorted_rows(clusters_df) == [
        (names[n], names[label], cluster_sizes[label]) for n, label in enumerate(labels)
    ]


def test_spatial_clusters_match_all_pairs_reference(spark, data_dir):
    bounds_filter = (
        "longitude BETWEEN -31.75 AND -31.05 AND latitude BETWEEN 44.35 AND 44.85"
    )
    columns = "query_text, longitude, latitude"
    points = sql_rows(
        data_dir, f"SELECT {columns} FROM newest_points WHERE {bounds_filter}"
    )
    assert_places(merge_nearby_addresses(spark, data_dir), points)


def test_spatial_clustering_handles_dense_and_near_threshold_points(spark):
    rng = random.Random(3)
    offsets_m = [(rng.uniform(0, 400), rng.uniform(0, 400)) for _ in range(700)]
    offsets_m += [(1000, 1000)] * 300 + [(2000 + 14.9 * n, 0) for n in range(60)]
    # Two dense, parallel diagonal lines just over 15 metres apart.
    offsets_m += [
        (3000 + n / 20 + shift, n / 20) for n in range(300) for shift in (0, 21.4)
    ]
    points = [
        (f"{n:04}", -31.4 + east / 79_174, 44.6 + north / 111_195)
        for n, (east, north) in enumerate(offsets_m)
    ]
    points_df = table(spark, "name string, longitude double, latitude double", points)
    assert_places(group_nearby(points_df, "name"), points)

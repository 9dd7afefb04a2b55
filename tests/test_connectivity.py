"""Test spanning forests, Euler tours, cut vertices and bow-tie regions against brute force."""

import random
from itertools import pairwise

from tests import brute_force
from tests.support import assert_rows_equal, create_df, create_graph, parametrize_jobs
from valence.algorithms.biconnectivity import articulation_points
from valence.algorithms.pointers import follow_pointers
from valence.operators.ranges import query_range_min_max

ALL_DATASETS = ("sf0.001", "awkward", "shapes", "loops", "empty")


@parametrize_jobs("cut_vertices", *ALL_DATASETS)
def test_cut_vertices_match_brute_force(outcome):
    assert_rows_equal(outcome.rows, brute_force.cut_vertices(outcome.edges))


@parametrize_jobs("bridge_links", "shapes", "empty")
def test_bridges_match_brute_force(outcome):
    links = brute_force.signed_links(outcome.edges)
    adjacency = brute_force.neighbours(links)
    expected = []
    for a, b in links:
        pruned_adjacency = adjacency | {a: adjacency[a] - {b}, b: adjacency[b] - {a}}
        components = [
            brute_force.bfs_distances(endpoint, pruned_adjacency) for endpoint in (a, b)
        ]
        expected += [] if b in components[0] else [(a, b, min(map(len, components)))]
    assert_rows_equal(outcome.rows, expected)


def test_long_path_and_cycle_take_logarithmic_iterations(spark, written):
    length = 10_000
    cycle = [*range(length, 2 * length), length]
    edges = [(a, b, True) for a, b in [*pairwise(range(length)), *pairwise(cycle)]]
    result_df = articulation_points(create_graph(spark, [], edges).edges)
    assert_rows_equal(
        result_df, [(v, 2, min(v, length - 1 - v)) for v in range(1, length - 1)]
    )
    assert sum(map(len, written.values())) < 4 * length.bit_length()


@parametrize_jobs("friendship_backbone", *ALL_DATASETS)
def test_backbone_matches_kruskal_spanning_forest(outcome):
    adjacency = brute_force.neighbours(brute_force.friend_arcs(outcome.edges))
    links = [
        (a, b, len(adjacency[a] & adjacency[b]))
        for a in adjacency
        for b in adjacency[a]
        if a < b
    ]
    links_by_weight_desc = sorted(links, key=lambda link: (-link[2], link))
    assert_rows_equal(outcome.rows, brute_force.kruskal(links_by_weight_desc))


@parametrize_jobs("friend_bow_tie", *ALL_DATASETS)
def test_bow_tie(outcome):
    vertices = brute_force.all_vertices(outcome.listed, outcome.edges)
    regions = brute_force.bow_tie(vertices, brute_force.friend_arcs(outcome.edges))
    assert_rows_equal(outcome.rows, regions.items())


@parametrize_jobs("friend_bow_tie", "shapes")
def test_bow_tie_finds_all_regions_when_top_hub_is_outside_core(outcome):
    assert len({region for _, region in outcome.rows}) == 7
    assert (4_000, "apart") in outcome.rows


def test_pointer_jumping_uses_ruling_set_when_too_large_to_broadcast(strained, written):
    path = random.Random(1).sample(range(10_000), 1_500)
    parents = (
        dict(pairwise(path)) | dict.fromkeys(range(-300, 0), path[700]) | {-999: -998}
    )
    pointers = [(vertex, parent, 2) for vertex, parent in parents.items()]

    def find_root_and_distance(vertex):
        hops = 0
        while vertex in parents:
            vertex, hops = parents[vertex], hops + 1
        return vertex, 2 * hops

    resolved = follow_pointers(
        create_df(strained, pointers, "id long, top long, distance long")
    )
    assert_rows_equal(
        resolved.rows.select("id", "top", "distance"),
        [(v, *find_root_and_distance(v)) for v in parents],
    )
    assert min(written["pointers"]) < len(parents) / 30


def test_range_min_max_handles_nested_and_overlapping_ranges(strained):
    rng = random.Random(2)
    max_pos = 32**2
    positions = [
        (line, pos)
        for line in (1, 2)
        for pos in range(max_pos + 1)
        if rng.random() < 0.7
    ]
    points = [
        (*position, rng.randrange(10**6), rng.randrange(10**6))
        for position in positions
    ]
    bounds = [sorted(rng.choices(range(max_pos + 1), k=2)) for _ in range(200)]
    bounds += [
        (0, max_pos),
        (0, max_pos - 1),
        (32, 63),
        (31, 64),
        *((pos, pos) for pos in range(9)),
    ]
    ranges = [
        (range_id, range_id % 2 + 1, *interval)
        for range_id, interval in enumerate(bounds)
    ]
    expected = [
        (
            range_id,
            min(point[2] for point in matches),
            max(point[3] for point in matches),
        )
        for range_id, line, low, high in ranges
        if (
            matches := [
                point
                for point in points
                if point[0] == line and low <= point[1] <= high
            ]
        )
    ]
    result_df = query_range_min_max(
        create_df(strained, points, "line long, place long, low long, high long"),
        create_df(strained, ranges, "id long, line long, first long, last long"),
        max_pos,
    )
    assert_rows_equal(result_df, expected)

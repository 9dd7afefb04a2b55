"""Tests that graph sparsification preserves bridges and articulation points."""

from itertools import pairwise

from tests import brute_force
from tests.support import assert_rows_equal, create_graph, random_edges
from valence.algorithms import biconnectivity
from valence.operators.skew import SLICE_ROWS_SETTING
from valence.session import derive_session

_LINKS = [(a, b) for a, b, _ in random_edges(80, 600)]
_LINKS += [(leaf % 7, leaf) for leaf in range(100, 130)]
_LINKS += pairwise([5, 200, 201, 202, 203, 201, 204, 205])
_LINKS += pairwise([8, *range(300, 320), 9])
_LINKS += [(400, 401), (500, 501), (500, 502), (500, 503), *pairwise(range(600, 604))]
EDGES = [(*link, True) for link in _LINKS]


def _edges_with_small_slices(spark, edges):
    return create_graph(
        derive_session(spark, {SLICE_ROWS_SETTING: "40"}), [], edges
    ).edges


def test_finds_bridges_without_ranking_giant_block_links(spark, written):
    links = brute_force.signed_links(EDGES)
    adjacency = brute_force.neighbours(links)
    expected = []
    for a, b in links:
        pruned_adjacency = adjacency | {a: adjacency[a] - {b}, b: adjacency[b] - {a}}
        reachable = [
            brute_force.bfs_distances(endpoint, pruned_adjacency) for endpoint in (a, b)
        ]
        expected += [] if b in reachable[0] else [(a, b, min(map(len, reachable)))]
    assert_rows_equal(
        biconnectivity.bridges(_edges_with_small_slices(spark, EDGES)), expected
    )
    assert written["ranked-links"][0] < len(links) / 5


def test_finds_articulation_points_without_euler_tour_of_giant_block(spark, written):
    actual_df = biconnectivity.articulation_points(
        _edges_with_small_slices(spark, EDGES)
    )
    assert_rows_equal(actual_df, brute_force.cut_vertices(EDGES))
    assert written["trees"][0] < 50


def test_reduces_all_large_blocks_without_materializing_their_links(spark, written):
    dense_links = [(a, b) for a, b, _ in random_edges(60, 500)] + [
        (n % 5, n) for n in range(70, 85)
    ]
    links = [
        (a + offset, b + offset)
        for offset in (-100, 0, 100, 2**62)
        for a, b in dense_links
    ]
    links += pairwise([7, *range(200, 216), 107])
    edges = [(*link, True) for link in links] + [(b, a, False) for a, b in links[::3]]
    actual_df = biconnectivity.articulation_points(
        _edges_with_small_slices(spark, edges)
    )
    assert_rows_equal(actual_df, brute_force.cut_vertices(edges))
    assert written["ranked-links"][0] < 100 and max(map(max, written.values())) < len(
        dense_links
    )

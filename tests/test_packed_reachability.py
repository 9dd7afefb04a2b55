"""Brute-force checks for pivot reachability searches over packed blocks."""

from itertools import pairwise

from tests import brute_force
from tests.support import assert_rows_equal, create_graph, random_edges
from valence.algorithms.strong_components import strongly_connected_components


def test_finds_giant_component_without_writing_update_log(strained, written):
    arcs = [(a, b) for a, b, _ in random_edges(60, 400)] + [*pairwise([70, 0, 71])]
    vertices = {vertex for arc in arcs for vertex in arc}
    actual_df = strongly_connected_components(
        create_graph(strained, [], [(*arc, True) for arc in arcs])
    )
    assert_rows_equal(
        actual_df,
        brute_force.component_rows(brute_force.strong_components(vertices, arcs)),
    )
    assert not written["news"]

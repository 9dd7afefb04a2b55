"""Test bow-tie decomposition on graphs large enough to use block-based supersteps."""

from itertools import pairwise

from tests import brute_force
from tests.support import assert_rows_equal, create_graph, random_edges
from valence.algorithms import blocks
from valence.algorithms.bow_tie import bow_tie


def test_falls_back_to_row_based_traversal_only_at_end_of_long_path(
    strained, written, monkeypatch
):
    monkeypatch.setattr(blocks, "_MOST_ROUNDS", 8, raising=False)
    arcs = [(a, b) for a, b, _ in random_edges(60, 400)]
    arcs += [
        *pairwise([70, 0, 71]),
        *pairwise([70, 72, 71]),
        (70, 73),
        (74, 73),
        (75, 76),
    ]
    arcs += pairwise([71, *range(100, 109)])
    expected = brute_force.bow_tie(
        {vertex for arc in arcs for vertex in arc}, set(arcs)
    )
    assert_rows_equal(
        bow_tie(create_graph(strained, [], [(*arc, True) for arc in arcs])),
        expected.items(),
    )
    assert len(set(expected.values())) == 7 and 0 < len(written["news"]) < 10


def _assert_regions(spark, vertex_ids, arcs):
    expected = brute_force.bow_tie(set(vertex_ids).union(*arcs), set(arcs))
    result_df = bow_tie(create_graph(spark, vertex_ids, [(*arc, True) for arc in arcs]))
    assert_rows_equal(result_df, expected.items())
    return expected


def test_breaks_tie_between_large_components_without_materializing_arcs(
    strained, written
):
    dense_arcs = [(a, b) for a, b, _ in random_edges(60, 400)] + [
        *pairwise([70, 0, 71])
    ]
    arcs = [
        (a + offset, b + offset) for offset in (-100, 0, 2**62) for a, b in dense_arcs
    ]
    arcs += [arc for vertex in range(1, 40) for arc in ((0, vertex), (vertex, 0))]
    regions = _assert_regions(strained, [999, 999], arcs + arcs[::3])
    assert (regions[-100], regions[0]) == ("core", "apart")
    assert max(map(max, written.values())) <= len(regions)


def test_largest_component_is_core_even_without_pivot(strained, monkeypatch):
    monkeypatch.setattr("valence.algorithms.largest_component._MOST_PIVOTS", 1)
    clique = [(a, b) for a in range(20) for b in range(20) if a != b]
    tree = [(100 + vertex, 100 + vertex // 5) for vertex in range(1, 21)]
    regions = _assert_regions(
        strained, [], [*clique, *tree, *((b, a) for a, b in tree), (3, 107)]
    )
    assert (regions[0], regions[100]) == ("in", "core")

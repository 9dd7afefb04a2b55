"""Test that estimates stay within their documented error bounds."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_graph
from valence.operators.sampling import induced_sample

SYNTHETIC_DATASETS = ("awkward", "loops", "empty")


def _get_neighbours(outcome):
    return brute_force.neighbours(brute_force.signed_links(outcome.edges))


def _check_heavy_targets(rows, edges):
    in_degrees = Counter(
        ("friend" if is_friend else "foe", dst) for _, dst, is_friend in edges
    )
    sign_totals = Counter(sign for sign, _ in in_degrees.elements())
    estimates = {(sign, vertex): count for sign, vertex, count in rows}
    assert len(estimates) == len(rows)
    heavy_hitters = {
        key for key, count in in_degrees.items() if count >= 0.005 * sign_totals[key[0]]
    }
    assert heavy_hitters <= set(estimates)
    for key, count in estimates.items():
        assert in_degrees[key] >= 0.004 * sign_totals[key[0]]
        assert abs(count - in_degrees[key]) <= 0.001 * sign_totals[key[0]]


def _create_edges(spark, links):
    return create_graph(spark, [], [(a, b, True) for a, b in links]).edges


def _check_triangle_balance(rows, edges):
    triangle_counts = brute_force.triangles_by_foe_links(
        brute_force.signed_links(edges)
    )
    total = triangle_counts.total()
    balanced_fraction = (
        pytest.approx((triangle_counts[0] + triangle_counts[2]) / total, abs=0.05)
        if total
        else None
    )
    assert rows == [(pytest.approx(total, rel=0.1), balanced_fraction)]


def test_sample_does_not_depend_on_row_order(spark):
    graph, reordered_graph = (
        create_graph(spark, ids, [])
        for ids in (range(300), [*range(299, -1, -1), 5, 5])
    )
    assert_rows_equal(
        induced_sample(graph, 0.3).vertices,
        induced_sample(reordered_graph, 0.3).vertices,
    )

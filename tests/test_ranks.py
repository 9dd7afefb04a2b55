"""Tests that iterative scoring shuffles far less than one row per vertex per iteration."""

import pytest

from tests.support import create_graph, random_edges, collect_sorted_rows, task_totals
from valence.algorithms import mutual_scores

SIZE = 2_000


@pytest.fixture
def graph(spark):
    return create_graph(spark, range(SIZE), random_edges(SIZE, 3 * SIZE))


def test_fairness_and_goodness_shuffle_few_rows(spark, graph):
    with task_totals(spark) as metrics:
        rows = collect_sorted_rows(mutual_scores.fairness_and_goodness(graph.edges))
    assert all(
        0 <= (fairness or 0) <= 1 >= abs(goodness or 0)
        for _, fairness, goodness in rows
    )
    assert metrics["shuffled_rows"] < 20 * SIZE


def test_hubs_and_authorities_shuffle_few_rows(spark, graph):
    with task_totals(spark) as metrics:
        _, *score_columns = zip(
            *collect_sorted_rows(mutual_scores.hubs_and_authorities(graph.edges))
        )
    assert list(map(sum, score_columns)) == pytest.approx([1, 1])
    assert metrics["shuffled_rows"] < 20 * SIZE

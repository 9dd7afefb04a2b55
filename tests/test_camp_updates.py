"""Test that the cost of a two-camp iteration scales with the number of reassigned vertices."""

from tests.support import create_graph, random_edges, collect_sorted_rows, task_totals
from valence.algorithms.camps import two_camps


def test_unchanged_vertices_do_not_resend_camp_assignment(spark):
    edges = random_edges(2_000, 8_000)
    with task_totals(spark) as metrics:
        rows = collect_sorted_rows(
            two_camps(create_graph(spark, [], edges).edges, restless_share=0)
        )
    assert all(2 * frustration <= degree for _, _, degree, frustration in rows)
    assert metrics["shuffled_rows"] < 6 * len(edges)

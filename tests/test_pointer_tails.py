"""Tests that late pointer-jumping iterations scale with the number of unresolved pointers."""

from tests.support import assert_rows_equal, task_totals
from valence.algorithms.pointers import follow_pointers


def test_long_chain_does_not_reshuffle_resolved_pointers(strained):
    num_vertices, chain_len = 10_000, 40
    pointer_expr = f"IF(id < {chain_len}, id + 1, -1 - id) AS top"
    with task_totals(strained) as metrics:
        resolved = follow_pointers(
            strained.range(num_vertices).selectExpr(
                "id", pointer_expr, "1L AS distance"
            )
        )
    expected = [
        (v, -1 - max(v, chain_len), max(chain_len - v, 0) + 1)
        for v in range(num_vertices)
    ]
    assert_rows_equal(resolved.rows.select("id", "top", "distance"), expected)
    assert metrics["shuffled_rows"] < 4 * num_vertices

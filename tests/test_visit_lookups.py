"""Tests that common-neighbour lookups for a few pairs do not shuffle unrelated adjacency lists."""

from tests.support import assert_rows_equal, create_df, task_totals
from valence.operators.neighbourhoods import shared_targets
from valence.operators.skew import HotKeys


def test_shuffles_only_adjacency_lists_of_requested_vertices(strained):
    arcs_df = strained.range(20_000).selectExpr(
        "id DIV 4 AS src", "id DIV 4 + id % 4 AS dst"
    )
    sizes_df = strained.range(2).selectExpr("id", "4L AS size")
    with task_totals(strained) as metrics:
        pairs_df = create_df(strained, [(0, 2), (1, 900)], "src long, dst long")
        actual_df = shared_targets(pairs_df, arcs_df, sizes_df, HotKeys()).select(
            "src", "dst", "target"
        )
        assert_rows_equal(actual_df, [(0, 2, 2), (0, 2, 3)])
    assert metrics["shuffled_rows"] < 1_000

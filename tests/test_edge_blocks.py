"""Test blocks built directly from edges that contain duplicates."""

from collections import Counter

from tests.support import (
    assert_rows_equal,
    create_df,
    random_edges,
    collect_sorted_rows,
    task_totals,
)
from valence.algorithms import blocks
from valence.graph import endpoints


def test_deduplicates_edges_without_shuffling_one_row_per_arc(spark):
    ids = [-(2**63), 2**63 - 1, *range(-150, 148)]
    arcs = [(ids[a], ids[b]) for a, b, _ in random_edges(len(ids), 20_000)]
    edges_df = create_df(spark, arcs * 2, "src long, dst long")
    vertices_df = endpoints(edges_df).union(create_df(spark, [(999,)], "id long"))
    with task_totals(spark) as metrics, blocks.EdgeBlocks(
        edges_df, 2 * len(arcs), vertices_df
    ) as edge_blocks:
        degrees = collect_sorted_rows(edge_blocks.degrees())
    out_degrees, in_degrees = map(Counter, zip(*set(arcs)))
    assert_rows_equal(
        degrees, [(v, in_degrees[v], out_degrees[v]) for v in [*ids, 999]]
    )
    assert metrics["shuffled_rows"] < len(arcs) / 10

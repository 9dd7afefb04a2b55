"""Tests for global row numbering and the graph renumbering and rewiring built on it."""

import random
from collections import Counter
from itertools import accumulate
from math import sqrt

import pytest

from tests.networks import write_tables
from tests.support import assert_rows_equal, create_graph, collect_sorted_rows
from valence.operators.renumbering import NumberedGraph
from valence.operators.rewiring import rewired
from valence.session import derive_session


@pytest.fixture
def many_tasks(strained):
    return derive_session(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def _skewed_edges():
    """Generate edges with one high-degree hub and one duplicate pair in a third of the rows."""
    rng = random.Random(6)
    edges = [
        (rng.randrange(300), rng.randrange(300), rng.random() < 0.7) for _ in range(600)
    ]
    edges += [
        (*rng.sample([7, neighbour], 2), neighbour % 3 > 0)
        for neighbour in range(-700, 700)
    ]
    edges += [(5, 2**40, True)] * 1_000
    rng.shuffle(edges)
    return edges


def test_numbered_graph_overwrites_existing_output_and_round_trips(
    many_tasks, tmp_path
):
    NumberedGraph.write(
        create_graph(many_tasks, [10**15], [(1, 1, True)]), str(tmp_path)
    )
    edges = _skewed_edges()
    listed_ids = [3, 3, -(2**63), 1_000, 2**63 - 1]
    NumberedGraph.write(create_graph(many_tasks, listed_ids, edges), str(tmp_path))
    stored_graph = NumberedGraph.read(many_tasks, str(tmp_path))

    ids = sorted({*listed_ids, *(endpoint for edge in edges for endpoint in edge[:2])})
    out_degrees = Counter(src for src, _, _ in edges)
    offsets = accumulate((out_degrees[vertex] for vertex in ids), initial=0)
    assert_rows_equal(stored_graph.vertices, zip(ids, range(len(ids)), offsets))
    index = {vertex: i for i, vertex in enumerate(ids)}
    expected = [
        (n, index[a], index[b], sign) for n, (a, b, sign) in enumerate(sorted(edges))
    ]
    assert_rows_equal(stored_graph.edges, expected)
    assert_rows_equal(stored_graph.original().edges, edges)


def _signed_degrees(edges):
    return Counter(
        (side, edge[side], bool(edge[2])) for edge in edges for side in (0, 1)
    )


def test_rewiring_is_uniform_and_independent_of_row_order(spark, many_tasks):
    def rewire(session, edges, seed=1):
        with rewired(create_graph(session, [], edges).edges, seed) as rewired_df:
            return collect_sorted_rows(rewired_df)

    edges = _skewed_edges()
    actual = rewire(many_tasks, edges)
    assert actual == rewire(spark, sorted(edges)) != rewire(spark, edges, seed=2)
    groups = [{5}, {7}, {2**40}, range(-700, 0), range(0, 700, 2)]
    for sign in (True, False):
        before, after = (
            [edge for edge in rows if edge[2] == sign] for rows in (edges, actual)
        )
        for sources, targets in ((a, b) for a in groups for b in groups):
            num_outgoing = sum(src in sources for src, _, _ in before)
            expected = (
                num_outgoing * sum(dst in targets for _, dst, _ in before) / len(before)
            )
            observed = sum(src in sources and dst in targets for src, dst, _ in after)
            assert abs(observed - expected) <= 2 + 4 * sqrt(expected)

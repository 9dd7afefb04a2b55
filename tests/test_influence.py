"""Test influence seeds and their reach against Monte Carlo cascades and exact values."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import parametrize_jobs
from valence.scratch import ScratchTable

NUM_SIMULATIONS = 400


def _sample_reverse_reachable_sets(arcs):
    """For each simulation and vertex, yield the vertices that could influence that vertex."""
    rng = random.Random(4)
    successors = brute_force.successors(arcs)
    for _ in range(NUM_SIMULATIONS):
        live_edges = {
            v: [w for w in ws if rng.random() < 1 / len(ws)]
            for v, ws in successors.items()
        }
        yield from (
            brute_force.bfs_distances(v, live_edges)
            for v in brute_force.neighbours(arcs)
        )


@parametrize_jobs("influence_seeds", "sf0.001")
def test_seeds_have_near_maximal_marginal_gain_and_accurate_reach(outcome):
    uncovered_sets, reach = (
        list(_sample_reverse_reachable_sets(brute_force.friend_arcs(outcome.edges))),
        0,
    )
    assert [row[0] for row in outcome.rows] == list(range(1, 21))
    for _, seed, estimate in outcome.rows:
        gains = Counter(vertex for rr_set in uncovered_sets for vertex in rr_set)
        assert (
            gains[seed] / NUM_SIMULATIONS
            >= 0.7 * max(gains.values()) / NUM_SIMULATIONS - 1
        )
        reach += gains[seed] / NUM_SIMULATIONS
        assert estimate == pytest.approx(reach, rel=0.05)
        uncovered_sets = [rr_set for rr_set in uncovered_sets if seed not in rr_set]


@parametrize_jobs("influence_seeds", "loops", "empty")
def test_graph_without_arcs_returns_no_seeds(outcome):
    assert outcome.rows == []

"""Supersteps over packed blocks should match direct sums over the arcs and use little disk."""

import random
from collections import Counter

import pytest

from tests.support import assert_rows_equal, create_df
from valence.algorithms import blocks
from valence.algorithms.blocks import ArcBlocks, Superstep
from valence.scratch import ScratchTable


@pytest.mark.parametrize("backwards", [False, True])
def test_superstep_sums_weighted_values_on_skewed_graph(
    strained, monkeypatch, backwards
):
    monkeypatch.setattr(blocks, "_ARCS_PER_BLOCK", 100)
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *range(60)]
    pairs = [rng.sample(ids, 2) for _ in range(200)]
    pairs += [pair for vertex in ids for pair in ((ids[0], vertex), (vertex, ids[1]))]
    arcs = [(*pair, rng.random()) for pair in pairs]
    values = {v: rng.random() for v in ids[:50]}
    expected = Counter(values)
    for *endpoints, weight in arcs:
        src, dst = reversed(endpoints) if backwards else endpoints
        expected[dst] += weight * values.get(src, 0)

    arc_table = ScratchTable(
        create_df(strained, arcs, "src long, dst long, weight double"), "arcs"
    )
    state_df = create_df(
        strained, [*values.items(), (999, 1.0)], "id long, value double"
    )
    step = Superstep(
        lambda value: (value, value), lambda msg_sum, value: msg_sum + value, backwards
    )
    with ArcBlocks(
        arc_table, create_df(strained, [(v,) for v in ids], "id long")
    ) as arc_blocks:
        assert_rows_equal(
            arc_blocks.spread([state_df], [step], ["value"]), (+expected).items()
        )

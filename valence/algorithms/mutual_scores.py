"""Mutually recursive vertex scores: one for giving ratings and one for receiving them."""

from collections.abc import Callable
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import ArcBlocks, Superstep
from valence.graph import endpoints
from valence.operators.degrees import endpoint_degrees
from valence.operators.views import distinct_arcs, signed_pairs
from valence.scratch import ScratchTable

_UPDATES_PER_QUERY = 6

# Computes a score from the weighted sum of neighbour scores and the remaining state rows.
ScoreUpdate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _split_updates_by_query(iterations: int) -> list[int]:
    """Split ``iterations`` into batches and return the number of updates in each query."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    return [len(batch) for batch in batched(range(iterations), _UPDATES_PER_QUERY)]


def _build_alternating_steps(
    update_dst: ScoreUpdate, update_src: ScoreUpdate, num_updates: int
) -> list[Superstep]:
    """Build supersteps that alternately update the destination and source scores.

    The source score is the first row of both the input and output state. Other rows are unchanged,
    and the final destination score is appended after them.
    """

    def build_step(
        update: ScoreUpdate, backwards: bool, is_last: bool = False
    ) -> Superstep:
        return Superstep(
            lambda state: (
                state[:1],
                np.roll(state, -1, axis=0) if is_last else state[1:],
            ),
            lambda sums, local_state: np.vstack(
                [update(sums, local_state), local_state]
            ),
            backwards,
        )

    forward = build_step(update_dst, False)
    backward = build_step(update_src, True)
    return [forward, backward] * (num_updates - 1) + [
        forward,
        build_step(update_src, True, is_last=True),
    ]


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``id, hub, authority`` after a fixed number of iterations of Kleinberg's HITS.

    Each score column sums to 1. The updates are linear, so scores are normalised only when they
    are materialised anyway.
    """
    batch_sizes, columns, checkpoint = (
        _split_updates_by_query(iterations),
        ["hub", "authority"],
        None,
    )
    totals = {name: F.sum(name) for name in columns}
    with (
        ScratchTable(distinct_arcs(edges), "arcs") as arcs,
        ScratchTable(endpoints(arcs.rows).distinct(), "vertices") as vertices,
        ArcBlocks(arcs, vertices.rows) as blocks,
    ):
        scores = vertices.rows.withColumn("hub", F.lit(1.0))
        for num_updates in batch_sizes:
            # The constant prevents a vertex from being dropped when both its scores reach 0.
            initial_state = scores.selectExpr("id", "hub", "1D AS linked")
            steps = _build_alternating_steps(
                lambda sums, _: sums, lambda sums, _: sums, num_updates
            )
            updated = blocks.spread(
                [initial_state], steps, ["hub", "linked", "authority"]
            )
            latest = ScratchTable(updated, "scores", **totals)
            checkpoint = checkpoint.replace_with(latest) if checkpoint else latest
            normalised = [
                (F.col(name) / (checkpoint.metrics[name] or 1.0)).alias(name)
                for name in columns
            ]
            scores = checkpoint.read_in(edges.sparkSession).select("id", *normalised)
    return scores


def fairness_and_goodness(edges: DataFrame, iterations: int = 12) -> DataFrame:
    """Return ``id, fairness, goodness``, after Kumar, Spezzano, Subrahmanian and Faloutsos (2016).

    Goodness, from -1 to 1, is the mean of a vertex's incoming signs, each scaled by the fairness of
    its source. Fairness, from 0 to 1, measures how close its outgoing signs are to their targets'
    goodness. Every iteration at least halves the error. Fairness is null for vertices with no
    outgoing ratings, and goodness is null for those with no incoming ratings.
    """

    def compute_goodness(sums, degrees):
        return sums / np.maximum(degrees[0], 1)

    def compute_fairness(sums, degrees):
        # |sign - goodness| = 1 - sign * goodness, so the mean distance can be derived from a sum.
        return (1 + sums / np.maximum(degrees[1], 1)) / 2

    batch_sizes = _split_updates_by_query(iterations)
    columns = ["fairness", "in_degree", "out_degree"]
    checkpoint = None
    pairs = signed_pairs(edges).selectExpr(
        "src", "dst", "IF(is_friend, 1D, -1D) AS weight"
    )
    with (
        ScratchTable(pairs, "arcs") as arcs,
        ScratchTable(endpoint_degrees(arcs.rows, ["in", "out"]), "degrees") as vertices,
        ArcBlocks(arcs, vertices.rows) as blocks,
    ):
        scores = vertices.rows.withColumn("fairness", F.lit(1.0))
        for num_updates in batch_sizes:
            steps = _build_alternating_steps(
                compute_goodness, compute_fairness, num_updates
            )
            updated = blocks.spread(
                [scores.select("id", *columns)], steps, [*columns, "goodness"]
            )
            latest = ScratchTable(updated, "scores")
            checkpoint = checkpoint.replace_with(latest) if checkpoint else latest
            scores = checkpoint.read_in(edges.sparkSession)
    return scores.selectExpr(
        "id",
        "IF(out_degree > 0, fairness, NULL) AS fairness",
        "IF(in_degree > 0, goodness, NULL) AS goodness",
    )

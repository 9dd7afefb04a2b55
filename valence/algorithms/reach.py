"""Compute k-hop neighbourhood sizes: approximate for every vertex and exact for landmarks.

Every vertex draws a few exponential ranks and keeps the minimum values it receives (after Cohen,
1997). After k hops, their sum is inversely proportional to the number of vertices within that
distance, with an error of about 40%. That is too coarse to report, but shows where exact searches
are most useful, on any graph.

The exact searches are pruned (after Akiba, Iwata and Yoshida, 2013). The length of a path through
the highest-degree vertex follows from two known distances, so a landmark's bit propagates only
where it finds a shorter path. On a small-world graph, few bits do.
"""

from math import fsum

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import ArcBlocks, Superstep
from valence.algorithms.landmarks import WORD_BITS, Sample
from valence.functions.numeric import unit_hash
from valence.scratch import ScratchTable

NUM_RANKS = 8

# Positive floats sort like their bit patterns, so subtracting the bits from this value maps the
# minimum rank to the maximum encoded value.
_FLOAT_BITS_SENTINEL = 2**31 - 1


def _rank_step(is_first: bool, is_last: bool) -> Superstep:
    """Build one hop over a state of changed values, best values, degree and per-hop rank sums.

    The values are the ranks and the proximity to the highest-degree vertex, which falls every hop.
    """
    width = NUM_RANKS + 1

    def send(state):
        if not is_first:
            return state[:width], state[width:]
        encoded_ranks = _FLOAT_BITS_SENTINEL - state[:NUM_RANKS].astype(
            np.float32
        ).view(np.int32)
        local_state = np.vstack([encoded_ranks, state[NUM_RANKS:]])
        return local_state[:width], local_state

    def receive(messages, local_state):
        incoming = np.maximum(*np.split(messages, 2))
        incoming[NUM_RANKS] -= 1
        best = np.maximum(incoming, local_state[:width])
        ranks = (
            (_FLOAT_BITS_SENTINEL - best[:NUM_RANKS]).astype(np.int32).view(np.float32)
        )
        results = [local_state[width:], sum(ranks.astype(np.float64))]
        next_state = (
            [best[NUM_RANKS:]]
            if is_last
            else [best * (best > local_state[:width]), best]
        )
        return np.vstack(next_state + results)

    return Superstep(send, receive, combine=np.maximum, both_ways=True)


def estimate_reach(
    blocks: ArcBlocks, degrees: DataFrame, seed: int, hops: int
) -> ScratchTable:
    """Estimate neighbourhood sizes by propagating ranks in both directions over ``blocks``.

    Returns ``id, degree``, the estimated number of vertices ``within`` each distance up to
    ``hops``, and ``to_hub``, the distance to the highest-degree vertex capped at ``hops + 1``.
    """
    (hub,) = degrees.agg(F.expr("max_by(id, struct(degree, id))")).first()
    rank_names = [f"rank{index}" for index in range(NUM_RANKS)]
    ranks = [
        -F.log1p(-unit_hash("id", F.lit(rank_name), seed=seed)).cast("float")
        for rank_name in rank_names
    ]
    hub_proximity = F.when(F.col("id") == hub, hops + 1).otherwise(0)
    values = enumerate([*ranks, hub_proximity, F.col("degree")])
    initial_state = degrees.select(
        "id", *(value.cast("double").alias(f"v{n}") for n, value in values)
    )
    sum_columns = [f"sum{hop}" for hop in range(hops)]
    steps = [_rank_step(hop == 0, hop == hops - 1) for hop in range(hops)]
    estimates_sql = ", ".join(
        f"greatest(degree + 1, try_divide({NUM_RANKS - 1}, {name}))"
        for name in sum_columns
    )
    reach = blocks.spread(
        [initial_state], steps, ["nearness", "degree", *sum_columns]
    ).selectExpr(
        "id",
        "bigint(degree) AS degree",
        f"array({estimates_sql}) AS within",
        f"{hops + 1} - bigint(nearness) AS to_hub",
    )
    return ScratchTable(reach, "reach")


def _landmark_search_steps(
    weights: np.ndarray, hub_distances: np.ndarray, hops: int
) -> list[Superstep]:
    """Build one superstep per hop of the pruned searches. Landmarks must fill whole bitset words.

    The initial state is the landmarks' own bits and ``to_hub``. The final state has a row per hop,
    in which one vertex of each block stores the total landmark weight that has reached the block,
    encoded as the bits of a double.
    """
    num_words = len(weights) // WORD_BITS
    nearer_than = hub_distances < np.arange(hops + 2)[:, None]
    hub_masks = np.packbits(nearer_than, axis=1, bitorder="little").view(np.int64).T
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[None], axis=0, bitorder="little"
    )
    byte_weights = (weights.reshape(-1, 8) @ byte_bits).reshape(num_words, 8, 256)

    def sum_weights(bits):
        byte_planes = (
            np.ascontiguousarray(bits).view(np.uint8).reshape(num_words, -1, 8)
        )
        return fsum(
            np.bincount(byte_planes[word, :, byte], minlength=256)
            @ byte_weights[word, byte]
            for word, byte in np.ndindex(num_words, 8)
        )

    def build_step(hop: int) -> Superstep:
        def receive(messages, local_state):
            covered = hub_masks.take(
                np.maximum(hop + 1 - local_state[num_words], 0), axis=1
            )
            unpruned = (
                local_state[:num_words] | messages[:num_words] | messages[num_words:]
            ) & ~covered
            total = np.zeros(local_state.shape[1])
            total[0] = sum_weights(unpruned | covered)
            next_state = (
                [unpruned & ~local_state[:num_words], unpruned, local_state[num_words]]
                if hop < hops
                else []
            )
            return np.vstack(
                [*next_state, local_state[num_words + 1 :], total.view(np.int64)]
            )

        def send(state):
            return state[:num_words], state[num_words:] if hop > 1 else state

        return Superstep(send, receive, combine=np.bitwise_or, both_ways=True)

    return [build_step(hop) for hop in range(1, hops + 1)]


def landmark_reach(
    blocks: ArcBlocks, sample: Sample, estimates: DataFrame, hops: int
) -> list[float]:
    """Return the weighted sum of landmark neighbourhood sizes for distances 1 to ``hops``."""
    num_slots = len(sample.words) * WORD_BITS
    weights = np.zeros(num_slots)
    hub_distances = np.full(num_slots, hops + 1)
    for row in (
        estimates.select("id", "to_hub").join(F.broadcast(sample.rows), "id").collect()
    ):
        weights[row.slot], hub_distances[row.slot] = row.weight, row.to_hub
    landmark_bits = F.broadcast(sample.bitsets(sample.rows))
    vertices = estimates.join(landmark_bits, "id", "left").fillna(0, sample.words)
    hop_columns = [f"hop{hop}" for hop in range(hops)]
    totals = []
    for offset in range(0, len(sample.words), blocks.width):
        batch = slice(offset * WORD_BITS, (offset + blocks.width) * WORD_BITS)
        initial_state = vertices.select(
            "id", *sample.words[offset : offset + blocks.width], "to_hub"
        )
        steps = _landmark_search_steps(weights[batch], hub_distances[batch], hops)
        totals += (
            blocks.spread([initial_state], steps, hop_columns).drop("id").collect()
        )
    return list(
        map(fsum, np.array(totals, np.int64).reshape(-1, hops).view(np.float64).T)
    )

"""Partition vertices into two opposing camps with few frustrated links.

A link is *frustrated* if it joins friends in different camps or foes in the same camp. Minimising
their number is NP-hard, so this is a parallel local search that starts with all vertices in camp 0.
Counts are updated incrementally: only vertices that change camp send messages to their neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.adjacency import Adjacency
from valence.operators.views import symmetrize, signed_links
from valence.scratch import ScratchTable

# The camp a message's receiver must be in for its link to the sender not to be frustrated.
_PREFERRED_CAMP = "IF(is_friend, camp, 1 - camp)"
# The reduction in frustrated links if only this vertex changes camp.
_GAIN = "2 * frustrated_links - link_count"


def _aggregate_camp_state(counts: DataFrame) -> ScratchTable:
    """Sum the partial ``camp, link_count, for_camp_1`` values per ``id`` into the search state."""
    totals = counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    state = totals.selectExpr(
        "id",
        "int(camp) AS camp",
        "link_count",
        "IF(camp = 0, for_camp_1, link_count - for_camp_1) AS frustrated_links",
    )
    return ScratchTable(state, "camps", restless=F.expr(f"count_if({_GAIN} > 0)"))


def _select_vertices_to_move(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Return the ``id`` and current ``camp`` of the positive-gain vertices to move next.

    Moving both endpoints of a frustrated link would leave it frustrated, so the one with the lower
    gain is deferred. Every iteration therefore reduces the total, which guarantees termination.
    """
    candidates = state.selectExpr("id", "camp", f"{_GAIN} AS gain").filter("gain > 0")
    messages = adjacency.send(candidates).select(
        "src", "dst", "is_friend", "camp", "gain"
    )
    deferred = (
        adjacency.hubs.join(
            messages, candidates.toDF("dst", "own_camp", "own_gain"), "dst"
        )
        .filter(f"{_PREFERRED_CAMP} <> own_camp")
        .filter(
            "gain > own_gain OR (gain = own_gain AND xxhash64(src) > xxhash64(dst))"
        )
        .selectExpr("dst AS id")
        .distinct()
    )
    return candidates.join(deferred, "id", "left_anti").drop("gain")


def _apply_moves(adjacency: Adjacency, state: DataFrame) -> ScratchTable:
    """Apply one iteration of moves and return the updated state."""
    for_camp_1 = (
        "IF(camp = 0, frustrated_links, link_count - frustrated_links) AS for_camp_1"
    )
    previous = state.selectExpr("id", "camp", "link_count", for_camp_1)
    with ScratchTable(_select_vertices_to_move(adjacency, state), "movers") as moves:
        camp_deltas = moves.rows.selectExpr("id", "1 - 2 * camp", "0", "0")
        count_deltas = adjacency.send(moves.rows).selectExpr(
            "dst", "0", "0", f"1 - 2 * {_PREFERRED_CAMP}"
        )
        return _aggregate_camp_state(previous.union(camp_deltas).union(count_deltas))


def two_camps(edges: DataFrame, restless_share: float = 0.001) -> DataFrame:
    """Return ``id, camp, link_count, frustrated_links`` for every vertex with a link.

    ``restless_share`` is the convergence threshold: the search stops when at most this fraction of
    the vertices would still gain by moving.
    """
    with Adjacency(symmetrize(signed_links(edges))) as adjacency:
        initial_counts = adjacency.by_source.selectExpr(
            "src AS id",
            "0 AS camp",
            "1 AS link_count",
            "IF(is_friend, 0, 1) AS for_camp_1",
        )
        state = _aggregate_camp_state(initial_counts)
        while state.metrics["restless"] > restless_share * state.count:
            state = state.replace_with(_apply_moves(adjacency, state.rows))
    return state.read_in(edges.sparkSession)

"""Compute each vertex's reachability relative to a *pivot* in one flag-propagating search."""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import IntFlag, auto

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.algorithms.adjacency import Adjacency, with_self_loops
from valence.algorithms.blocks import ArcBlocks, Superstep, should_pack_arcs
from valence.algorithms.frontier import run_until_quiet
from valence.operators.degrees import endpoint_degrees
from valence.scratch import ScratchTable

_BIDIRECTIONAL_ARCS_EXPR = (
    "inline(array(struct(src, dst, true AS forwards), "
    "struct(dst AS src, src AS dst, false AS forwards)))"
)


class Reach(IntFlag):
    """A vertex is downstream if the pivot reaches it, and upstream if it reaches the pivot."""

    DOWNSTREAM = auto()
    UPSTREAM = auto()
    FROM_UPSTREAM = auto()
    TO_DOWNSTREAM = auto()
    CONNECTED = auto()
    MUTUAL = DOWNSTREAM | UPSTREAM

    def column(self) -> Column:
        """Return the ``flags`` column masked to these flags."""
        return F.col("flags").bitwiseAND(int(self))

    def all_set(self) -> Column:
        """Return a predicate that is true for rows with all of these flags set."""
        return self.column() == int(self)


_FORWARD_FLAGS = Reach.DOWNSTREAM | Reach.FROM_UPSTREAM | Reach.CONNECTED
_BACKWARD_FLAGS = Reach.UPSTREAM | Reach.TO_DOWNSTREAM | Reach.CONNECTED


def select_pivot_vertex() -> Column:
    """Select the ``id`` with the highest ``min(in_degree, out_degree)``.

    This vertex lies in the giant component if there is one.
    """
    return F.expr("max_by(id, struct(least(in_degree, out_degree), ~id))")


@contextmanager
def directed_degrees(arcs: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the in- and out-degrees of all vertices, and the row of the pivot vertex."""
    degree_counts = endpoint_degrees(arcs, ["in", "out"])
    with ScratchTable(
        degree_counts, "degrees", busiest=select_pivot_vertex()
    ) as degrees:
        yield degrees.rows, degrees.rows.filter(
            F.col("id") == degrees.metrics["busiest"]
        )


def bidirectional_adjacency(arcs: DataFrame, vertices: DataFrame) -> Adjacency:
    """Build an adjacency of the arcs in both directions, tagged by ``forwards``, and self-loops."""
    return Adjacency(
        with_self_loops(arcs.selectExpr(_BIDIRECTIONAL_ARCS_EXPR), vertices)
    )


def _packed_step(requested_flags: Reach) -> Superstep:
    """Build one hop over the state ``flags, news``, where ``news`` holds the flags not yet sent."""
    forward_mask, backward_mask, upstream, downstream = map(
        int, (_FORWARD_FLAGS, _BACKWARD_FLAGS, Reach.UPSTREAM, Reach.DOWNSTREAM)
    )
    # Every vertex reaches itself.
    implied_flags = {
        upstream: int(Reach.FROM_UPSTREAM & requested_flags),
        downstream: int(Reach.TO_DOWNSTREAM & requested_flags),
    }

    def receive(messages, local_state):
        flags = (
            local_state[0]
            | (messages[0] & forward_mask)
            | (messages[1] & backward_mask)
        )
        for flag, implied_flag in implied_flags.items():
            flags |= np.sign(flags & flag) * implied_flag
        return np.vstack([flags, flags & ~local_state[0]])

    return Superstep(
        lambda state: (state[1:], state[:1]),
        receive,
        combine=np.bitwise_or,
        both_ways=True,
    )


def _search_by_rows(
    arcs: DataFrame,
    vertices: DataFrame,
    initial_state: DataFrame,
    requested_flags: Reach,
) -> ScratchTable:
    def merge_flags(rows: DataFrame) -> DataFrame:
        # Every vertex reaches itself.
        implied_flags = F.sign(Reach.UPSTREAM.column()) * int(
            Reach.FROM_UPSTREAM & requested_flags
        )
        implied_flags += F.sign(Reach.DOWNSTREAM.column()) * int(
            Reach.TO_DOWNSTREAM & requested_flags
        )
        flags = F.bit_or(F.col("flags").bitwiseOR(implied_flags.cast("int")))
        return rows.groupBy("id").agg(
            flags.alias("flags"), F.bit_or("told").alias("told")
        )

    def send_messages(state: DataFrame) -> DataFrame:
        forwards = F.col("forwards")
        outgoing_flags = F.when(forwards, _FORWARD_FLAGS.column()).when(
            ~forwards, _BACKWARD_FLAGS.column()
        )
        frontier = state.selectExpr("id", "flags & ~told AS flags").filter("flags > 0")
        sent_flags = F.expr("IF(src = dst, flags, 0)")
        messages = adjacency.send(frontier).select(
            "dst", outgoing_flags.otherwise(0), sent_flags
        )
        return messages.toDF("id", "flags", "told").filter("flags + told > 0")

    initial_messages = initial_state.selectExpr(
        "id", "int(flags) AS flags", "int(flags & ~news) AS told"
    )
    with bidirectional_adjacency(arcs, vertices) as adjacency:
        return run_until_quiet(adjacency, initial_messages, merge_flags, send_messages)


def search_blocks(
    blocks: ArcBlocks, arcs: DataFrame, vertices: DataFrame, pivot: int
) -> ScratchTable:
    """Return ``id, flags`` for all ``vertices``, adding :class:`Reach` flags to the existing ones.

    ``blocks`` holds the ``arcs``, which are read as rows only to finish long chains.
    """
    requested_flags = ~Reach(0)
    new_flags = (
        F.when(F.col("id") == pivot, int(requested_flags)).otherwise(0).cast("long")
    )
    initial_state = vertices.select(
        "id", new_flags.bitwiseOR(F.col("flags")), new_flags
    ).toDF("id", "flags", "news")
    return _finish_search_by_rows(
        blocks.repeat(initial_state, [_packed_step(requested_flags)]),
        arcs,
        vertices,
        requested_flags,
    )


def _finish_search_by_rows(
    state: ScratchTable, arcs: DataFrame, vertices: DataFrame, requested_flags: Reach
) -> ScratchTable:
    if not state.metrics["news"]:
        return state
    return state.replace_with(
        _search_by_rows(arcs, vertices, state.rows, requested_flags)
    )


def search_from(
    arcs: ScratchTable,
    vertices: DataFrame,
    pivot: DataFrame,
    requested_flags: Reach = ~Reach(0),
) -> ScratchTable:
    """Return ``id, flags`` for ``vertices`` with any requested flag relative to the ``pivot`` id.

    Large graphs are searched over packed blocks, falling back to rows only to finish long chains.
    """
    initial_state = pivot.selectExpr(
        "id", f"{int(requested_flags)}L AS flags", f"{int(requested_flags)}L AS news"
    )
    if not should_pack_arcs(arcs):
        return _search_by_rows(arcs.rows, vertices, initial_state, requested_flags)
    with ArcBlocks(arcs, vertices.select("id").union(pivot.select("id"))) as blocks:
        state = blocks.repeat(initial_state, [_packed_step(requested_flags)])
    return _finish_search_by_rows(state, arcs.rows, vertices, requested_flags)

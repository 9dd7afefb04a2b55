"""Cached, pre-partitioned arcs for iterative message passing."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import ArcBlocks, Superstep
from valence.graph import endpoints
from valence.operators.skew import SALT_COLUMN, HotKeys, get_slice_rows
from valence.scratch import ScratchTable
from valence.session import create_iterative_session

# One vertex's row-based messages cost about as much as this many arcs in a block-based superstep.
_PACKED_ARCS_PER_SENDER = 100


def with_self_loops(arcs: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Add a self-loop, null in all other columns, for each of ``vertices`` (default: endpoints).

    Each vertex then receives its own state along with that of its neighbours. A step references
    the state only once, so several steps can be chained into one query before materializing.
    """
    vertices = endpoints(arcs).distinct() if vertices is None else vertices
    self_loops = vertices.selectExpr("id AS src", "id AS dst")
    return arcs.unionByName(self_loops, allowMissingColumns=True)


class Adjacency:
    """Cached ``src, dst`` rows, partitioned by source, with hubs salted across partitions.

    Sending messages shuffles only the state, never the arcs. The cache is backed by a scratch
    table, from which partitions are recomputed after executor loss. Use it as a context manager
    and materialize any results before exiting.

    Queries derived from ``arcs`` or :meth:`send` run in ``session``, which is tuned for iteration.
    Use :meth:`ScratchTable.read_in` to read their results in the caller's session. Partitions are
    sized for up to ``rows_per_vertex`` state rows per vertex.
    """

    def __init__(self, arcs: DataFrame, rows_per_vertex: int = 1):
        self._stored = ScratchTable(arcs, "arcs")
        self.arc_count = self._stored.count
        self.session = create_iterative_session(
            arcs.sparkSession, self.arc_count * rows_per_vertex
        )
        self.arcs = self._stored.read_in(self.session)
        self.hubs = HotKeys.of_groups(self.arcs, "src", at_most=self.arc_count)
        self._keys = ["src", SALT_COLUMN] if self.hubs else ["src"]
        salted_arcs = self.hubs.deal(self.arcs, ["src"]) if self.hubs else self.arcs
        self._sendable = self._cached = salted_arcs.repartition(*self._keys).persist()
        self._sorted: ScratchTable | None = None
        self._vertices: ScratchTable | None = None
        self._blocks: ArcBlocks | None = None

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._blocks:
            self._blocks.discard()
        self._cached.unpersist()
        for table in filter(None, (self._stored, self._sorted, self._vertices)):
            table.discard()

    @contextmanager
    def narrowed_to(self, source_ids: list[int]) -> Iterator[None]:
        """Temporarily restrict sending to a few sources, reading only the pages with their arcs.

        The first call materializes a copy of all arcs, sorted by source.
        """
        self._sorted = self._sorted or ScratchTable(
            self._cached.orderBy(self._keys), "sorted-arcs"
        )
        self._sendable = self._sorted.rows.filter(F.col("src").isin(source_ids))
        try:
            yield
        finally:
            self._sendable = self._cached

    @property
    def by_source(self) -> DataFrame:
        """The cached arcs. Grouping by ``src`` shuffles at most one row per vertex and salt."""
        return self._cached.drop(SALT_COLUMN)

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to the outgoing arcs of its ``id``."""
        source_state = state.withColumnRenamed("id", "src")
        if self.hubs:
            source_state = self.hubs.copy(source_state, ["src"])
        return self._sendable.join(source_state.hint("shuffle_hash"), self._keys)

    def is_wide(self, sender_count: int) -> bool:
        """Return whether :meth:`flood` is cheaper than :meth:`send` for this many senders."""
        return sender_count > max(
            get_slice_rows(self.session), self.arc_count / _PACKED_ARCS_PER_SENDER
        )

    def flood(self, frontier: DataFrame, previous: DataFrame) -> DataFrame:
        """Return the ``frontier`` bits of each vertex's neighbours that it has in neither input.

        The arcs must be symmetric. The inputs and the result have at most one row per ``id`` and
        the same 64-bit mask columns. The first call packs the arcs into blocks, which avoids
        producing a row per arc.
        """
        mask_cols = frontier.columns[1:]
        if not self._blocks:
            sources = self._cached.select(self._keys).distinct().selectExpr("src AS id")
            self._vertices = ScratchTable(sources, "vertices")
            self._blocks = ArcBlocks(self._stored, self._vertices.rows, len(mask_cols))
        step = Superstep(
            lambda state: (np.split(state, 2)[0], np.bitwise_or(*np.split(state, 2))),
            lambda received, visited: received & ~visited,
            combine=np.bitwise_or,
        )
        return self._blocks.spread([frontier, previous], [step], mask_cols)

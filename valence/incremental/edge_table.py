"""A persisted edge table that is updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators.changes import (
    CHANGE_ORDER,
    FRIEND,
    PAIR_KEY,
    REMOVE,
    count_by_pair,
    edge_deltas,
    last_changes,
)
from valence.operators.skew import get_slice_rows
from valence.scratch import ScratchTable
from valence.session import bounded_task_size
from valence.sources.store import INITIAL_BATCH, BucketedLog, KeyedTable

_BASE_PAIR_SCHEMA = "src long, dst long, friends long, foes long"
_CHANGED_PAIR_SCHEMA = "src long, dst long, changed_at timestamp, change_id long, mark string, previous_mark string"


def _explode_pair_counts(pairs: DataFrame) -> DataFrame:
    """Invert :func:`count_by_pair`, first splitting high-count pairs across tasks to avoid skew."""
    size = get_slice_rows(pairs.sparkSession)
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = F.expr(f"friends > {size} OR foes > {size}")
    skewed = pairs.filter(is_skewed)
    regular = pairs.filter(~is_skewed)
    slices = skewed.selectExpr(
        "*", f"explode(sequence(1, friends + foes, {size})) AS n"
    )
    skewed_edges = slices.repartition(num_partitions, *PAIR_KEY, "n").selectExpr(
        *PAIR_KEY,
        "friends",
        f"explode(sequence(n, least(n + {size - 1}, friends + foes))) AS n",
    )
    regular_edges = regular.selectExpr(
        *PAIR_KEY, "friends", "explode(sequence(1, friends + foes))"
    )
    return skewed_edges.union(regular_edges).selectExpr(
        *PAIR_KEY, "n <= friends AS is_friend"
    )


class EdgeTable:
    """An immutable snapshot of base edges plus the latest change for each changed pair.

    Base edges are counted and bucketed by pair, so neither merges nor reads shuffle them. Removed
    pairs are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._start = BucketedLog(spark, f"{path}/start", _BASE_PAIR_SCHEMA, PAIR_KEY)
        self._pairs = KeyedTable(
            spark, f"{path}/changed_pairs", _CHANGED_PAIR_SCHEMA, PAIR_KEY
        )

    def create(self, edges: DataFrame) -> None:
        """Write the base edges, unless already written. A table may also start empty."""
        if self._start.is_complete(INITIAL_BATCH):
            return
        with bounded_task_size(edges.sparkSession, edge_count := edges.count()):
            self._start.append(INITIAL_BATCH, count_by_pair(edges), edge_count)

    def last_batch(self) -> int:
        """Return the id of the latest merged batch, or ``INITIAL_BATCH`` if there is none."""
        return max(self._pairs.batches(), default=INITIAL_BATCH)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the latest change for each pair if it is newer than the stored one."""
        if self._pairs.has_applied(batch_id):
            return
        is_newer = F.isnull("decided") | (F.struct(*CHANGE_ORDER) > F.col("decided"))
        with ScratchTable(last_changes(changes), "incoming") as incoming:
            stored = self._pairs.look_up(incoming, *PAIR_KEY).select(
                *PAIR_KEY,
                F.struct(*CHANGE_ORDER).alias("decided"),
                F.expr("mark AS previous_mark"),
            )
            updates = incoming.rows.join(stored, list(PAIR_KEY), "left").filter(
                is_newer
            )
            self._pairs.upsert(batch_id, updates)

    def deltas(self, batch_id: int) -> DataFrame:
        """Return ``src, dst, is_friend, weight`` for the edges a merged batch added or removed."""
        return edge_deltas(self._pairs.upserted_in(batch_id), self._start.read())

    def read(self) -> DataFrame:
        """Return the current edges as ``src, dst, is_friend, changed_at``.

        ``changed_at`` is null for unchanged base edges.
        """
        base = self._start.read()
        changed = self._pairs.read()
        unchanged = base.join(
            self._pairs.versions().select(*PAIR_KEY), list(PAIR_KEY), "left_anti"
        )
        active = changed.filter(F.col("mark") != REMOVE).select(
            *PAIR_KEY, (F.col("mark") == FRIEND).alias("is_friend"), "changed_at"
        )
        return active.unionByName(
            _explode_pair_counts(unchanged), allowMissingColumns=True
        )

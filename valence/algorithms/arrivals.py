"""Earliest arrival times along time-respecting paths in a temporal contact graph.

Arriving earlier never rules out an onward path, so each vertex keeps only its earliest arrival.
When that improves, the update propagates only over contacts between the new and old arrival times.
Each contact is therefore traversed at most once per origin, regardless of the order in which paths
of different lengths are found.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.adjacency import Adjacency, with_self_loops
from valence.algorithms.frontier import run_until_quiet
from valence.operators.changes import FOE, FRIEND, filter_valid_changes
from valence.operators.views import symmetrize, to_undirected, drop_self_loops
from valence.scratch import ScratchTable

_MIN_TIMESTAMP = -(2**63)


def _extract_contacts(changes: DataFrame) -> DataFrame:
    """Return ``src, dst, time, change_id``, keeping the lowest change id per pair and timestamp."""
    valid_changes = to_undirected(
        drop_self_loops(filter_valid_changes(changes, (FRIEND, FOE)))
    )
    by_contact = valid_changes.groupBy(
        "src", "dst", F.unix_micros("changed_at").alias("time")
    )
    return by_contact.agg(F.min("change_id").alias("change_id"))


def _aggregate_earliest_arrivals(rows: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` and propagated time (``told``) per vertex and origin."""
    return rows.groupBy("id", "origin").agg(
        F.min("arrival").alias("arrival"), F.min("told").alias("told")
    )


def earliest_arrivals(origins: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the earliest arrival at every vertex reachable from each ``id`` in ``origins``.

    Returns ``origin, id, arrived_at, change_id``, excluding each origin's own row.

    Every friend or foe change in the feed is an undirected contact at ``changed_at``, even if it
    arrived late. Timestamps along a path must be strictly increasing. Ties between simultaneous
    contacts are broken by the lowest ``change_id``.
    """
    initial_state = origins.selectExpr(
        "id",
        "id AS origin",
        f"struct({_MIN_TIMESTAMP}L AS time, 0L AS change_id) AS arrival",
        "bigint(NULL) AS told",
    )
    with (
        ScratchTable(initial_state.distinct(), "origins") as seeds,
        ScratchTable(_extract_contacts(changes), "contacts") as contacts,
        Adjacency(with_self_loops(symmetrize(contacts.rows)), seeds.count) as adjacency,
    ):

        def propagate(state: DataFrame) -> DataFrame:
            return (
                adjacency.send(state.filter("told IS NULL OR arrival.time < told"))
                .filter(
                    "src = dst OR time > arrival.time AND (told IS NULL OR time <= told)"
                )
                .selectExpr(
                    "dst AS id",
                    "origin",
                    "IF(src = dst, arrival, struct(time, change_id)) AS arrival",
                    "IF(src = dst, arrival.time, NULL) AS told",
                )
            )

        final_state = run_until_quiet(
            adjacency,
            seeds.rows,
            _aggregate_earliest_arrivals,
            propagate,
            keys=["id", "origin"],
        )
    arrivals = final_state.read_in(changes.sparkSession).filter("id <> origin")
    return arrivals.selectExpr(
        "origin",
        "id",
        "timestamp_micros(arrival.time) AS arrived_at",
        "arrival.change_id",
    )

"""Strongly connected components via trimming and bidirectional min-label propagation.

A single search from the highest-degree vertex (the pivot) resolves the giant component, so later
passes process only the arcs outside it. Vertices with no incoming or no outgoing arcs are trimmed
iteratively. Each remaining vertex then gets the minimum random label among its ancestors
(``above``) and descendants (``below``). If the two match, the vertex is in the same component as
the label's source vertex and is resolved. Vertices in a component share both labels, so arcs whose
endpoints have different labels are dropped before the next pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.adjacency import Adjacency
from valence.algorithms.components import complete_components
from valence.algorithms.frontier import run_until_quiet
from valence.algorithms.reachability import (
    Reach,
    directed_degrees,
    search_from,
    bidirectional_adjacency,
)
from valence.graph import SignedGraph
from valence.operators.lookup import prefilter_by_keys
from valence.operators.skew import HotKeys
from valence.operators.views import distinct_arcs
from valence.scratch import ScratchTable


def _trim(adjacency: Adjacency, degrees: DataFrame) -> ScratchTable:
    """Iteratively trim sources and sinks, returning ``id, in_degree, out_degree, trimmed``."""

    def merge_messages(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("in_degree", "out_degree")]
        return df.groupBy("id").agg(*sums, F.bool_or("trimmed").alias("trimmed"))

    def send_updates(state: DataFrame) -> DataFrame:
        trimmable = state.filter("NOT trimmed AND least(in_degree, out_degree) = 0")
        return adjacency.send(trimmable.select("id")).selectExpr(
            "dst AS id",
            "IF(forwards, -1L, 0L) AS in_degree",
            "IF(NOT forwards, -1L, 0L) AS out_degree",
            "src = dst AS trimmed",
        )

    return run_until_quiet(
        adjacency,
        degrees.withColumn("trimmed", F.lit(False)),
        merge_messages,
        send_updates,
    )


def _propagate_min_labels(adjacency: Adjacency, vertices: DataFrame) -> ScratchTable:
    """Return ``id, above, below`` along with the minimum labels each vertex received.

    Only ``vertices`` store and propagate labels.
    """

    def merge_messages(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            *(F.min(name).alias(name) for name in df.columns[1:])
        )

    def send_labels(labels: DataFrame) -> DataFrame:
        return adjacency.send(labels.toDF("id", "above", "below")).selectExpr(
            "dst AS id",
            "IF(src = dst, above, NULL) AS above",
            "IF(src = dst, below, NULL) AS below",
            "IF(forwards IS NOT FALSE, above, NULL) AS best_above",
            "IF(forwards IS NOT TRUE, below, NULL) AS best_below",
        )

    def send_updates(state: DataFrame) -> DataFrame:
        improved = state.filter("best_above < above OR best_below < below")
        return send_labels(improved.select("id", "best_above", "best_below"))

    # The hash maps ids to labels one-to-one, so labels cannot collide.
    initial_messages = send_labels(
        vertices.select("id", F.xxhash64("id"), F.xxhash64("id"))
    )
    return run_until_quiet(adjacency, initial_messages, merge_messages, send_updates)


def _compute_labels(
    arcs: ScratchTable, is_first_pass: bool
) -> tuple[ScratchTable, HotKeys]:
    """Return ``id, above, below`` for vertices that may be on a cycle, and the hot keys."""
    with directed_degrees(arcs.rows) as (degrees, pivot):
        hot_keys = HotKeys.by_load(
            degrees, F.greatest("in_degree", "out_degree"), at_most=arcs.count
        )
        if not is_first_pass:
            with (
                bidirectional_adjacency(arcs.rows, degrees) as adjacency,
                _trim(adjacency, degrees) as trimmed,
            ):
                return (
                    _propagate_min_labels(
                        adjacency, trimmed.rows.filter("NOT trimmed")
                    ),
                    hot_keys,
                )
        label = pivot.select(F.xxhash64("id")).first()[0]
        # Unreached vertices get placeholder labels, which only need to differ from all others.
        above = (
            F.when(Reach.DOWNSTREAM.all_set(), label)
            .otherwise(label ^ 1)
            .alias("above")
        )
        below = (
            F.when(Reach.UPSTREAM.all_set(), label).otherwise(label ^ 2).alias("below")
        )
        with search_from(arcs, degrees, pivot, Reach.MUTUAL) as reached:
            candidates = degrees.filter("in_degree > 0 AND out_degree > 0")
            flagged = candidates.join(reached.rows, "id", "left")
            return ScratchTable(flagged.select("id", above, below), "labels"), hot_keys


def strongly_connected_components(
    graph: SignedGraph, edges: DataFrame | None = None
) -> DataFrame:
    """Return ``id, component, component_size`` for all listed vertices and edge endpoints.

    Paths use ``edges``, a subset of the graph's edges (all of them by default). Signs are ignored.
    """
    spark = graph.edges.sparkSession
    members = [
        ScratchTable(graph.listing.selectExpr("id", "id AS label").limit(0), "members")
    ]
    remaining = ScratchTable(
        distinct_arcs(graph.edges if edges is None else edges), "open-arcs"
    )
    while remaining.count:
        label_table, hot_keys = _compute_labels(
            remaining, is_first_pass=len(members) == 1
        )
        with label_table:
            labels = label_table.read_in(spark).select("id", "above", "below")
            resolved = labels.filter("above = below").selectExpr(
                "id", "bigint(above) AS label"
            )
            members.append(ScratchTable(resolved, "members"))
            pending, pending_count = (
                labels.filter("above <> below"),
                label_table.count - members[-1].count,
            )
            candidate_arcs = prefilter_by_keys(
                remaining.rows, pending.selectExpr("id AS src"), pending_count
            )
            pending_arcs = hot_keys.join_ends(candidate_arcs, pending)
            same_label_arcs = pending_arcs.filter(
                "src_above = dst_above AND src_below = dst_below"
            )
            next_arcs = ScratchTable(same_label_arcs.select("src", "dst"), "open-arcs")
        remaining = remaining.replace_with(next_arcs)
    vertices = graph.with_endpoints_listed().vertices
    components = complete_components(vertices, ScratchTable.read_all(spark, members))
    for table in (remaining, *members):
        table.discard()
    return components

"""Greedy colouring by parallel independent sets (after Gebremedhin and Manne, 2000).

In each round, every uncoloured vertex proposes the smallest colour not used by a coloured
neighbour. The proposal is accepted unless an uncoloured neighbour of higher degree proposes the
same colour. Ties are broken by hash, so even a chain takes few rounds. Coloured vertices and their
links are excluded from later rounds.

Several colours are assigned per round, but a clique still takes one round per member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.operators.degrees import link_degrees, aggregate_per_listed_vertex
from valence.operators.skew import HotKeys
from valence.operators.views import distinct_links
from valence.scratch import ScratchTable
from valence.session import create_iterative_session


def _resolve_colour_conflicts(
    links: DataFrame, proposals: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``settled`` column that marks which ``proposals`` are accepted."""
    conflicts = hot_keys.join_ends(links, proposals.drop("taken")).filter(
        "src_colour = dst_colour"
    )
    src_has_lower_priority = "IF(src_degree = dst_degree, xxhash64(src) < xxhash64(dst), src_degree < dst_degree)"
    rejected = conflicts.selectExpr(
        f"IF({src_has_lower_priority}, src, dst) AS id", "false AS settled"
    ).distinct()
    return proposals.join(rejected, "id", "left").fillna(True, "settled")


def _propose_next_colours(resolved: DataFrame, active_links: DataFrame) -> DataFrame:
    """Update each uncoloured vertex's ``taken`` colours and propose the lowest free ``colour``."""
    messages = active_links.filter("src_settled <> dst_settled").selectExpr(
        "IF(src_settled, dst, src) AS id",
        "IF(src_settled, src_colour, dst_colour) AS colour",
    )
    neighbour_colours = messages.groupBy("id").agg(
        F.collect_set("colour").alias("more")
    )
    return (
        resolved.filter("NOT settled")
        .join(neighbour_colours, "id", "left")
        .selectExpr(
            "id", "degree", "coalesce(array_union(taken, more), taken) AS taken"
        )
        .selectExpr(
            "*", "array_min(array_except(sequence(0, size(taken)), taken)) AS colour"
        )
    )


def greedy_colouring(graph: SignedGraph, edges: DataFrame | None = None) -> DataFrame:
    """Return a proper colouring of listed vertices and endpoints as ``id, colour, degree``.

    Adjacency is defined by ``edges``, a subset of the graph's edges that defaults to all of them.
    Colours start at 0, and every vertex has a neighbour of each colour below its own. The result is
    deterministic for a given set of links.
    """
    spark = graph.edges.sparkSession
    links_table = ScratchTable(
        distinct_links(graph.edges if edges is None else edges), "links"
    )
    session = create_iterative_session(spark, links_table.count)
    links = links_table.read_in(session)
    initial = link_degrees(links).selectExpr(
        "*", "array_repeat(0, 0) AS taken", "0 AS colour"
    )
    proposals = ScratchTable(initial, "wishes")
    colour_tables = []
    while proposals.count or not colour_tables:
        hot_keys = HotKeys.by_load(proposals.rows, "degree", at_most=proposals.count)
        with proposals, ScratchTable(
            _resolve_colour_conflicts(links, proposals.rows, hot_keys), "decided"
        ) as resolved:
            accepted = resolved.rows.filter("settled").select("id", "colour", "degree")
            colour_tables.append(ScratchTable(accepted, "colours"))
            triplets = hot_keys.join_ends(
                links, resolved.rows.select("id", "colour", "settled")
            )
            active_links = ScratchTable(
                triplets.filter("NOT (src_settled AND dst_settled)"), "links"
            )
            proposals = ScratchTable(
                _propose_next_colours(resolved.rows, active_links.rows), "wishes"
            )
        links_table = links_table.replace_with(active_links)
        links = links_table.rows.filter("NOT (src_settled OR dst_settled)").select(
            "src", "dst"
        )
    for table in (links_table, proposals):
        table.discard()
    return aggregate_per_listed_vertex(
        ScratchTable.read_all(spark, colour_tables),
        graph.with_endpoints_listed().listing,
        F.expr("coalesce(max(colour), 0) AS colour"),
        F.expr("coalesce(max(degree), 0) AS degree"),
    )

"""Bow-tie decomposition of a directed graph (Broder et al., 2000).

Each vertex's region is determined by its reachability relative to any pivot vertex in the core. A
high-degree pivot is tried first. That search usually proves that the pivot's strongly connected
component (SCC) is the largest; other SCCs are computed only when it does not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import EdgeBlocks, exceeds_packing_threshold
from valence.algorithms.largest_component import find_largest_component_id
from valence.algorithms.reachability import (
    Reach,
    select_pivot_vertex,
    directed_degrees,
    search_blocks,
    search_from,
)
from valence.algorithms.strong_components import strongly_connected_components
from valence.graph import SignedGraph
from valence.operators.degrees import aggregate_per_listed_vertex
from valence.operators.views import distinct_arcs, drop_self_loops
from valence.scratch import ScratchTable

# A vertex is assigned to the first region for which it has all flags set.
_REGIONS = {
    "core": Reach.MUTUAL,
    "in": Reach.UPSTREAM,
    "out": Reach.DOWNSTREAM,
    "tube": Reach.FROM_UPSTREAM | Reach.TO_DOWNSTREAM,
}

_HAS_IN_AND_OUT_EDGES = "in_degree > 0 AND out_degree > 0"
# Every vertex carries one of these extra flags through a block-based search to avoid later joins.
_PASSABLE = 1 << len(Reach)
_IMPASSABLE = 2 << len(Reach)


def _region_column() -> Column:
    return F.coalesce(
        *(F.when(flags.all_set(), name) for name, flags in _REGIONS.items()),
        F.when(_REGIONS["tube"].column() > 0, "tendril"),
        F.when(Reach.CONNECTED.all_set(), "attached"),
        F.lit("apart"),
    ).alias("region")


def _core_is_largest(candidates: DataFrame) -> bool:
    """Return whether the reachability flags prove that the pivot's SCC is the largest.

    Vertices in an SCC share the same flags, so each flag group's size bounds the SCCs within it.
    """
    flag_counts = candidates.groupBy("flags", _region_column()).count().collect()
    core_size = sum(row["count"] for row in flag_counts if row["region"] == "core")
    return core_size > max(
        [1, *(row["count"] for row in flag_counts if row["region"] != "core")]
    )


def _compute_flags_by_rows(graph: SignedGraph, edges: DataFrame) -> DataFrame:
    with (
        ScratchTable(distinct_arcs(edges), "arcs") as arcs,
        directed_degrees(arcs.rows) as (degrees, initial_pivot),
    ):
        reachability = search_from(arcs, degrees, initial_pivot)
        if not _core_is_largest(
            degrees.filter(_HAS_IN_AND_OUT_EDGES).join(reachability.rows, "id", "left")
        ):
            components = strongly_connected_components(graph, edges)
            pivot = components.orderBy(F.desc("component_size"), "id").limit(1)
            reachability = reachability.replace_with(search_from(arcs, degrees, pivot))
    vertices = graph.with_endpoints_listed().listing
    flags = F.max("flags").alias("flags")
    return aggregate_per_listed_vertex(
        reachability.read_in(edges.sparkSession), vertices, flags
    )


def _compute_flags_by_blocks(
    graph: SignedGraph, edges: DataFrame, count: int
) -> DataFrame:
    """Compute reachability flags, packing the edges once for vertices, degrees and all searches."""
    spark = edges.sparkSession
    arcs = distinct_arcs(edges)
    vertices = graph.with_endpoints_listed().listing
    with (
        EdgeBlocks(edges, count, vertices.filter("id IS NOT NULL"), 2) as blocks,
        ScratchTable(
            blocks.degrees(), "degrees", busiest=select_pivot_vertex()
        ) as degree_table,
    ):
        degrees = degree_table.read_in(spark)
        initial_flags = degrees.selectExpr(
            "id", f"IF({_HAS_IN_AND_OUT_EDGES}, {_PASSABLE}, {_IMPASSABLE}) AS flags"
        )
        reachability = search_blocks(
            blocks, arcs, initial_flags, degree_table.metrics["busiest"]
        )
        if not _core_is_largest(reachability.rows.filter(f"flags & {_PASSABLE} > 0")):
            pivot = find_largest_component_id(blocks, edges, degrees)
            if reachability.rows.filter(
                (F.col("id") == pivot) & Reach.MUTUAL.all_set()
            ).isEmpty():
                reachability = reachability.replace_with(
                    search_blocks(blocks, arcs, initial_flags, pivot)
                )
    null_id_vertices = vertices.filter("id IS NULL").distinct()
    return reachability.read_in(spark).unionByName(
        null_id_vertices, allowMissingColumns=True
    )


def bow_tie(graph: SignedGraph, edges: DataFrame | None = None) -> DataFrame:
    """Return ``id, region`` for every listed vertex and edge endpoint.

    The ``core`` is the largest SCC, with ties broken by the lowest id. ``in`` vertices can reach it
    and ``out`` vertices are reachable from it. A ``tube`` is reachable from ``in`` and can reach
    ``out``; a ``tendril`` meets only one of these conditions. Remaining vertices are ``attached``
    if weakly connected to the core, and ``apart`` otherwise.

    ``edges`` must be a subset of the graph's edges and defaults to all of them.
    """
    edges = drop_self_loops(graph.edges if edges is None else edges)
    edge_count = edges.count()
    if exceeds_packing_threshold(edges.sparkSession, edge_count):
        return _compute_flags_by_blocks(graph, edges, edge_count).select(
            "id", _region_column()
        )
    return _compute_flags_by_rows(graph, edges).select("id", _region_column())

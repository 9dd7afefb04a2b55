"""Small, reproducible graph samples for trial runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from valence.functions.numeric import unit_hash
from valence.graph import SignedGraph
from valence.operators.skew import HotKeys
from valence.scratch import materialize


def induced_sample(graph: SignedGraph, fraction: float, seed: int = 1) -> SignedGraph:
    """Sample each listed vertex with probability ``fraction`` and return the induced subgraph.

    Sampling uses a hash of the id, so edges are filtered during the scan. Only the remaining
    edges are joined to the vertex list, to drop those with an unlisted endpoint.
    """

    def is_sampled(id_col: str) -> Column:
        return unit_hash(F.col(id_col), seed=seed) < fraction

    vertices = materialize(
        graph.listing.filter(is_sampled("id")).distinct(), "drawn-vertices"
    )
    edges = materialize(
        graph.edges.filter(is_sampled("src") & is_sampled("dst")), "drawn-edges"
    )
    induced_edges = HotKeys.of_ends(edges).join_ends(
        edges, vertices, "left_semi", copies=True
    )
    return SignedGraph(vertices, induced_edges.select(edges.columns))

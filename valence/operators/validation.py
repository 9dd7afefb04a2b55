"""Size metrics and data quality checks for a graph's vertex and edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.numeric import sum_if, sum_or_zero
from valence.graph import SignedGraph, endpoints
from valence.operators.degrees import SIGNED_KINDS, all_degrees, union_vertex_list
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable

_FATAL_CHECKS = ("repeated_ids", "null_ids", "null_signs", "unlisted_vertices")


class InvalidGraphError(ValueError):
    """Raised when the vertex and edge tables do not form a valid graph."""


def compute_quality_metrics(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row of size and data quality metrics for raw vertex and edge tables.

    ``vertices`` has the column ``id``, and ``edges`` has ``src, dst, is_friend``.
    """
    has_id = F.isnotnull("id")
    ids = ScratchTable(
        union_vertex_list(endpoints(edges), vertices.select("id"))
        .groupBy("id")
        .agg(F.count_if("listed").alias("listings"), F.count("*").alias("mentions")),
        "mentioned-ids",
        vertex_count=F.count_if(has_id & (F.col("listings") > 0)),
        repeated_ids=F.count_if(has_id & (F.col("listings") > 1)),
        unlisted_vertices=F.count_if(has_id & (F.col("listings") == 0)),
        null_ids=sum_if(~has_id, "mentions"),
    )
    metrics = {
        name: F.lit(count).cast("long").alias(name)
        for name, count in ids.metrics.items()
    }

    pair_counts = edges.groupBy("src", "dst").agg(
        F.count("*").alias("copies"),
        F.count_if(F.isnull("is_friend")).alias("null_signs"),
    )
    unlisted = ids.rows.filter("listings = 0").select(
        "id", F.lit(True).alias("unlisted")
    )
    hubs = HotKeys.by_load(ids.rows.filter(has_id), "mentions")
    return hubs.join_ends(pair_counts, unlisted, "left").agg(
        metrics["vertex_count"],
        metrics["repeated_ids"],
        sum_or_zero("copies").alias("edge_count"),
        sum_or_zero("null_signs").alias("null_signs"),
        sum_if(F.col("src") == F.col("dst"), "copies").alias("self_loops"),
        sum_or_zero(F.col("copies") - 1).alias("parallel_edges"),
        sum_if(F.col("src_unlisted") | F.col("dst_unlisted"), "copies").alias(
            "dangling_edges"
        ),
        metrics["unlisted_vertices"],
        metrics["null_ids"],
    )


def require_valid_graph(quality_metrics: DataFrame) -> None:
    """Raise if :func:`compute_quality_metrics` found duplicate ids, nulls or unlisted endpoints."""
    counts = quality_metrics.first()
    failures = [f"{name}={counts[name]}" for name in _FATAL_CHECKS if counts[name]]
    if failures:
        raise InvalidGraphError(f"The graph has faults: {', '.join(failures)}")


def subgraph_sizes(graph: SignedGraph) -> DataFrame:
    """Return ``sign, vertex_count, edge_count, isolated_count`` for each sign's subgraph."""

    def size_metrics(sign: str) -> Column:
        is_isolated = F.col(f"{sign}_in") + F.col(f"{sign}_out") == 0
        return F.struct(
            F.lit(sign).alias("sign"),
            F.count_if("listed").alias("vertex_count"),
            sum_or_zero(f"{sign}_out").alias("edge_count"),
            F.count_if(F.col("listed") & is_isolated).alias("isolated_count"),
        )

    sizes = F.array(size_metrics("friend"), size_metrics("foe")).alias("sizes")
    return all_degrees(graph, SIGNED_KINDS).agg(sizes).select(F.inline("sizes"))

"""Per-vertex degrees.

Any set of degree kinds costs one scan of the edges and one shuffle. The vertex list is unioned with
the edge endpoints instead of joined to their counts, so that shuffle also deduplicates ids and
gives isolated vertices zero degrees. Partial aggregation first reduces a hub to one row per task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.signs import sign_name
from valence.graph import SignedGraph, endpoints


class DegreeKind(NamedTuple):
    """A degree definition: its output column, the endpoints counted and an optional sign filter."""

    column: str
    ends: tuple[str, ...]
    is_friend: bool | None = None


KINDS = {
    "in": DegreeKind("in_degree", ("dst",)),
    "out": DegreeKind("out_degree", ("src",)),
    "total": DegreeKind("total_degree", ("src", "dst")),
    "friend_out": DegreeKind("friend_out", ("src",), True),
    "foe_out": DegreeKind("foe_out", ("src",), False),
    "friend_in": DegreeKind("friend_in", ("dst",), True),
    "foe_in": DegreeKind("foe_in", ("dst",), False),
}
REPORT_KINDS = ("in", "out", "total", "friend_out", "foe_out")
SIGNED_KINDS = ("friend_out", "foe_out", "friend_in", "foe_in")


def degree_columns(kinds: Sequence[str]) -> list[str]:
    """Return the column names for the given degree kinds."""
    return [KINDS[kind].column for kind in kinds]


def explode_endpoints(edges: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return one row per edge endpoint used by ``kinds``, with its ``id`` and ``at_source``."""
    endpoint_cols = {endpoint for kind in kinds for endpoint in KINDS[kind].ends}
    at_source = (
        F.explode(F.lit([True, False]))
        if len(endpoint_cols) == 2
        else F.lit("src" in endpoint_cols)
    )
    exploded = edges.withColumn("at_source", at_source)
    return exploded.withColumn("id", F.expr("IF(at_source, src, dst)"))


def degree_sum(kind: str, weight: str = "1") -> Column:
    """Build the aggregate that computes a degree from :func:`explode_endpoints` rows.

    ``weight`` is a SQL expression for the weight of one edge. All kinds are composed from the same
    few sums, which Spark computes and shuffles only once.
    """

    def build_sum_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"

    def build_endpoint_sql(endpoint: str) -> str:
        condition = "at_source" if endpoint == "src" else "NOT at_source"
        total = build_sum_sql(condition)
        friends = build_sum_sql(f"{condition} AND is_friend")
        return {None: total, True: friends, False: f"{total} - {friends}"}[
            KINDS[kind].is_friend
        ]

    return F.expr(" + ".join(map(build_endpoint_sql, KINDS[kind].ends)))


def degree_sums(kinds: Sequence[str], weight: str = "1") -> list[Column]:
    """Return :func:`degree_sum` for each kind, aliased to its column name."""
    return [degree_sum(kind, weight).alias(KINDS[kind].column) for kind in kinds]


def union_vertex_list(df: DataFrame, vertex_list: DataFrame) -> DataFrame:
    """Union ``df`` with the vertex list for grouping by id, flagging the latter as ``listed``."""
    return df.withColumn("listed", F.lit(False)).unionByName(
        vertex_list.withColumn("listed", F.lit(True)), allowMissingColumns=True
    )


def aggregate_per_listed_vertex(
    df: DataFrame, vertex_list: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by ``id`` for listed vertices only, including those with no rows."""
    return (
        union_vertex_list(df, vertex_list)
        .groupBy("id")
        .agg(F.bool_or("listed").alias("listed"), *aggregates)
        .filter("listed")
        .drop("listed")
    )


def endpoint_degrees(
    edges: DataFrame, kinds: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return ``id`` and degrees for the endpoints used by ``kinds``, whether listed or not."""
    return (
        explode_endpoints(edges, kinds).groupBy("id").agg(*degree_sums(kinds, weight))
    )


def link_degrees(links: DataFrame) -> DataFrame:
    """Count links per vertex as ``id, degree``, omitting vertices with no links."""
    return endpoints(links).groupBy("id").agg(F.count("*").alias("degree"))


def all_degrees(graph: SignedGraph, kinds: Sequence[str] = REPORT_KINDS) -> DataFrame:
    """Return ``id, listed`` and degrees for both listed vertices and unlisted endpoints."""
    combined = union_vertex_list(explode_endpoints(graph.edges, kinds), graph.listing)
    return combined.groupBy("id").agg(
        F.bool_or("listed").alias("listed"), *degree_sums(kinds)
    )


def vertex_degrees(
    graph: SignedGraph, kinds: Sequence[str] = REPORT_KINDS
) -> DataFrame:
    """Return ``id`` and degrees for every listed vertex. A self-loop counts at both endpoints."""
    return aggregate_per_listed_vertex(
        explode_endpoints(graph.edges, kinds), graph.listing, *degree_sums(kinds)
    )


def edge_counts_by_sign(edges: DataFrame) -> DataFrame:
    """Count outgoing edges per source and sign as ``sign, id, edge_count``, omitting zeros."""
    counts = edges.groupBy("is_friend", "src").agg(F.count("*").alias("edge_count"))
    return counts.select(
        sign_name().alias("sign"), F.col("src").alias("id"), "edge_count"
    )


def unpivot_degrees(degrees: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Unpivot the degree columns into ``kind, degree`` rows, keeping all other columns."""
    id_cols = [name for name in degrees.columns if name not in degree_columns(kinds)]
    value_cols = [F.col(KINDS[kind].column).alias(kind) for kind in kinds]
    return degrees.unpivot(id_cols, value_cols, "kind", "degree")

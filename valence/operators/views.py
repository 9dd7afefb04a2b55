"""Simple graph views of the multigraph, without self-loops or duplicate edges.

A *pair* is directed and signed, an *arc* is directed and unsigned, and a *link* is undirected and
stored with ``src < dst``. Conflicting signs for a pair or link resolve to foe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different vertices."""
    return edges.filter(F.col("src") != F.col("dst"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Normalize each edge so that ``src`` is the smaller id."""
    return edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize(links: DataFrame) -> DataFrame:
    """Emit each link in both directions using a single scan."""
    endpoints = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return links.select(
        endpoints, *(name for name in links.columns if name not in ("src", "dst"))
    )


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Aggregate parallel edges into one weighted edge per ordered pair.

    Returns ``src, dst, friend_rows, foe_rows, conflicting``.
    """
    return (
        drop_self_loops(edges)
        .groupBy("src", "dst")
        .agg(
            F.count_if("is_friend").alias("friend_rows"),
            F.count_if(~F.col("is_friend")).alias("foe_rows"),
        )
        .withColumn("conflicting", (F.col("friend_rows") > 0) & (F.col("foe_rows") > 0))
    )


def signed_pairs(edges: DataFrame) -> DataFrame:
    """Return one ``src, dst, is_friend`` row per ordered pair."""
    grouped_edges = drop_self_loops(edges).groupBy("src", "dst")
    return grouped_edges.agg(F.bool_and("is_friend").alias("is_friend"))


def signed_links(edges: DataFrame) -> DataFrame:
    """Return one ``src, dst, is_friend`` row per unordered pair."""
    return signed_pairs(to_undirected(edges))


def distinct_arcs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one ``src, dst`` row per ordered pair."""
    return drop_self_loops(edges).select("src", "dst").distinct()


def distinct_links(edges: DataFrame) -> DataFrame:
    """Deduplicate edges to one ``src, dst`` row per unordered pair."""
    return distinct_arcs(to_undirected(edges))


def two_way_links(edges: DataFrame) -> DataFrame:
    """Return links with a sign per direction: ``ahead`` (``src`` to ``dst``) and ``back``.

    True is friend, false is foe, and null means there is no edge in that direction.
    """
    oriented = to_undirected(
        drop_self_loops(edges).withColumn("ascends", F.col("src") < F.col("dst"))
    )
    return oriented.groupBy("src", "dst").agg(
        F.bool_and(F.when(F.col("ascends"), F.col("is_friend"))).alias("ahead"),
        F.bool_and(F.when(~F.col("ascends"), F.col("is_friend"))).alias("back"),
    )


def to_directed_pairs(links: DataFrame) -> DataFrame:
    """Explode :func:`two_way_links` into ``src, dst, is_friend`` and reverse sign ``answer``."""
    return links.selectExpr(
        "inline(array(struct(src, dst, ahead AS is_friend, back AS answer), "
        "struct(dst AS src, src AS dst, back AS is_friend, ahead AS answer)))"
    ).filter("is_friend IS NOT NULL")


def pairs_with_reverse_sign(edges: DataFrame) -> DataFrame:
    """Return signed pairs with the reverse pair's sign as ``answer``, using a single shuffle.

    ``answer`` is null if the reverse pair does not exist.
    """
    return to_directed_pairs(two_way_links(edges))

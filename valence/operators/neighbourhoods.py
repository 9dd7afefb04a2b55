"""Ego networks of selected vertices and neighbourhood overlap of selected vertex pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.operators.degrees import link_degrees
from valence.operators.lookup import prefilter_by_keys
from valence.operators.skew import HotKeys, grid_join
from valence.operators.views import (
    symmetrize,
    distinct_links,
    signed_links,
    to_undirected,
)
from valence.scratch import materialize

OVERLAP_SCORES = ("common_neighbours", "jaccard", "adamic_adar")


def shared_targets(
    pairs: DataFrame, arcs: DataFrame, list_sizes: DataFrame, popular: HotKeys
) -> DataFrame:
    """Return one row per pair and ``target`` that both of its vertices have an arc to.

    Only the adjacency list of ``src`` is expanded; each entry is looked up in that of ``dst``. Pass
    the vertex with fewer arcs as ``src`` so that a pair with a hub costs no more than any other.
    Arcs are prefiltered by the vertices in ``pairs`` before any shuffle.

    Args:
        pairs: Distinct ``src, dst``; extra columns are preserved. Read several times.
        arcs: Distinct ``src, dst``. Read twice.
        list_sizes: Each vertex and its out-degree.
        popular: Hot keys for the vertices with a high in-degree.
    """
    pair_count = pairs.count()

    def prefilter_arcs(endpoint: str) -> DataFrame:
        return prefilter_by_keys(
            arcs.toDF(endpoint, "target"), pairs.select(endpoint), pair_count
        )

    candidates = grid_join(pairs, prefilter_arcs("src"), "src", list_sizes)
    # A join key is hot only if its target has a high in-degree and its dst is in many pairs.
    hot_keys = popular | HotKeys.of_groups(pairs, "dst") if popular else HotKeys()
    return hot_keys.join(
        candidates, prefilter_arcs("dst"), ["dst", "target"], "left_semi"
    )


def overlap_scores(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``common_neighbours, jaccard, adamic_adar`` to rows with a ``src`` and a ``dst``.

    Direction and sign are ignored. The scores are null where both ids are the same.
    """
    links = materialize(distinct_links(edges), "links")
    degrees, hubs = HotKeys.with_table(link_degrees(links), "degree")
    request_hot_keys = HotKeys.of_ends(requests)

    should_swap = F.col("dst_degree") < F.col("src_degree")
    pairs = request_hot_keys.join_ends(distinct_links(requests), degrees).select(
        F.when(should_swap, F.col("dst")).otherwise(F.col("src")).alias("src"),
        F.when(should_swap, F.col("src")).otherwise(F.col("dst")).alias("dst"),
        (F.col("src_degree") + F.col("dst_degree")).alias("degree_sum"),
    )
    common_targets = shared_targets(
        materialize(pairs, "pairs"), symmetrize(links), degrees, hubs
    )
    scores = (
        to_undirected(
            hubs.join(common_targets, degrees.toDF("target", "degree"), "target")
        )
        .groupBy(F.col("src").alias("low"), F.col("dst").alias("high"))
        .agg(
            F.count("*").alias("common_neighbours"),
            (F.count("*") / (F.max("degree_sum") - F.count("*"))).alias("jaccard"),
            F.sum(1 / F.ln("degree")).alias("adamic_adar"),
        )
    )
    keyed = requests.withColumns(
        {"low": F.least("src", "dst"), "high": F.greatest("src", "dst")}
    )
    ids_differ = F.col("src") != F.col("dst")
    return request_hot_keys.join(keyed, scores, ["low", "high"], "left").select(
        *requests.columns,
        *(
            F.when(ids_differ, F.coalesce(name, F.lit(0))).alias(name)
            for name in OVERLAP_SCORES
        ),
    )


def ego_networks(centres: DataFrame, edges: DataFrame) -> DataFrame:
    """Count neighbours, links among them and two-hop neighbours for each ``id`` in ``centres``."""
    links = materialize(signed_links(edges), "links")
    degrees, hubs = HotKeys.with_table(link_degrees(links), "degree")
    arcs = symmetrize(links)
    centres = centres.select("id").distinct()

    centre_arcs = hubs.join(arcs, centres.toDF("src"), "src")
    neighbours = materialize(
        centre_arcs.toDF("id", "member", "spoke_is_friend"), "spokes"
    )
    members = (
        grid_join(neighbours.selectExpr("id", "member AS src"), arcs, "src", degrees)
        .filter(F.col("dst") != F.col("id"))
        .select("id", F.col("dst").alias("member"), "is_friend")
        .unionByName(neighbours, allowMissingColumns=True)
        .groupBy("id", "member")
        .agg(
            F.bool_and("spoke_is_friend").alias("spoke_is_friend"),
            F.count_if("is_friend").alias("friend_links"),
            F.count_if(~F.col("is_friend")).alias("foe_links"),
        )
    )
    # Halve the sum because a link between two neighbours is counted from both endpoints.
    inner_links_sql = (
        "coalesce(sum({}) FILTER (WHERE spoke_is_friend IS NOT NULL), 0) DIV 2"
    )
    return (
        members.unionByName(centres, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("spoke_is_friend").alias("neighbours"),
            F.count_if(~F.col("spoke_is_friend")).alias("foe_neighbours"),
            F.expr(inner_links_sql.format("friend_links")).alias("inner_friend_links"),
            F.expr(inner_links_sql.format("foe_links")).alias("inner_foe_links"),
            (F.count("member") - F.count("spoke_is_friend")).alias("second_ring"),
        )
    )

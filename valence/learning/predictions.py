"""Edge sign prediction, troll classification and friendship link prediction from visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.learning.classifier import is_held_out, log_odds, train_and_score
from valence.operators.changes import FRIEND, PAIR_KEY, filter_valid_changes
from valence.operators.degrees import (
    SIGNED_KINDS,
    degree_sums,
    explode_endpoints,
    endpoint_degrees,
    aggregate_per_listed_vertex,
)
from valence.operators.lookup import prefilter_by_keys
from valence.operators.neighbourhoods import overlap_scores
from valence.operators.skew import HotKeys
from valence.operators.views import (
    pairs_with_reverse_sign,
    distinct_arcs,
    reverse_edges,
    signed_pairs,
)
from valence.scratch import ScratchTable, materialize
from valence.session import bounded_task_size


def predict_signs(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, is_friend, friend_probability`` for the pairs in the 20% holdout set.

    The features are the signed degrees of both endpoints and whether the edge is reciprocated
    (Leskovec, Huttenlocher and Kleinberg, 2010). To prevent label leakage, held-out signs are
    masked before computing degrees, and each training pair's sign is excluded from its features.
    """
    pairs = materialize(
        pairs_with_reverse_sign(edges).withColumn("held_out", is_held_out(*PAIR_KEY)),
        "pairs",
    )
    training_sums = degree_sums(SIGNED_KINDS, weight="IF(held_out, 0, 1)")
    counts = (
        explode_endpoints(pairs, SIGNED_KINDS)
        .groupBy("id")
        .agg(*training_sums, F.count("*").alias("pairs"))
    )
    degrees, hot_keys = HotKeys.with_table(counts, "pairs")
    examples = hot_keys.join_ends(pairs, degrees)

    def count_other_edges(endpoint: str, sign: str, direction: str) -> Column:
        count = F.col(f"{endpoint}_{sign}_{direction}")
        if (endpoint, direction) not in (("src", "out"), ("dst", "in")):
            return count
        return count - (
            ~F.col("held_out") & (F.col("is_friend") == (sign == "friend"))
        ).cast("int")

    features = {"returned": F.isnotnull("answer")}
    for endpoint in PAIR_KEY:
        for direction in ("out", "in"):
            friends = count_other_edges(endpoint, "friend", direction)
            foes = count_other_edges(endpoint, "foe", direction)
            features[f"{endpoint}_{direction}_odds"] = log_odds(friends, foes)
            features[f"{endpoint}_{direction}_size"] = F.log1p(friends + foes)
    keep_cols = [*PAIR_KEY, "is_friend", "held_out"]
    scored = train_and_score(
        examples, keep_cols, features, "is_friend", "friend_probability"
    )
    return scored.filter("held_out").drop("held_out")


def predict_trolls(graph: SignedGraph, labels: DataFrame) -> DataFrame:
    """Return ``id, is_troll, held_out, troll_probability`` for every listed vertex.

    ``labels`` has ``id, is_troll``; a vertex is a troll if any of its labels is true. The features
    count each vertex's distinct incoming and outgoing neighbours by sign.
    """
    degrees = endpoint_degrees(signed_pairs(graph.edges), SIGNED_KINDS)
    examples = aggregate_per_listed_vertex(
        degrees.unionByName(labels.select("id", "is_troll"), allowMissingColumns=True),
        graph.listing,
        F.bool_or("is_troll").alias("is_troll"),
        *(F.coalesce(F.max(kind), F.lit(0)).alias(kind) for kind in SIGNED_KINDS),
    ).withColumn("held_out", is_held_out("id"))

    features = {f"log_{kind}": F.log1p(kind) for kind in SIGNED_KINDS}
    for direction in ("in", "out"):
        friends = F.col(f"friend_{direction}")
        foes = F.col(f"foe_{direction}")
        features[f"foe_share_{direction}"] = foes / (friends + foes + 1)
    keep_cols = ["id", "is_troll", "held_out"]
    with bounded_task_size(examples.sparkSession, graph.edges.count()):
        return train_and_score(
            examples, keep_cols, features, "is_troll", "troll_probability"
        )


def predict_friendships(
    visits: DataFrame, edges: DataFrame, changes: DataFrame
) -> DataFrame:
    """Predict friendships for visited pairs that have no existing edge.

    Returns ``src, dst, became_friend, held_out, link_probability``. Labels come from the change
    feed. Features use only the stored edges: neighbourhood overlap, the degrees of both endpoints,
    and the sign of any reverse edge.
    """
    pairs = materialize(signed_pairs(edges), "pairs")
    degrees = materialize(endpoint_degrees(pairs, SIGNED_KINDS), "degrees")
    with ScratchTable(distinct_arcs(visits), "visits") as visited:

        def prefilter_by_visits(df: DataFrame) -> DataFrame:
            return prefilter_by_keys(df, visited.rows, visited.count)

        reverse_signs = prefilter_by_visits(reverse_edges(pairs)).withColumnRenamed(
            "is_friend", "answer"
        )
        befriended = distinct_arcs(
            prefilter_by_visits(filter_valid_changes(changes, (FRIEND,)))
        )
        candidates = materialize(
            visited.rows.join(prefilter_by_visits(pairs), list(PAIR_KEY), "left_anti")
            .join(reverse_signs, list(PAIR_KEY), "left")
            .join(
                befriended.withColumn("became_friend", F.lit(True)),
                list(PAIR_KEY),
                "left",
            )
            .fillna(False, "became_friend")
            .withColumn("held_out", is_held_out(*PAIR_KEY)),
            "open-visits",
        )
    overlaps = overlap_scores(candidates, pairs)
    examples = HotKeys.of_ends(candidates).join_ends(overlaps, degrees, "left")

    features = {
        "any_common": F.col("common_neighbours") > 0,
        "log_common": F.log1p("common_neighbours"),
        "root_jaccard": F.sqrt("jaccard"),
        "root_adamic_adar": F.sqrt("adamic_adar"),
        "called_friend": F.col("answer").eqNullSafe(True),
        "called_foe": F.col("answer").eqNullSafe(False),
    }
    for endpoint in PAIR_KEY:
        for kind in SIGNED_KINDS:
            features[f"log_{endpoint}_{kind}"] = F.log1p(
                F.coalesce(f"{endpoint}_{kind}", F.lit(0))
            )
    keep_cols = [*PAIR_KEY, "became_friend", "held_out"]
    return train_and_score(
        examples, keep_cols, features, "became_friend", "link_probability"
    )

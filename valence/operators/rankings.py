"""Top vertices and rankings, computed without sorting all vertices in a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.operators.degrees import KINDS, unpivot_degrees, vertex_degrees
from valence.operators.skew import HotKeys
from valence.operators.views import drop_self_loops
from valence.scratch import materialize
from valence.session import bounded_task_size


def leaders(counts: DataFrame, group_cols: Sequence[str], count: str) -> DataFrame:
    """Per group, the ``id`` with the largest positive ``count``. Ties go to the smallest id."""
    # The bitwise complement reverses the order of ids and, unlike negation, cannot overflow.
    best = F.max(F.struct(count, F.bitwise_not("id").alias("complement")))
    return (
        counts.filter(F.col(count) > 0)
        .groupBy(*group_cols)
        .agg(F.bitwise_not(best["complement"]).alias("id"), best[count].alias(count))
    )


def top_sources_by_sign(mark_counts: DataFrame) -> DataFrame:
    """Return ``sign, id, edge_count`` for each sign's top source, given ``id, friends, foes``."""
    # Keeping one id per count is a hash aggregation and leaves few rows for the sort-based maximum.
    min_ids = (
        mark_counts.withColumnsRenamed({"friends": "friend", "foes": "foe"})
        .unpivot("id", ["friend", "foe"], "sign", "edge_count")
        .groupBy("sign", "edge_count")
        .agg(F.min("id").alias("id"))
    )
    return leaders(min_ids, ["sign"], "edge_count")


def top_by_degree(
    graph: SignedGraph, kinds: Sequence[str] = tuple(KINDS), top: int = 100
) -> DataFrame:
    """Return ``kind, position, id, degree`` for the top listed vertices with a positive degree.

    Spark applies the limit inside every task before the shuffle by kind. For a ``top`` above 1,000,
    raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    window = Window.partitionBy("kind").orderBy(F.desc("degree"), "id")
    return (
        unpivot_degrees(vertex_degrees(graph, kinds), kinds)
        .filter(F.col("degree") > 0)
        .select("kind", F.row_number().over(window).alias("position"), "id", "degree")
        .filter(F.col("position") <= top)
    )


def reputation_ranks(graph: SignedGraph) -> DataFrame:
    """Rank listed vertices by distinct fans minus distinct critics.

    Ranks are computed from the score histogram, which is as small as a degree histogram.
    """
    deduped_graph = SignedGraph(graph.listing, drop_self_loops(graph.edges).distinct())
    counts = vertex_degrees(deduped_graph, ["friend_in", "foe_in"]).toDF(
        "id", "fans", "critics"
    )
    with bounded_task_size(counts.sparkSession, graph.edges.count()):
        scores = materialize(
            counts.withColumn("score", F.col("fans") - F.col("critics")), "scores"
        )
    cumulative = F.sum("count").over(Window.orderBy("score"))
    total = F.sum("count").over(Window.partitionBy())
    rank_cols = {"score_rank": total - cumulative + 1, "percentile": cumulative / total}
    histogram = scores.groupBy("score").count().withColumns(rank_cols)
    ranks, hot_scores = HotKeys.with_table(histogram, "count", "score")
    ranked = hot_scores.join(scores, ranks, "score")
    return ranked.select(*scores.columns, "score_rank", "percentile")

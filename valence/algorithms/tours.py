"""Parents and subtrees in a forest of any depth, using Euler tours (Tarjan and Vishkin, 1985).

An Euler tour leaves each vertex by the edge following the one it arrived on, traversing every tree
edge twice: once down and once up. Each arc's successor is computed locally at its vertex, and list
ranking then gives each arc its position. A subtree is the range between an edge's two traversals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.algorithms.pointers import follow_pointers
from valence.operators.ordering import with_adjacent
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable


def subtree_size() -> Column:
    """Return the vertex count from ``first`` to ``last``; each vertex takes two tour positions."""
    return F.expr("(last - first + 1) DIV 2")


def _build_euler_tours(forest: DataFrame, weights: DataFrame | None) -> ScratchTable:
    """Return each arc's ``id``, destination ``vertex``, tour id (``top``) and ``distance``.

    The ids of an edge's two arcs differ only in the lowest bit. An arc's position is its distance
    to the end of the tour.
    """
    half_edges = forest.withColumn("link", F.monotonically_increasing_id()).selectExpr(
        "stack(3, src, 2 * link, dst, 2 * link + 1, absorbed, NULL) AS (vertex, arc)"
    )
    with ScratchTable(half_edges, "tree-arcs") as arcs:
        vertex_stats = arcs.rows.groupBy("vertex").agg(
            F.count("arc").alias("degree"),
            F.min("arc").alias("first_arc"),
            F.max("arc").alias("arc"),
            F.bool_and(F.isnotnull("arc")).alias("is_root"),
        )
        vertex_stats, hot_keys = HotKeys.with_table(vertex_stats, "degree", "vertex")
        outgoing = arcs.rows.filter("arc IS NOT NULL")
        next_arcs = with_adjacent(
            outgoing,
            ["vertex"],
            ["arc"],
            hot_keys,
            value="arc",
            name="top",
            following=True,
        )
        # A vertex's last arc wraps around to its first; at the root, a sentinel id ends the tour.
        wraparound = vertex_stats.selectExpr(
            "vertex", "arc", "IF(is_root, ~first_arc, first_arc) AS top"
        )
        if weights is None:
            wraparound = wraparound.withColumn("weight", F.lit(1))
        else:
            wraparound = wraparound.join(
                weights.toDF("vertex", "weight"), "vertex", "left"
            )
        successors = next_arcs.filter("top IS NOT NULL").unionByName(
            wraparound, allowMissingColumns=True
        )
        distance = "coalesce(2L * weight - 1, 1) AS distance"
        return follow_pointers(
            successors.selectExpr("arc ^ 1 AS id", "top", distance, "vertex")
        )


def rooted_trees(forest: DataFrame, weights: DataFrame | None = None) -> ScratchTable:
    """Return ``id, parent, tree, first, last`` for every vertex of a spanning forest.

    ``forest`` has the columns ``src, dst, absorbed``. Within a ``tree``, a vertex's subtree
    contains the vertices whose ``first`` is between its own ``first`` and ``last``. A root has a
    null parent and a ``first`` of 0. The table's ``last`` metric is the maximum position overall.

    A vertex with an ``id, weight`` row in ``weights`` takes the positions of ``weight`` vertices.
    """
    with _build_euler_tours(forest, weights) as tours:
        entered_last = F.min_by("vertex", "distance")
        entered_first = F.max_by("vertex", "distance")
        children = tours.rows.groupBy("top", F.shiftright("id", 1).alias("link")).agg(
            entered_first, entered_last, F.min("distance"), F.max("distance")
        )
        roots = tours.rows.groupBy("top").agg(
            entered_last, F.lit(None), F.lit(0), F.max("distance") + 1
        )
        vertices = (
            children.drop("link")
            .union(roots)
            .toDF("tree", "id", "parent", "first", "last")
        )
        return ScratchTable(vertices, "trees", last=F.coalesce(F.max("last"), F.lit(0)))

"""Articulation points and bridges, computed without a depth-first search.

A *block* (biconnected component) is a maximal set of links in which any two share a cycle. Removing
a vertex leaves one component per block containing it, and a single-link block is a *bridge*.
Following Tarjan and Vishkin (1985), blocks can be derived from any spanning forest. Each vertex
represents the link to its parent, and an auxiliary graph connects two vertices if

- a link joins them and neither is in the other's subtree, or
- one is the other's parent, and a link from the child's subtree leaves the parent's subtree.

Blocks are the connected components of the auxiliary graph. Every step takes a logarithmic number of
rounds, regardless of path and cycle lengths. Large graphs are first reduced to a skeleton.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import exceeds_packing_threshold
from valence.algorithms.components import component_labels
from valence.algorithms.forests import spanning_forest
from valence.algorithms.skeleton import Skeleton
from valence.algorithms.tours import rooted_trees, subtree_size
from valence.operators.degrees import link_degrees
from valence.operators.ranges import query_range_min_max
from valence.operators.skew import HotKeys
from valence.operators.views import to_undirected, drop_self_loops
from valence.scratch import ScratchTable, materialize


def _build_rooted_forest(
    links: DataFrame, degrees: DataFrame, hubs: HotKeys, weights: DataFrame | None
) -> ScratchTable:
    """Build a rooted spanning forest. Any is valid, but preferring hub links converges fastest."""
    weighted_links = hubs.join_ends(links, degrees).selectExpr(
        "src", "dst", "greatest(src_degree, dst_degree) AS degree"
    )
    with spanning_forest(weighted_links, [F.desc("degree")]) as forest:
        return rooted_trees(forest.rows, weights)


def _build_auxiliary_edges(
    annotated_links: DataFrame, trees: ScratchTable
) -> DataFrame:
    """Return ``src, dst`` pairs of vertices whose parent links lie on a common cycle."""
    cross_links = annotated_links.filter("src_last < dst_first OR dst_last < src_first")
    link_endpoints = annotated_links.selectExpr(
        "src_tree AS line",
        "stack(2, src, src_parent, src_first, src_last, dst, dst_first, dst_last, "
        "dst, dst_parent, dst_first, dst_last, src, src_first, src_last) "
        "AS (id, parent, first, last, other, other_first, other_last)",
    )
    neighbour_bounds = link_endpoints.groupBy(
        "line", F.col("first").alias("place")
    ).agg(F.min("other_first").alias("low"), F.max("other_first").alias("high"))
    subtrees = trees.rows.filter("first > 0").selectExpr(
        "id", "tree AS line", "first", "last"
    )
    subtree_bounds = query_range_min_max(
        neighbour_bounds, subtrees, trees.metrics["last"]
    )
    parent_links = link_endpoints.filter("other = parent").join(subtree_bounds, "id")
    bypassed_links = parent_links.filter("low < other_first OR high > other_last")
    return cross_links.select("src", "dst").union(bypassed_links.select("id", "parent"))


@contextmanager
def _biconnected_components(
    links: ScratchTable, weights: DataFrame | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the :func:`_blocks` rows and each ``id``'s component ``size``. Discards ``links``."""
    with links:
        degrees, hubs = HotKeys.with_table(link_degrees(links.rows), "degree")
        trees = _build_rooted_forest(links.rows, degrees, hubs, weights)
        annotated_links = ScratchTable(
            hubs.join_ends(links.rows, trees.rows), "placed-links"
        )
    with trees, annotated_links:
        labels = component_labels(_build_auxiliary_edges(annotated_links.rows, trees))
        members = trees.rows.filter("first > 0").join(labels, "id", "left")
        sibling_groups = members.groupBy(
            "tree", F.coalesce("label", "id"), "parent"
        ).agg(F.min("id"), F.sum(subtree_size()), F.min("first"), F.count("*"))
        root_aggs = [
            F.min_by(name, "first").alias(name) for name in ("top", "child", "below")
        ]
        blocks = (
            sibling_groups.toDF(
                "tree", "block", "top", "child", "below", "first", "members"
            )
            .groupBy("tree", "block")
            .agg(*root_aggs, F.sum("members").alias("members"))
        )
        roots = trees.rows.filter("first = 0").select(
            "tree", subtree_size().alias("size")
        )
        hot_trees = HotKeys.by_load(roots, "size", ["tree"], at_most=trees.count)
        sizes = hot_trees.join(trees.rows.select("id", "tree"), roots, "tree").drop(
            "tree"
        )
        yield hot_trees.join(blocks, roots, "tree").drop("tree", "block"), sizes


@contextmanager
def _blocks(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per biconnected component.

    ``top`` is the block's root vertex, ``child`` is a child of that root, and ``members`` counts
    the block's non-root vertices. ``below`` counts the root's descendants through this block, and
    ``size`` counts all vertices in the connected component. Members collapsed by the skeleton count
    as one.
    """
    pairs = to_undirected(drop_self_loops(edges)).select("src", "dst")
    pair_count = pairs.count()
    if not exceeds_packing_threshold(edges.sparkSession, pair_count):
        with _biconnected_components(ScratchTable(pairs.distinct(), "links")) as (
            blocks,
            _,
        ):
            yield blocks
        return
    with Skeleton(pairs, pair_count) as skeleton:
        links = ScratchTable(skeleton.links, "links")
        with _biconnected_components(links, skeleton.weights) as (blocks, sizes):
            # If a proxy is a root, the vertices it represents still belong to the block below it.
            blocks = blocks.join(
                skeleton.proxies.selectExpr("id AS top", "behind"), "top", "left"
            )
            blocks = blocks.withColumn("below", F.expr("below + coalesce(behind, 0)"))
            leaves = skeleton.leaves(sizes).withColumns(
                {"below": F.lit(1), "members": F.lit(1)}
            )
            yield blocks.drop("behind").unionByName(leaves)


def articulation_points(edges: DataFrame) -> DataFrame:
    """Return ``id, pieces, cut_off`` for each vertex whose removal disconnects its component.

    ``cut_off`` counts the vertices in all resulting components except the largest. Direction, sign,
    duplicate edges and self-loops are ignored.
    """
    with _blocks(edges) as blocks:
        by_root = blocks.groupBy("top", F.col("size") - 1)
        by_root = by_root.agg(F.count("*"), F.sum("below"), F.max("below"))
        candidates = by_root.toDF(
            "id", "others", "blocks", "below", "largest"
        ).selectExpr(
            "id",
            "blocks + IF(others > below, 1, 0) AS pieces",
            "others - greatest(largest, others - below) AS cut_off",
        )
        return materialize(candidates.filter("pieces > 1"), "cut-vertices")


def bridges(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, cut_off`` for each link that is not part of any cycle.

    ``cut_off`` counts the vertices on the smaller side. All edges between two vertices count as one
    link, regardless of direction and sign.
    """
    with _blocks(edges) as blocks:
        bridge_links = blocks.filter("members = 1").selectExpr(
            "top AS src", "child AS dst", "least(below, size - below) AS cut_off"
        )
        return materialize(to_undirected(bridge_links), "bridges")

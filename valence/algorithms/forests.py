"""Minimum spanning forests using Boruvka's algorithm.

In each round, every vertex selects its minimum-rank link. The selected links form trees, and each
tree is contracted to one vertex for the next round. Parallel links are deduplicated by keeping the
minimum rank. The vertex count at least halves, and fully contracted components drop out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.algorithms.pointers import follow_pointers
from valence.operators.lookup import prefilter_by_keys
from valence.operators.numbering import ranked
from valence.operators.skew import HotKeys
from valence.operators.triangles import embeddedness
from valence.operators.views import symmetrize, to_undirected, drop_self_loops
from valence.scratch import ScratchTable
from valence.session import create_iterative_session


def _run_boruvka_round(links: DataFrame) -> tuple[ScratchTable, ScratchTable]:
    """Contract ``src, dst, rank`` links; return the selected ``id, top, rank`` and the rest."""
    min_links = symmetrize(links).groupBy("src")
    min_links = min_links.agg(F.min_by("dst", "rank"), F.min("rank"), F.count("*"))
    min_links = min_links.toDF("id", "top", "rank", "degree")
    with ScratchTable(min_links, "choices", peak=F.max("degree")) as selected:
        hot_keys = HotKeys.by_load(
            selected.rows, "degree", at_most=selected.metrics["peak"] or 0
        )
        # Each tree has one link selected by both endpoints. The smaller id becomes the root.
        parents = selected.rows.groupBy("rank").agg(
            F.max("id"), F.max_by("top", "id"), F.lit(1)
        )
        merged = follow_pointers(parents.toDF("rank", "id", "top", "distance"))
    relabelled = hot_keys.join_ends(
        links, merged.rows.select("id", "top"), "left"
    ).selectExpr(
        "coalesce(src_top, src) AS src", "coalesce(dst_top, dst) AS dst", "rank"
    )
    links_by_pair = to_undirected(drop_self_loops(relabelled)).groupBy("src", "dst")
    return merged, ScratchTable(
        links_by_pair.agg(F.min("rank").alias("rank")), "contracted"
    )


def spanning_forest(links: DataFrame, order_by: Sequence[Column | str]) -> ScratchTable:
    """Return the spanning forest of ``links`` that Kruskal's algorithm would select.

    Links have ``src, dst`` and any extra columns, with one row per unordered pair. They are ranked
    by ``order_by`` and then by their endpoints. The added ``absorbed`` column lists every vertex of
    a tree except one, which can therefore serve as its root.
    """
    spark = links.sparkSession
    with ScratchTable(
        ranked(links, [*order_by, "src", "dst"], "rank"), "ranked-links"
    ) as all_links:
        remaining, rounds = all_links, []
        while remaining.count or not rounds:
            round_links = remaining.read_in(
                create_iterative_session(spark, remaining.count)
            )
            merged, contracted = _run_boruvka_round(
                round_links.select("src", "dst", "rank")
            )
            remaining = remaining.replace_with(contracted) if rounds else contracted
            rounds.append(merged)
        selected = ScratchTable.read_all(spark, rounds).selectExpr(
            "rank", "id AS absorbed"
        )
        candidates = prefilter_by_keys(
            all_links.rows, selected.select("rank"), sum(part.count for part in rounds)
        )
        forest = ScratchTable(candidates.join(selected, "rank").drop("rank"), "forest")
    for table in (remaining, *rounds):
        table.discard()
    return forest


def backbone(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest as ``src, dst, strength``, ignoring direction and sign.

    The strength of a link is the number of common neighbours of its endpoints.
    """
    links = embeddedness(edges).selectExpr(
        "src", "dst", "common_neighbours AS strength"
    )
    return spanning_forest(links, [F.desc("strength")]).rows.drop("absorbed")

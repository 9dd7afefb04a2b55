"""Connected components of linked documents, using per-task union-find and graph contraction."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.tasks import map_groups
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable

Links = tuple[np.ndarray, np.ndarray]


def _find_component_roots(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each vertex in ``0 .. n_vertices - 1`` to the smallest vertex in its component."""
    parent = np.arange(n_vertices)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def stars(left: np.ndarray, right: np.ndarray) -> Links:
    """Each linked id once, beside the smallest id that it is connected to."""
    ids, vertices = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        ids,
        ids[
            _find_component_roots(
                len(ids), vertices[: len(left)], vertices[len(left) :]
            )
        ],
    )


def stars_from_indices(
    row_ids: np.ndarray, column_ids: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Links:
    """Compute :func:`stars` for a potentially large edge list given as indices into two id arrays."""
    ids = np.concatenate([row_ids, column_ids])
    roots = _find_component_roots(len(ids), rows, columns + len(row_ids))
    is_non_root = ids != ids[roots]
    return stars(ids[is_non_root], ids[roots][is_non_root])


def _union_shard(shard: pa.Table) -> pa.Table:
    return pa.table(
        list(stars(shard["a"].to_numpy(), shard["b"].to_numpy())), ["id", "root"]
    )


def components(
    links: DataFrame, links_per_task: int = 1_000_000, seed: int = 0
) -> ScratchTable:
    """Compute the connected components of ``links``, an edge list with two id columns.

    Returns ``id, component_id``, where ``component_id`` is the smallest id in the component.

    Edges are hash-partitioned into shards of bounded size, and union-find runs on each shard. Each
    id is then contracted into one of its per-shard roots, and the edges between different roots
    form a smaller graph for the next round. Recursion stops once all edges fit in a single shard.
    """
    with ScratchTable(links.toDF("a", "b").filter("a <> b"), "links") as edge_table:
        n_shards = max(1, ceil(edge_table.count / links_per_task))
        shard = F.pmod(F.xxhash64(F.lit(seed), "a", "b"), F.lit(n_shards))
        sharded_edges = edge_table.rows.withColumn("shard", shard)
        shard_roots = map_groups(
            sharded_edges, ["shard"], _union_shard, "id long, root long"
        )
        if n_shards == 1:
            return ScratchTable(shard_roots.toDF("id", "component_id"), "components")
        sampled_root = F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
        with ScratchTable(
            shard_roots.groupBy("id").agg(sampled_root), "roots"
        ) as roots:
            edges = edge_table.rows.toDF("src", "dst")
            root_edges = (
                HotKeys.of_ends(edges).join_ends(edges, roots.rows).drop("src", "dst")
            )
            with components(
                root_edges.distinct(), links_per_task, seed + 1
            ) as root_components:
                labels = root_components.rows.toDF("root", "top")
                labelled = HotKeys.of_table(roots, "root").join(
                    roots.rows, labels, "root", "left"
                )
                assignments = labelled.selectExpr(
                    "id", "coalesce(top, root) AS component_id"
                )
                return ScratchTable(assignments, "components")

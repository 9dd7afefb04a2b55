"""Find the largest of several large strongly connected components without computing them all.

Sampled *pivots* propagate numeric labels over packed blocks. Every vertex records the maximum label
among its ancestors (``above``) and descendants (``below``). If the two match, it belongs to that
pivot's component. Members of any other component also share both labels, so the remaining vertices
need a full decomposition only if a label group is at least as large as the largest component found.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.algorithms.blocks import ArcBlocks, Superstep
from valence.algorithms.strong_components import strongly_connected_components
from valence.graph import SignedGraph
from valence.operators.lookup import prefilter_by_keys
from valence.scratch import ScratchTable

_MOST_PIVOTS = 4096
_LABEL_RANGE = 2**30


def _label_propagation_step() -> Superstep:
    """Build one hop over ``news, above, below, passable``; ``news`` has a change bit per label."""
    change_bits = np.array([[1], [2]])

    def send(state):
        return state[1:3] * ((state[0] & change_bits) > 0), state[1:]

    def receive(messages, local_state):
        above, _, _, below = messages * local_state[2]
        labels = np.maximum(local_state[:2], [above, below])
        return np.vstack(
            [
                (change_bits * (labels > local_state[:2])).sum(axis=0),
                labels,
                local_state[2],
            ]
        )

    return Superstep(send, receive, combine=np.maximum, both_ways=True)


def _propagate_pivot_labels(blocks: ArcBlocks, degrees: DataFrame) -> ScratchTable:
    """Return ``id, above, below`` for vertices with both in- and out-arcs; 0 means no pivot."""
    candidates = degrees.selectExpr(
        "id", "least(in_degree, out_degree) AS ways"
    ).filter("ways > 0")
    # Sampling is weighted by ``ways``, so a large component gets pivots even if it has no hub.
    sample_key = F.pmod(F.xxhash64(F.lit("pivot"), "id"), F.lit(_LABEL_RANGE)) / F.col(
        "ways"
    )
    label = F.row_number().over(Window.orderBy("ways", "id")).alias("number")
    pivots = (
        candidates.orderBy(sample_key, "id").limit(_MOST_PIVOTS).select("id", label)
    )
    labelled = candidates.join(F.broadcast(pivots), "id", "left").fillna(0, "number")
    initial_state = labelled.selectExpr(
        "id",
        "3L AS news",
        "bigint(number) AS above",
        "bigint(number) AS below",
        "1L AS passable",
    )
    return blocks.repeat(initial_state, [_label_propagation_step()])


def find_largest_component_id(
    blocks: ArcBlocks, edges: DataFrame, degrees: DataFrame
) -> int:
    """Return the smallest vertex id in any strongly connected component of maximum size.

    ``blocks`` holds the ``edges``, and ``degrees`` has the in- and out-degree of every vertex.
    """

    def get_largest(components: DataFrame) -> tuple[int, int]:
        return tuple(
            components.toDF("size", "id").orderBy(F.desc("size"), "id").first()
            or (0, 0)
        )

    with _propagate_pivot_labels(blocks, degrees) as labels_table:
        labelled = labels_table.read_in(edges.sparkSession)
        if labels_table.metrics["news"]:
            # Labels still propagating along a chain have not converged and cannot be used.
            labelled = labelled.selectExpr("id", "0 AS above", "0 AS below")
        is_resolved = F.expr("above = below AND above > 0")
        label_groups = labelled.groupBy("above", "below").agg(F.count("*"), F.min("id"))
        singleton = degrees.select(F.lit(1), F.min("id"))
        candidates = [
            get_largest(
                label_groups.filter(is_resolved).drop("above", "below").union(singleton)
            )
        ]
        max_unresolved_size, _ = get_largest(
            label_groups.filter(~is_resolved).drop("above", "below")
        )
        if max_unresolved_size >= candidates[0][0]:
            unresolved = labelled.filter(~is_resolved).select("id")
            unresolved_count = unresolved.count()
            for endpoint in ("src", "dst"):
                edges = prefilter_by_keys(
                    edges, unresolved.toDF(endpoint), unresolved_count
                )
            components = strongly_connected_components(SignedGraph(unresolved, edges))
            candidates.append(
                get_largest(components.select("component_size", "component"))
            )
    return min((-size, vertex) for size, vertex in candidates)[1]

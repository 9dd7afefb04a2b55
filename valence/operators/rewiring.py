"""Degree-preserving random graphs from the directed configuration model."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.operators.numbering import numbered


@contextmanager
def rewired(edges: DataFrame, seed: int = 1) -> Iterator[DataFrame]:
    """Yield ``src, dst, is_friend`` with targets permuted uniformly at random within each sign.

    Every vertex keeps its in-degree and out-degree for each sign. Duplicate edges and self-loops
    count towards degrees, and any created by rewiring are kept. The result is backed by scratch
    tables that are deleted when the ``with`` block exits.

    Edges are first numbered in sorted order, which distinguishes duplicates and is independent of
    input row order. Targets are then renumbered by a hash of that number, and the two numberings
    are joined. All join keys are unique, so hubs need no skew handling.
    """
    with numbered(edges, ["is_friend", "src", "dst"], "place") as sources:
        random_key = F.xxhash64(F.lit(seed), "place").alias("lot")
        keyed_targets = sources.select("is_friend", random_key, "dst")
        with numbered(keyed_targets, keyed_targets.columns, "place") as targets:
            rewired_edges = sources.drop("dst").join(targets.drop("is_friend"), "place")
            yield rewired_edges.select("src", "dst", "is_friend")

"""Chosen Path trees over MinHash sketches (based on Christiani, Pagh and Sivertsen, 2018).

Each node hashes its path to select one or more sketch positions, ``1 / threshold`` on average, and
partitions its sets into child nodes by their MinHash value at each position. Two sets whose
similarity equals the threshold share one node per level in expectation, while less similar sets
quickly diverge.
"""

from contextlib import ExitStack
from functools import reduce
from itertools import count
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from valence.llm.groups import GroupTable
from valence.scratch import ScratchTable

_SKETCH_SIZE = 128
_TOKEN_BYTES = 2
_PERMUTATIONS = np.array(
    [[xxh32_intdigest(bytes([n])) | 1] for n in range(_SKETCH_SIZE)], np.uint32
)
_SHINGLES_PER_PASS = 512
# Number of tree levels to descend between node size aggregations.
_LEVELS_PER_SHUFFLE = 4


def sketch(shingles: np.ndarray) -> bytes:
    """Compute a set's MinHash sketch: the low 16 bits of its minimum under each permutation."""
    elements = shingles.astype(np.uint32)
    min_hashes = np.full(_SKETCH_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(elements), _SHINGLES_PER_PASS):
        permuted = _PERMUTATIONS * elements[start : start + _SHINGLES_PER_PASS]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype("<u2").tobytes()


def trees_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the number of trees needed to reach ``recall`` at similarity exactly ``threshold``."""
    match_counts = np.arange(_SKETCH_SIZE + 1)
    pmf = np.array([float(comb(_SKETCH_SIZE, k)) for k in match_counts])
    pmf *= threshold**match_counts * (1 - threshold) ** (_SKETCH_SIZE - match_counts)
    branches, p_extra_branch = divmod(1 / threshold, 1)
    p_collision = np.ones(len(match_counts))
    for _ in range(depth):
        p_miss = 1 - p_collision * match_counts / _SKETCH_SIZE
        p_collision = 1 - p_miss**branches * (
            1 - p_extra_branch + p_extra_branch * p_miss
        )
    return next(
        trees for trees in count(1) if pmf @ (1 - p_collision) ** trees <= 1 - recall
    )


def _descend_one_level(paths: DataFrame, threshold: float) -> DataFrame:
    """Expand ``id, sketch, node`` rows to their child nodes."""
    branches = f"int({1 / threshold}D + pmod(xxhash64(node), 1024) / 1024)"
    position = f"int(pmod(xxhash64(node, branch), {_SKETCH_SIZE}))"
    token = f"substring(sketch, {position} * {_TOKEN_BYTES} + 1, {_TOKEN_BYTES})"
    branched = paths.withColumn("branch", F.expr(f"explode(sequence(1, {branches}))"))
    return branched.selectExpr(
        "id", "sketch", f"xxhash64(node, branch, {token}) AS node"
    )


def find_shared_leaves(
    sketches: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    depth: int,
    scratch: ExitStack,
) -> DataFrame:
    """Return ``node, id, size, first_id`` for leaves shared by two or more ``id, sketch`` rows.

    Nodes with more than ``leaf_size`` sets are split further. At ``depth``, a node becomes a leaf
    regardless of size, which happens for large groups of near-duplicates. ``first_id`` is the
    smallest id in the leaf.
    """
    roots = F.sequence(
        F.lit(1).cast("long"), F.lit(trees_needed(threshold, recall, depth))
    )
    paths = sketches.select("id", "sketch", F.explode(roots).alias("node"))
    leaves = []
    for level in range(1, depth + 1):
        paths = _descend_one_level(paths, threshold)
        if level % _LEVELS_PER_SHUFFLE and level < depth:
            continue
        sizes = paths.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("first_id")
        )
        needs_split = (F.col("size") > leaf_size) & F.lit(level < depth)
        shared = sizes.filter("size > 1")
        with GroupTable(
            shared, "nodes", ["node"], "size", crowded=F.count_if(needs_split)
        ) as nodes:
            members = nodes.join(paths.drop("sketch"), nodes.rows)
            members = scratch.enter_context(ScratchTable(members, "members")).rows
        leaves.append(members.filter(~needs_split))
        if not nodes.metrics["crowded"]:
            break
        paths = (
            members.filter(needs_split)
            .join(sketches, "id")
            .select("id", "sketch", "node")
        )
    return reduce(DataFrame.unionByName, leaves)

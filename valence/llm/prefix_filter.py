"""Exact prefix filtering for large groups of sets that are similar but below the threshold.

Shingles are sorted by ascending frequency. The overlap of two sets is bounded by the shingles each
has remaining from their rarest shared shingle onwards, which bounds the size of a matching set
(Xiao et al., 2008). Only a short prefix of each set can produce candidates. In templated pages, for
example, that prefix consists of page-specific words that no other page contains.
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.llm.groups import GroupTable
from valence.llm.tasks import Batches, flatten_binary_array, iter_chunks, map_batches
from valence.scratch import ScratchTable

_CHUNK_BYTES = 1 << 20
_SHINGLE_BYTES = 8
_ROUNDING_MARGIN = 1e-3


def _explode_shingles(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "shingles", _CHUNK_BYTES):
        data, offsets = flatten_binary_array(chunk["shingles"])
        row_idx = np.repeat(np.arange(len(chunk)), np.diff(offsets) // _SHINGLE_BYTES)
        yield pa.record_batch(
            {"member": chunk["member"].take(row_idx), "node": data.view(np.int64)}
        )


def build_prefix_index(
    sets: DataFrame, threshold: float, scratch: ExitStack
) -> DataFrame:
    """Index ``sets`` by rare shingles so that any pair meeting ``threshold`` shares an index key.

    The ``shingles`` column holds each set's hashes as bytes. Returns the other columns once per
    index entry, with the shingle as ``node`` and an upper bound on its number of sets as ``size``.
    """
    register = scratch.enter_context
    members = sets.withColumn("member", F.monotonically_increasing_id())
    members = members.withColumn(
        "length", F.expr(f"length(shingles) DIV {_SHINGLE_BYTES}")
    )
    members = register(ScratchTable(members, "crowd")).rows
    postings = map_batches(
        members.select("member", "shingles"),
        _explode_shingles,
        "member long, node long",
    )
    frequencies = (
        postings.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared = register(GroupTable(frequencies, "shared-shingles", ["node"], "size"))
    remaining = F.row_number().over(
        Window.partitionBy("member").orderBy(F.desc("size"), "node")
    )
    max_match_length = (
        F.col("left") * (1 + 1 / threshold) - F.col("length") + _ROUNDING_MARGIN
    )
    prefixes = (
        shared.join(postings, shared.rows)
        .withColumn("left", remaining)
        .join(members.drop("shingles"), "member")
        .withColumn("longest_partner", max_match_length)
        .filter(F.col("longest_partner") >= threshold * F.col("length"))
    )
    prefixes = register(ScratchTable(prefixes, "prefixes")).rows
    # The smaller set of a pair must be able to match a set of at least its own size.
    smaller = prefixes.filter("length <= longest_partner").groupBy("node")
    bounds = smaller.agg(
        F.min("length").alias("least"), F.max("longest_partner").alias("most")
    )
    entries = shared.join(prefixes, bounds).filter(
        "least <= longest_partner AND length <= most"
    )
    return entries.select("node", "size", *sets.drop("shingles").columns)

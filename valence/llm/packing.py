"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently with
best-fit decreasing. A bin is final when it is nearly full or when no underfull bin from any group
fits into it. The remaining bins become the items of the next round. Each group leaves at most one
bin that is half full or less; these are merged across groups in a tree reduction, which keeps the
number of rounds low. The rounds operate only on ids and lengths.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from contextlib import ExitStack
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm import tokenizing
from valence.llm.documents import doc_id, text_bytes
from valence.llm.tasks import (
    Batches,
    concatenated_ranges,
    iter_chunks,
    map_batches,
    map_groups,
)
from valence.scratch import ScratchTable, materialize

_FAN_IN = 8
_MIN_FILL_RATIO = 0.99


def _tokenize_and_split_batches(
    definition: Broadcast, capacity: int, end_id: int, with_ids: bool, batches: Batches
) -> Batches:
    for chunk in iter_chunks(batches, "text", tokenizing.CHUNK_BYTES):
        ids, bounds = tokenizing.document_encoder(definition.value).encode(
            chunk["text"], end_id
        )
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_index = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_index = concatenated_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(bounds[doc_index] + piece_index * capacity, len(ids))
        columns = {
            "doc_id": chunk["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": np.diff(piece_bounds),
            "ids_crc32": tokenizing.compute_checksums(ids, piece_bounds),
        }
        if with_ids:
            columns["ids"] = tokenizing.to_arrow_lists(ids, piece_bounds)
        yield pa.record_batch(columns)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order. Return each item's bin (the index of that bin's first item) and offset."""
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_sizes: list[int] = []
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_space, bin_id = capacity, item
        else:
            free_space = free_sizes[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bins, offsets


def _pack_group(capacity: int, group: pa.Table) -> pa.Table:
    """Pack one group, storing each underfull bin's total length as ``residual`` on its first item."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = group["length"].to_numpy()
    bins, offsets = best_fit(lengths.tolist(), capacity)
    bin_lengths = np.bincount(bins, lengths, len(group)).astype(np.int64)
    is_final = (bin_lengths == 0) | (bin_lengths >= _MIN_FILL_RATIO * capacity)
    return pa.table(
        {
            "group": group["group"],
            "item": group["item"],
            "bin": group["item"].take(bins),
            "offset": pa.array(offsets, pa.int64()),
            "residual": pa.array(bin_lengths, mask=is_final),
        }
    )


def _assign_bins(
    items: DataFrame,
    n_groups: int,
    capacity: int,
    group_size: int,
    scratch: ExitStack,
    seed: int = 0,
) -> DataFrame:
    """Pack ``group, item, length`` rows in ``n_groups`` groups; return final ``item, bin, offset``."""
    schema = "group long, item long, bin long, offset long, residual long"
    packed = map_groups(items, ["group"], partial(_pack_group, capacity), schema)
    if n_groups == 1:
        return packed.select("item", "bin", "offset")
    bins = scratch.enter_context(
        ScratchTable(packed, "bins", emptiest=F.min("residual"))
    )
    packed = bins.rows
    residuals = packed.filter(
        F.col("residual") <= capacity - (bins.metrics["emptiest"] or 0)
    )
    if (n_residuals := residuals.count()) < 2:
        return packed.select("item", "bin", "offset")
    n_groups = ceil(n_residuals / group_size)
    group_key = (
        f"IF(2 * residual <= {capacity}, group DIV {_FAN_IN}, xxhash64({seed}, item))"
    )
    regrouped = residuals.selectExpr(
        f"pmod({group_key}, {n_groups}) AS group", "item", "residual AS length"
    )
    merged = _assign_bins(regrouped, n_groups, capacity, group_size, scratch, seed + 1)
    return packed.join(
        merged.toDF("bin", "outer_bin", "bin_offset"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(bin_offset, 0) AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    group_size: int = 50_000,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and bin-pack them into sequences of up to ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Returns, per piece, ``doc_id,
    piece`` (zero-based), ``start`` (token offset in the document), ``length, ids_crc32,
    sequence_id, offset`` (contiguous from 0) and, if ``with_ids`` is set, the token ``ids``. Each
    task packs about ``group_size`` items at a time.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed
    as separate documents. Pieces of equal length are packed in input order. Other columns are
    ignored, and empty input produces empty output.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("capacity and group_size must be positive.")
    definition = tokenizing.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    split_docs = map_batches(
        docs.select(doc_id(), text_bytes()),
        partial(_tokenize_and_split_batches, definition, capacity, end_id, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )
    is_short = F.col("length") < capacity
    with ExitStack() as scratch:
        indexed_pieces = split_docs.withColumn("item", F.monotonically_increasing_id())
        pieces = ScratchTable(indexed_pieces, "pieces", short=F.count_if(is_short))
        n_groups = max(1, ceil(pieces.metrics["short"] / group_size))
        group = F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group")
        items = pieces.rows.filter(is_short).select(group, "item", "length")
        assignments = materialize(
            _assign_bins(items, n_groups, capacity, group_size, scratch), "places"
        )
    return pieces.rows.join(assignments, "item", "left").selectExpr(
        *(name for name in split_docs.columns if name != "ids"),
        "coalesce(bin, item) AS sequence_id",
        "coalesce(offset, 0) AS offset",
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` training rows from pieces with token ``ids``.

    Pieces are ordered by offset, which is unique within a sequence. Null and duplicate document ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

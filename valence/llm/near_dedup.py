"""Near-duplicate detection using a chosen-path similarity join on sets of word shingles.

Identical sets are deduplicated first. The trees in :mod:`valence.llm.chosen_paths` then bucket
similar sets into shared leaves. Every pair in a leaf is either compared on its full sets or already
known to be connected. Pairs are never materialized, since one leaf may hold a third of the corpus:

1. Sets that share leaves are assigned to a *block* of bounded size and compared pairwise within it.
2. When a leaf spans several blocks, a few representatives of each block *probe* the next, i.e. are
   compared with its sets. This connects a large cluster of near-duplicates at linear cost.
3. Sets still outside the largest component of a leaf probe its other blocks. When it is cheaper to
   do so, the exact :mod:`valence.llm.prefix_filter` splits the leaf first.
"""

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.llm import chosen_paths
from valence.llm.documents import select_rows_by_key, doc_id, row_key, text_bytes
from valence.llm.groups import GroupTable
from valence.llm.linking import Links, components, stars_from_indices
from valence.llm.prefix_filter import build_prefix_index
from valence.llm.shingles import shingle_set
from valence.llm.tasks import Batches, iter_chunks, map_batches
from valence.scratch import ScratchTable, materialize

_CHUNK_BYTES = 2 << 20
# Fixed cost added to each set's shingle count, which also bounds the number of sets per block.
_SET_OVERHEAD = 1_000
_REPRESENTATIVES_PER_BLOCK = 4
_OUTSIDE_MEMBER_THRESHOLD = 64
# The prefix filter shuffles every shingle of a set three times, each in a row three times its size.
_PROBES_PER_FILTERED_SET = 9
_SETS_PER_CHAIN = 100_000
_PROBES_PER_SLICE = 200
_MAX_BROADCAST_IDS = 2_000_000
_COLUMNS_PER_PRODUCT = 4_096
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. ``recall`` is the probability of finding a worst-case
    pair, exactly at the threshold and traversing all ``depth`` levels; it is higher for any other
    pair. ``leaf_size`` and ``block_shingles`` only control how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 8
    leaf_size: int = 16
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.depth, self.leaf_size, self.block_shingles
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and sizes above 0."
            )


def _sketch_batches(width: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        sets = [shingle_set(text, width) for text in chunk["text"].to_pylist()]
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "n_shingles": list(map(len, sets)),
                "fingerprint": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in sets
                ],
                "sketch": list(map(chosen_paths.sketch, sets)),
            }
        )


def _shingle_batches(width: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        sets = [
            shingle_set(text, width).tobytes() for text in chunk["text"].to_pylist()
        ]
        yield chunk.drop_columns("text").append_column("shingles", pa.array(sets))


def _find_similar_pairs(
    threshold: Fraction, n_local: int, ids: list[int], sets: list[np.ndarray]
) -> Links:
    """Compare all ``sets`` exactly with the first ``n_local`` by multiplying incidence matrices."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[inverse]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[inverse[is_shared]]
    width = int((doc_freq > 1).sum())
    overlap = np.zeros((len(sets), n_local), np.int64)
    for start in range(0, width, _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(width - start, _COLUMNS_PER_PRODUCT)), np.float32
        )
        in_range = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence[rows[in_range], columns[in_range] - start] = 1
        overlap += (incidence @ incidence[:n_local].T).astype(np.int64)
    union = sizes[:, None] + sizes[:n_local] - overlap
    is_similar = (overlap > 0) & (
        overlap * threshold.denominator >= union * threshold.numerator
    )
    return stars_from_indices(
        np.array(ids), np.array(ids[:n_local]), *np.nonzero(is_similar)
    )


def _find_block_links(
    rule: NearDuplicateConfig, rows: Iterator[tuple]
) -> Iterator[Links]:
    """Yield one block's links. Its local sets must come first; probes run in bounded batches."""
    threshold = Fraction(rule.threshold).limit_denominator(1_000_000)
    ids, sets, n_local, batch_cost = [], [], 0, 0
    for _, _, is_probe, set_id, shingles in rows:
        if batch_cost > rule.block_shingles:
            yield _find_similar_pairs(threshold, n_local, ids, sets)
            ids = ids[:n_local]
            sets = sets[:n_local]
            batch_cost = 0
        ids.append(set_id)
        sets.append(np.frombuffer(shingles, np.uint64))
        n_local += not is_probe
        batch_cost += is_probe * (len(sets[-1]) + _SET_OVERHEAD)
    if len(ids) > 1:
        yield _find_similar_pairs(threshold, n_local, ids, sets)


def _compare_batches(rule: NearDuplicateConfig, batches: Batches) -> Batches:
    chunks = iter_chunks(batches, "shingles", _CHUNK_BYTES)
    rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    links = {"id": [], "root": []}
    for _, block in groupby(rows, itemgetter(0, 1)):
        for ids, roots in _find_block_links(rule, block):
            links["id"] += ids.tolist()
            links["root"] += roots.tolist()
            if len(links["id"]) > _LINKS_PER_BATCH:
                yield pa.record_batch(links)
                links = {"id": [], "root": []}
    if links["id"]:
        yield pa.record_batch(links)


def _compare_blocks(
    sets: DataFrame,
    visits: DataFrame,
    unvisited_too: bool,
    rule: NearDuplicateConfig,
    scratch: ExitStack,
) -> DataFrame:
    """Find links among each block's ``sets``, and between them and its probes in ``visits``.

    To limit skew, a heavily probed block is replicated and its probes are salted across the copies.
    """
    probe_counts = visits.groupBy("block").count()
    probed_blocks = scratch.enter_context(
        GroupTable(probe_counts, "hosts", ["block"], "count")
    )
    slices = probed_blocks.rows.selectExpr(
        "block", f"ceil(count / {_PROBES_PER_SLICE}) AS shifts"
    )
    local_sets = sets.join(
        slices, "block", "left" if unvisited_too else "inner"
    ).selectExpr(
        "block",
        "explode(sequence(0L, coalesce(shifts, 1) - 1)) AS shift",
        "false AS is_visitor",
        "id",
        "shingles",
    )
    probe_sets = probed_blocks.join(visits, slices).join(sets.drop("block"), "id")
    probe_sets = probe_sets.selectExpr(
        "block", "pmod(hash(id), shifts)", "true", "id", "shingles"
    )
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = local_sets.union(probe_sets).repartition(
        n_partitions, "block", "shift"
    )
    ordered = partitioned.sortWithinPartitions("block", "shift", "is_visitor")
    return map_batches(ordered, partial(_compare_batches, rule), "id long, root long")


def _assign_blocks(
    leaves: DataFrame, sets: DataFrame, rule: NearDuplicateConfig
) -> ScratchTable:
    """Return ``id, block``: bucket sets by the smallest id in their leaves and split large buckets."""
    buckets = leaves.groupBy("id").agg(F.min("first_id").alias("home"))
    with ScratchTable(
        buckets.join(sets.select("id", "n_shingles"), "id"), "homes"
    ) as buckets:
        bucket_cost = F.sum(F.col("n_shingles") + _SET_OVERHEAD)
        block_counts = buckets.rows.groupBy("home").agg(
            F.ceil(bucket_cost / rule.block_shingles).alias("rooms"),
            F.count("*").alias("members"),
        )
        with GroupTable(
            block_counts.filter("rooms > 1"), "rooms", ["home"], "members"
        ) as oversized:
            salt = F.pmod(F.xxhash64("id"), F.coalesce("rooms", F.lit(1)))
            with_block_counts = oversized.join(buckets.rows, oversized.rows, "left")
            block = F.xxhash64("home", salt).alias("block")
            return ScratchTable(with_block_counts.select("id", block), "blocks")


def _chain_key() -> Column:
    """Build a key that splits a large leaf's blocks into bounded chains, differently per leaf."""
    return F.pmod(F.xxhash64("node", "block"), F.ceil(F.col("size") / _SETS_PER_CHAIN))


def _build_representative_probes(memberships: DataFrame) -> DataFrame:
    """Return ``id, block`` probes from a few sets per block to the next blocks in their leaves."""
    sampled_id = F.min_by("id", F.xxhash64("id", "node")).alias("id")
    next_block = F.lead("block").over(
        Window.partitionBy("node", _chain_key()).orderBy("block")
    )
    return (
        memberships.groupBy("node", "size", "block")
        .agg(sampled_id)
        .withColumn("host", next_block)
        .filter("host IS NOT NULL")
        .groupBy(
            "block",
            "host",
            F.pmod(F.xxhash64(F.lit(0), "id"), F.lit(_REPRESENTATIVES_PER_BLOCK)),
        )
        .agg(F.min("id").alias("id"))
        .selectExpr("id", "host AS block")
    )


def _find_unresolved_leaves(memberships: DataFrame) -> tuple[GroupTable, ScratchTable]:
    """Return the leaves that span multiple components and blocks, along with their members."""
    n_outside_main = F.sum("count") - F.max("count")
    n_probes = n_outside_main * F.greatest(
        F.max("blocks"), F.approx_count_distinct("low", 0.15)
    )
    filter_is_cheaper = n_probes > _PROBES_PER_FILTERED_SET * F.sum("count")
    leaves = (
        memberships.groupBy("node", "component_id")
        .agg(
            F.count("*").alias("count"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
            F.approx_count_distinct("block", 0.15).alias("blocks"),
        )
        .groupBy("node")
        .agg(
            F.expr("max(struct(count, component_id)).component_id AS main"),
            F.expr("count(*) > 1 AND min(low) < max(high) AS is_open"),
            ((n_outside_main > _OUTSIDE_MEMBER_THRESHOLD) & filter_is_cheaper).alias(
                "is_crowded"
            ),
            F.sum("count").alias("members"),
        )
    )
    with GroupTable(
        leaves.filter("is_open"), "open-leaves", ["node"], "members"
    ) as unresolved:
        members = unresolved.join(memberships, unresolved.rows)
        members = members.selectExpr(
            *memberships.columns, "is_crowded", "component_id = main AS in_main"
        )
        return unresolved, ScratchTable(
            members, "members", crowded=F.bool_or("is_crowded")
        )


def _build_remaining_probes(
    memberships: DataFrame, sets: DataFrame, threshold: float
) -> ScratchTable:
    """Return the ``id, block`` probes still needed to connect all similar members of each leaf."""
    unresolved, members = _find_unresolved_leaves(memberships)
    if members.metrics["crowded"]:
        with members, ExitStack() as scratch:
            ids_to_index = (
                members.rows.filter("is_crowded")
                .select("id", "component_id")
                .distinct()
            )
            prefix_index = build_prefix_index(
                sets.join(ids_to_index, "id"), threshold, scratch
            )
            other_members = members.rows.filter("NOT is_crowded").select(
                memberships.columns
            )
            unresolved, members = _find_unresolved_leaves(
                other_members.unionByName(prefix_index)
            )
    block_lists = (
        members.rows.groupBy("node", "size", "block")
        .agg(F.bool_or("in_main").alias("has_main"))
        .groupBy("node", _chain_key().alias("chain"))
        .agg(
            F.expr("sort_array(collect_list(struct(block AS host, has_main))) AS tour")
        )
    )
    with members, ScratchTable(block_lists, "tours") as block_lists:
        # Many leaves of a large cluster span the same blocks, so deduplicate before exploding.
        with_targets = unresolved.join(
            members.rows.filter("NOT in_main"), block_lists.rows
        )
        targets = (
            with_targets.select("id", "block", "tour")
            .distinct()
            .select("*", F.inline("tour"))
        )
        # Two sets outside the largest component need only one comparison, in the lower-numbered block.
        probes = targets.filter("host < block OR (host > block AND has_main)")
        return ScratchTable(
            probes.selectExpr("id", "host AS block").distinct(), "visits"
        )


def _find_components(
    texts: DataFrame, sets: DataFrame, rule: NearDuplicateConfig, scratch: ExitStack
) -> DataFrame:
    """Return ``id, component_id`` for the distinct ``sets`` that have at least one link."""
    register = scratch.enter_context
    leaves = chosen_paths.find_shared_leaves(
        sets, rule.threshold, rule.recall, rule.leaf_size, rule.depth, scratch
    )
    assigned = register(_assign_blocks(leaves, sets, rule))
    # Broadcast the candidate ids when there are few enough, to avoid shuffling the corpus.
    blocks = (
        F.broadcast(assigned.rows)
        if assigned.count <= _MAX_BROADCAST_IDS
        else assigned.rows
    )
    memberships = leaves.select("node", "size", "id").join(blocks, "id")
    shingled = map_batches(
        texts.join(blocks, "id").distinct(),
        partial(_shingle_batches, rule.shingle_words),
        "id long, block long, shingles binary",
    )
    full_sets = register(ScratchTable(shingled, "sets")).rows
    compare = partial(_compare_blocks, full_sets, rule=rule, scratch=scratch)
    initial_probes = register(
        ScratchTable(_build_representative_probes(memberships), "visits")
    ).rows
    labels = register(components(compare(initial_probes, unvisited_too=True))).rows
    component_id = F.coalesce("component_id", "id")
    labelled = memberships.join(labels, "id", "left").withColumn(
        "component_id", component_id
    )
    probes = register(_build_remaining_probes(labelled, full_sets, rule.threshold))
    if not probes.count:
        return labels
    return register(
        components(labels.union(compare(probes.rows, unvisited_too=False)))
    ).rows


def find_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into connected components of similar documents.

    Returns, per input row, ``doc_id, n_shingles`` (shingle set size), ``component_id`` (smallest id
    in the component), ``kept`` (whether ``doc_id`` equals ``component_id``) and ``row_key``.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are never
    linked either, and are kept. Texts are compared in full, and the threshold is inclusive.
    Duplicate rows get the same result. Each distinct set is identified by its smallest ``doc_id``,
    and sets with the same id are treated as linked. Other columns are ignored, and empty input
    produces empty output.
    """
    sketched = map_batches(
        docs.select(row_key(), text_bytes()),
        partial(_sketch_batches, rule.shingle_words),
        "row_key struct<doc_id long, text_hash long>, n_shingles long, fingerprint binary, "
        "sketch binary",
    )
    can_link = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    with ExitStack() as scratch:
        register = scratch.enter_context
        sketches = register(ScratchTable(sketched, "sketches")).rows.select(
            "*", "row_key.doc_id"
        )
        by_fingerprint = sketches.filter(can_link).groupBy(
            "fingerprint", "n_shingles", "sketch"
        )
        unique_sets = by_fingerprint.agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
        sets = register(GroupTable(unique_sets, "distinct", ["fingerprint"], "copies"))
        labels = _find_components(
            docs.select(doc_id().alias("id"), text_bytes()), sets.rows, rule, scratch
        )
        set_components = sets.rows.join(labels, "id", "left").selectExpr(
            "fingerprint", "coalesce(component_id, id) AS component_id"
        )
        linkable_docs = sets.join(sketches.filter(can_link), set_components)
        unlinkable_docs = sketches.filter(~can_link).withColumn(
            "component_id", F.col("doc_id")
        )
        results = linkable_docs.unionByName(unlinkable_docs).selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
            "row_key",
        )
        return materialize(results, "near-copies")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`; duplicates appear once."""
    retained_docs = find_near_duplicates(docs, rule).filter("kept")
    return select_rows_by_key(
        docs, row_key(), retained_docs.select("row_key").distinct()
    )

"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated, and each label's vectors are hash-partitioned into shards of
bounded size, whose indexes are built once and materialized. Consecutive shards are grouped into a
*panel*, whose indexes fit in one task's memory. Each pair of panels within a label is processed
once: the task loads the indexes of one panel and streams the shards of the other as queries, so a
vector is shuffled once per panel even though it is compared against every shard.

Before a shard queries an index, recall is measured against brute-force search and the beam width is
increased until it meets the target. The beam is widened further for queries with many matches.
Candidates are verified in double precision, and tasks emit only match counts and spanning edges.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.groups import GroupTable
from valence.llm.hnsw import MAX_DEGREE, SmallWorld
from valence.llm.linking import components, stars, stars_from_indices
from valence.llm.tasks import (
    Batches,
    lengths_to_offsets,
    concatenated_ranges,
    map_batches,
    map_groups,
    iter_sorted_groups,
)
from valence.scratch import ScratchTable, materialize

_QUERIES_PER_SEARCH = 128
_PAIRS_PER_CHECK = 10_000
_AUDIT_SAMPLE_SIZE = 200
_ROUNDING_MARGIN = 1e-4
# A loaded index stores each vector in both double and single precision, plus its neighbour lists.
_BYTES_PER_COMPONENT = 12
_BYTES_PER_NODE = 200
_PANEL_PAIR_KEYS = ["space", "asking", "asked"]
_SHARD_SCHEMA = (
    "space string, shards long, shard long, id long, copies long, vector array<double>, "
    "position long, leader long, neighbours binary"
)


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for matching vectors whose cosine similarity is at least ``threshold``.

    The beam width starts at ``beam`` and doubles until the measured recall reaches ``recall``. A
    shard holds about ``shard_size`` vectors. A task holds one shard of queries and up to
    ``panel_bytes`` of indexes (always at least one index). ``panel_bytes`` affects shuffle volume
    but never the results.
    """

    threshold: float = 0.93
    recall: float = 0.99
    beam: int = 16
    shard_size: int = 16_000
    panel_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if (
            abs(self.threshold) > 1
            or self.recall > 1
            or min(self.beam, self.shard_size) < 1
        ):
            raise ValueError(
                "threshold must be a cosine, recall a share, and sizes above 0."
            )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first so that squaring very large or small components does not overflow or underflow.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _extract_unit_vectors(rows: pa.Table) -> np.ndarray:
    return _normalize(pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1))


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("lot").drop_columns("lot")
    graph = SmallWorld.build(_extract_unit_vectors(rows).astype(np.float32))
    neighbours = [
        b"".join(layer[node].tobytes() for layer in graph.layers if node < len(layer))
        for node in range(len(rows))
    ]
    graph_cols = {
        "position": np.arange(len(rows)),
        "leader": graph.leaders,
        "neighbours": neighbours,
    }
    return pa.table(dict(zip(rows.column_names, rows.columns)) | graph_cols)


class _ShardIndex:
    """A shard's deserialized HNSW index, with range search by cosine similarity threshold."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.vectors = _extract_unit_vectors(rows)
        self._threshold = threshold
        packed = rows["neighbours"].to_pylist()
        adjacency = np.frombuffer(b"".join(packed), np.int32).reshape(-1, MAX_DEGREE)
        layer_counts = np.fromiter(map(len, packed), np.int64) // adjacency[0].nbytes
        levels = concatenated_ranges(np.zeros_like(layer_counts), layer_counts)
        layers = [adjacency[levels == level] for level in range(layer_counts.max())]
        self.leaders = rows["leader"].to_numpy()
        self._world = SmallWorld(self.vectors.astype(np.float32), self.leaders, layers)
        self._by_leader = np.argsort(self.leaders, kind="stable")
        self._crowd_sizes = np.bincount(self.leaders, minlength=len(rows))
        self._crowd_starts = lengths_to_offsets(self._crowd_sizes)
        # Relax each leader's threshold by its cluster radius so matching followers are not missed.
        min_cosines = np.ones(len(rows))
        np.minimum.at(
            min_cosines,
            self.leaders,
            _cosines(self.vectors, self.vectors[self.leaders]),
        )
        max_angles = np.minimum(np.arccos(threshold) + np.arccos(min_cosines), np.pi)
        self._floors = np.cos(max_angles) - _ROUNDING_MARGIN

    def _close_leaders(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None
    ) -> list[np.ndarray]:
        """Find the candidate leaders for each query, using the per-leader thresholds."""
        if beam >= len(self.vectors):
            return [np.flatnonzero(self._crowd_sizes)] * len(queries)
        queries = queries.astype(np.float32)
        nodes, cosines = self._world.search(queries, beam, hints)
        candidates = [
            hits[mask] for hits, mask in zip(nodes, cosines >= self._floors[nodes])
        ]
        for row, hits in enumerate(nodes):
            if 2 * len(candidates[row]) > beam:
                entries = hits[hits >= 0]
                candidates[row] = self._world.search_wider(
                    queries[row], entries, self._floors, beam
                )
        return candidates

    def matches(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the candidate pairs that meet the threshold."""
        query_leaders = self._close_leaders(queries, beam, hints)
        leaders = np.concatenate(query_leaders)
        sizes = self._crowd_sizes[leaders]
        query_idx = (
            np.arange(len(queries)).repeat(list(map(len, query_leaders))).repeat(sizes)
        )
        candidate_idx = self._by_leader[
            concatenated_ranges(self._crowd_starts[leaders], sizes)
        ]
        is_match = np.zeros(len(query_idx), bool)
        for batch in _slices(len(query_idx), _PAIRS_PER_CHECK):
            cosines = _cosines(
                queries[query_idx[batch]], self.vectors[candidate_idx[batch]]
            )
            is_match[batch] = cosines >= self._threshold
        return query_idx[is_match], candidate_idx[is_match]

    def _probes(self, queries: np.ndarray) -> np.ndarray:
        """Return synthetic queries that barely match an indexed vector, plus sampled real ones."""
        rng = np.random.default_rng(0)
        targets = rng.choice(self.vectors, _AUDIT_SAMPLE_SIZE)
        noise = rng.normal(size=targets.shape)
        noise -= targets * _cosines(noise, targets)[:, None]
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-9)
        target_cosine = min(1.0, self._threshold + _ROUNDING_MARGIN)
        synthetic = target_cosine * targets + np.sqrt(1 - target_cosine**2) * noise
        return np.vstack([synthetic, rng.choice(queries, _AUDIT_SAMPLE_SIZE)])

    def audited_beam(self, queries: np.ndarray, beam: int, recall: float) -> int:
        """Return the beam width, doubled until mean recall on probe queries reaches ``recall``."""
        probes = self._probes(queries)
        batches = [probes[batch] for batch in _slices(len(probes))]
        expected = np.hstack(
            [(b @ self.vectors.T >= self._threshold).sum(1) for b in batches]
        )
        while beam < len(self.vectors):
            retrieved = [
                np.bincount(self.matches(b, beam)[0], minlength=len(b)) for b in batches
            ]
            if (
                np.mean(
                    np.concatenate(retrieved)[expected > 0] / expected[expected > 0]
                )
                >= recall
            ):
                break
            beam *= 2
        return beam


def _slices(count: int, size: int = _QUERIES_PER_SEARCH) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _mark_new_matches(
    bitmap: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Record matches within one shard and return a mask of the pairs not seen before.

    Queries must arrive in order, and the search may miss a pair in either direction. ``bitmap`` has
    one bit per pair, which is set when the earlier vector finds the later one.
    """
    is_forward = rows < cols
    bits = (1 << cols[is_forward] % 8).astype(np.uint8)
    np.bitwise_or.at(bitmap, (rows[is_forward], cols[is_forward] // 8), bits)
    return is_forward | ((rows > cols) & (bitmap[cols, rows // 8] >> rows % 8 & 1 == 0))


def _search_shard(
    rule: CosineSearchConfig,
    index: _ShardIndex,
    index_rows: pa.Table,
    query_rows: pa.Table,
) -> pa.Table:
    """Return ``id, root, n_links``: spanning edges, plus match counts in rows with a null root."""
    queries = _extract_unit_vectors(query_rows)
    same_shard = index_rows["shard"][0] == query_rows["shard"][0]
    beam = index.audited_beam(queries, rule.beam, rule.recall)
    ids, copies = (
        np.concatenate([query_rows[name], index_rows[name]])
        for name in ("id", "copies")
    )
    counts = np.zeros(len(ids))
    edges = (ids[:0], ids[:0])
    seen_pairs = np.zeros(
        (len(index_rows) * same_shard, len(index_rows) // 8 + 1), np.uint8
    )
    for batch in _slices(len(queries)):
        query_idx, match_idx = index.matches(
            queries[batch], beam, index.leaders[batch] if same_shard else None
        )
        query_idx += batch.start
        if same_shard:
            is_new = _mark_new_matches(seen_pairs, query_idx, match_idx)
            query_idx = query_idx[is_new]
            match_idx = match_idx[is_new]
        if len(query_idx):
            new_edges = stars_from_indices(
                ids[: len(query_rows)], ids[len(query_rows) :], query_idx, match_idx
            )
            edges = stars(*map(np.concatenate, zip(edges, new_edges)))
            match_idx += len(query_rows)
            counts += np.bincount(query_idx, copies[match_idx], len(ids))
            counts += np.bincount(match_idx, copies[query_idx], len(ids))
    count_table = pa.table({"id": ids, "n_links": counts.astype(np.int64)}).filter(
        counts > 0
    )
    edge_table = pa.table(list(edges), ["id", "root"])
    return pa.concat_tables([edge_table, count_table], promote_options="default")


def _search_panels(rule: CosineSearchConfig, batches: Batches) -> Batches:
    """Search each panel pair in a partition.

    Shards arrive in descending order, so the indexes a shard queries (its own and those of later
    shards) are already loaded.
    """
    shards = iter_sorted_groups(batches, [*_PANEL_PAIR_KEYS, "panel", "shard"])
    for (_, query_panel, index_panel), pair_shards in groupby(
        shards, lambda shard: shard[0][: len(_PANEL_PAIR_KEYS)]
    ):
        loaded_indexes = []
        for (*_, panel, _), unsorted_rows in pair_shards:
            rows = unsorted_rows.sort_by("position")
            if panel == index_panel:
                index_rows = rows.select(["shard", "id", "copies"])
                loaded_indexes.append((_ShardIndex(rows, rule.threshold), index_rows))
            if panel == query_panel:
                for index, index_rows in loaded_indexes:
                    yield from _search_shard(rule, index, index_rows, rows).to_batches()


def _build_index(distinct_df: DataFrame, rule: CosineSearchConfig) -> ScratchTable:
    num_shards = F.ceil(F.col("count") / rule.shard_size).alias("shards")
    with GroupTable(
        distinct_df.groupBy("space").count(), "spaces", ["space"], "count"
    ) as spaces:
        sharded_df = spaces.join(
            distinct_df, spaces.rows.select("space", num_shards)
        ).selectExpr(
            "space",
            "shards",
            "pmod(xxhash64(key), shards) AS shard",
            "id",
            "copies",
            "vector",
            "key AS lot",
        )
        graphs_df = map_groups(
            sharded_df, ["space", "shard"], _build_shard, _SHARD_SCHEMA
        )
        return ScratchTable(graphs_df, "graphs")


def _panel_count(rule: CosineSearchConfig, num_cores: int) -> Column:
    """Return the fewest panels that fit in memory and give about two panel pairs per core."""
    node_bytes = F.size("vector").cast("long") * _BYTES_PER_COMPONENT + _BYTES_PER_NODE
    shards_per_panel = F.greatest(
        F.floor(rule.panel_bytes / (node_bytes * rule.shard_size)), F.lit(1)
    )
    min_panels = F.ceil(F.col("shards") / shards_per_panel)
    return F.least("shards", F.greatest(min_panels, F.lit(isqrt(4 * num_cores))))


def _replicate_to_panel_pairs(
    graphs_df: DataFrame, rule: CosineSearchConfig
) -> DataFrame:
    """Replicate each row once per panel of its label.

    ``asking`` is the query panel and ``asked`` is the index panel. Only rows in the index panel
    keep their neighbour lists.
    """
    num_cores = graphs_df.sparkSession.sparkContext.defaultParallelism
    return (
        graphs_df.withColumn("panels", _panel_count(rule, num_cores))
        .withColumn("panel", F.expr("shard * panels DIV shards"))
        .withColumn("other", F.expr("explode(sequence(0L, panels - 1))"))
        .withColumns(
            {"asking": F.least("panel", "other"), "asked": F.greatest("panel", "other")}
        )
        .withColumn("neighbours", F.expr("IF(panel = asked, neighbours, NULL)"))
        .drop("shards", "panels", "other")
    )


def _search_index(index: ScratchTable, rule: CosineSearchConfig) -> DataFrame:
    """Query each shard's vectors against its own index and those of all later shards."""
    num_partitions = int(
        index.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Assign a label's panel pairs round-robin, since hashing would skew them across partitions.
    partition_id = F.expr(
        f"int(pmod(hash(space) + asked * (asked + 1) DIV 2 + asking, {num_partitions}))"
    )
    partitioned_df = _replicate_to_panel_pairs(index.rows, rule).repartitionById(
        num_partitions, partition_id
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_PANEL_PAIR_KEYS, F.desc("shard"))
    return map_batches(
        sorted_df, partial(_search_panels, rule), "id long, root long, n_links long"
    )


def find_similar_vectors(
    embeddings: DataFrame, rule: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows by cosine similarity within each label.

    For each input row, returns ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own).

    A row matches nothing, and is kept, if its id or label is null, or if its vector is null, empty
    or zero or has a null or non-finite element. Vectors of different dimensions never match. The
    threshold is inclusive, and identical vectors match, so duplicate rows do too. Each distinct
    vector is identified by its smallest id, and vectors identified by the same id share a
    component. Other columns are ignored, and empty input gives empty output.
    """
    vectors_df = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS vector",
        "label",
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> abs(x) < double('infinity'))"
    ).eqNullSafe(True)
    space = F.to_json(F.struct("label", F.size("vector")))
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    valid_df = vectors_df.filter(is_valid).withColumns({"space": space, "key": digest})
    invalid_df = vectors_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    with ExitStack() as stack:
        enter_context = stack.enter_context
        grouped = valid_df.groupBy("key", "space", "vector")
        grouped = grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        distinct = enter_context(GroupTable(grouped, "vectors", ["key"], "copies"))
        with _build_index(distinct.rows, rule) as index:
            matches_df = enter_context(
                ScratchTable(_search_index(index, rule), "matches")
            ).rows
        clustered_df = distinct.rows.join(
            enter_context(_summarise_links(matches_df)).rows, "id", "left"
        ).selectExpr(
            "key",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        linked_df = distinct.join(
            valid_df.select("vec_id", "key"), clustered_df, "left"
        ).drop("key")
        result_df = linked_df.unionByName(invalid_df).selectExpr(
            "*", "vec_id <=> component_id AS kept"
        )
        return materialize(result_df, "similar-vectors")


def _summarise_links(matches_df: DataFrame) -> ScratchTable:
    """Return ``id, n_links, component_id`` for each vector with at least one match."""
    with components(matches_df.select("id", "root")) as component_table:
        counts_df = matches_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        return ScratchTable(
            counts_df.join(component_table.rows, "id", "left"), "linked"
        )

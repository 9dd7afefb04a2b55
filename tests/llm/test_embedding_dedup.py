"""Test HNSW similarity search against a brute-force all-pairs comparison."""

from math import inf, isqrt, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    min_reachable_ids,
    run_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import embedding_dedup, queries
from valence.llm.embedding_dedup import CosineSearchConfig, find_similar_vectors
from valence.llm.hnsw import SmallWorld
from valence.llm.queries_sql import SIMILAR_EMBEDDINGS_SQL
from valence.llm.tasks import iter_sorted_groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _random_vectors(count, dimensions, seed=0):
    return _normalize(np.random.default_rng(seed).normal(size=(count, dimensions)))


def test_hnsw_builds_layers_and_finds_nearest_neighbours():
    vectors, query_vectors = np.split(
        _random_vectors(3_100, 24).astype(np.float32), [3_000]
    )
    index = SmallWorld.build(vectors)
    actual, _ = index.search(query_vectors, 48)
    expected = np.argsort(-query_vectors @ vectors.T)[:, :10]
    assert [len(layer) for layer in index.layers] == [3_000, 187, 11]
    assert (
        np.mean(
            [np.isin(exact, approx).mean() for exact, approx in zip(expected, actual)]
        )
        > 0.95
    )


def test_failed_recall_audit_widens_beam():
    vectors = _random_vectors(2_000, 48)
    shard = embedding_dedup._build_shard(
        pa.table({"vector": list(vectors), "lot": range(2_000)})
    )
    index = embedding_dedup._ShardIndex(shard, threshold=0.93)
    assert index.audited_beam(vectors, beam=1, recall=0.01) == 1
    assert 1 < index.audited_beam(vectors, beam=1, recall=0.99) <= 128


def _link_counts(vectors):
    """Return per-vector link counts from a single-shard search and from brute force."""
    ids = np.arange(len(vectors))
    ones = np.ones_like(ids)
    rows = pa.table(
        {"shard": ones, "id": ids, "copies": ones, "vector": [*vectors], "lot": ids}
    )
    config = CosineSearchConfig()
    shard = embedding_dedup._build_shard(rows)
    index = embedding_dedup._ShardIndex(shard, config.threshold)
    counts = embedding_dedup._search_shard(config, index, shard, shard).select(
        ["id", "n_links"]
    )
    actual = np.bincount(
        *(column.to_numpy() for column in counts.drop_null().columns), len(ids)
    )
    return actual, (vectors @ vectors.T >= 0.93).sum(axis=1) - 1


@pytest.mark.parametrize(("spread", "searched_wider"), [(0.42, False), (0.28, True)])
def test_hnsw_meets_recall_target_on_clustered_vectors(
    monkeypatch, spread, searched_wider
):
    beams, wider_calls = [], []
    search = SmallWorld.search
    search_wider = SmallWorld.search_wider
    monkeypatch.setattr(
        SmallWorld, "search", lambda *args: beams.append(args[2]) or search(*args)
    )
    monkeypatch.setattr(
        SmallWorld,
        "search_wider",
        lambda *args: wider_calls.append(1) or search_wider(*args),
    )
    vectors = _normalize(
        _random_vectors(1, 64, seed=9) + spread * _random_vectors(2_500, 64)
    )
    actual, expected = _link_counts(vectors)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 0
    assert max(beams) <= 256 and bool(wider_calls) == searched_wider


def test_link_is_counted_once_from_either_endpoint():
    bitmap = np.zeros((20, 3), np.uint8)
    batches = [[(0, 0), (0, 1), (1, 0), (1, 17)], [(9, 1), (17, 1), (17, 9), (17, 19)]]
    is_new = [
        embedding_dedup._mark_new_matches(bitmap, *np.array(batch).T).tolist()
        for batch in batches
    ]
    assert is_new == [[False, True, False, True], [True, False, True, True]]


def test_links_across_shards_match_brute_force(strained):
    centres = _random_vectors(900, 32)
    noise = _random_vectors(900, 32, seed=1)
    vectors = np.vstack(
        [
            centres,
            centres[:400] + noise[:400] * np.linspace(0.1, 0.5, 400)[:, None],
            centres[:1] + 0.05 * noise[400:700],
            centres[1:2] + 0.27 * noise[700:],
            np.repeat(centres[2:3], 50, axis=0),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (_normalize(vectors) @ _normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    min_ids = min_reachable_ids(range(len(vectors)), np.argwhere(adjacency).tolist())

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = find_similar_vectors(
        table(strained, rows, SCHEMA), CosineSearchConfig(shard_size=350)
    )
    ids, n_links, component_ids, _ = np.array(collect_sorted_rows(result_df)).T
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert np.mean(n_links == adjacency.sum(axis=1)) > 0.99
    assert np.mean(component_ids == [min_ids[vec_id] for vec_id in ids]) > 0.99
    assert all(
        min_ids[vec_id] == min_ids[root] for vec_id, root in zip(ids, component_ids)
    )


def test_sorted_groups_may_span_batches():
    batch = pa.record_batch({"a": list("xxxyy"), "b": [1, 1, 2, 2, 2], "n": range(5)})
    groups = iter_sorted_groups(
        iter([batch[:1], batch[:0], batch[1:4], batch[4:]]), ["a", "b"]
    )
    actual = [(keys, group["n"].to_pylist()) for keys, group in groups]
    assert actual == [(("x", 1), [0, 1]), (("x", 2), [2]), (("y", 2), [3, 4])]


def test_links_match_brute_force_for_any_panel_size(spark):
    centres = _random_vectors(200, 16)
    vectors = _normalize(
        np.repeat(centres, 3, axis=0) + 0.27 * _random_vectors(600, 16, seed=1)
    )
    adjacency = (vectors @ vectors.T >= 0.93) & ~np.eye(600, dtype=bool)
    min_ids = min_reachable_ids(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), min_ids[n], min_ids[n] == n) for n in range(600)
    ]
    vectors_df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    for panel_bytes in (1, 30_000, 1 << 30):
        config = CosineSearchConfig(recall=1, shard_size=35, panel_bytes=panel_bytes)
        assert_rows_equal(find_similar_vectors(vectors_df, config), expected)


def test_vectors_are_shuffled_once_per_panel_and_panels_fit_memory_budget(spark):
    shards_df = spark.range(1_000).selectExpr(
        "'' AS space",
        "1000L AS shards",
        "id AS shard",
        "array_repeat(1D, 64) AS vector",
        "X'00' AS neighbours",
    )
    replicated_df = embedding_dedup._replicate_to_panel_pairs(
        shards_df, CosineSearchConfig()
    )
    index_counts_df = (
        replicated_df.filter("neighbours IS NOT NULL")
        .groupBy("asking", "asked")
        .count()
    )
    assert replicated_df.count() == 1_000 * max(
        59, isqrt(4 * spark.sparkContext.defaultParallelism)
    )
    assert index_counts_df.filter("count > 17").isEmpty()


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    rows += [
        (23, [3.0, 4.0, 0.0], 1),
        (24, [-3.0, -4.0], 1),
        (25, [5.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (31, [3e200, 4e200], 1),
        (30, [3e-200, 4e-200], 1),
        *[(32, [4.0, 3.0], 1)] * 2,
    ]
    expected += [(30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2]
    assert_rows_equal(
        find_similar_vectors(with_conflicting_columns(table(spark, rows, SCHEMA))),
        expected,
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [1.0, 1, 1, 1], 0),
        (3, [1.0, -1, -1, -1.001], 0),
    ]
    result_df = find_similar_vectors(
        table(spark, rows, SCHEMA), CosineSearchConfig(threshold=0.5)
    )
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    expected = run_query(data_dir, SIMILAR_EMBEDDINGS_SQL)
    assert_rows_equal(queries.similar_embeddings(spark, data_dir), expected)

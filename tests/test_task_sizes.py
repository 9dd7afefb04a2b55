"""Tests that jobs aggregating duplicate edges limit the input size of each task."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, create_graph, random_edges
from valence import session
from valence.graph import SignedGraph
from valence.incremental.edge_table import EdgeTable
from valence.learning.predictions import predict_trolls
from valence.operators.rankings import reputation_ranks

NUM_EDGES = 40_000


@pytest.fixture
def guarded(strained, tmp_path, monkeypatch):
    """Return a single-file graph whose ``src`` column raises on splits of half the file or more."""
    monkeypatch.setattr(session, "_AGGREGATED_BYTES_PER_TASK", 2**15, raising=False)
    sources_df = strained.range(10, 10 + NUM_EDGES, 1, 1)
    edges_df = sources_df.selectExpr("id AS src", "id % 10 AS dst", "true AS is_friend")
    edges_df.write.option("parquet.block.size", 2**14).parquet(
        path := str(tmp_path / "edges")
    )
    is_small_split = (
        F.col("_metadata.file_block_length") < F.col("_metadata.file_size") / 2
    )
    src_col = F.when(is_small_split, F.col("src")).otherwise(
        F.raise_error("The task is too large")
    )
    return SignedGraph(
        strained.range(10), strained.read.parquet(path).withColumn("src", src_col)
    )


def test_troll_features_are_aggregated_in_small_tasks(strained, guarded):
    original_conf = strained.conf.getAll
    labels_df = create_df(strained, [(1, True)], "id long, is_troll boolean")
    assert predict_trolls(guarded, labels_df).count() == 10
    assert strained.conf.getAll == original_conf


def test_reputations_are_aggregated_in_small_tasks(guarded):
    assert_rows_equal(
        reputation_ranks(guarded).select("fans"), [(NUM_EDGES // 10,)] * 10
    )


def test_bucket_count_scales_with_initial_edge_count(strained, tmp_path):
    edges = random_edges(100, 6_000)
    table = EdgeTable(strained, str(tmp_path))
    table.create(create_graph(strained, [], edges).edges)
    assert_rows_equal(table.read().drop("changed_at"), edges)
    assert len(list(tmp_path.rglob("*.parquet"))) > 12

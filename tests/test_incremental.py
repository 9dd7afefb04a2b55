"""Test incremental tables with replayed, interrupted and out-of-order batches."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.networks import edge_case_tables, make_change, write_tables
from tests.support import assert_rows_equal, create_df, run_query
from valence.graph import endpoints
from valence.incremental.degree_table import DegreeTable
from valence.incremental.edge_table import EdgeTable
from valence.incremental.vertex_table import VertexTable
from valence.operators.lookup import semi_join
from valence.plans.changes import incremental_degree_refresh, merge_edge_changes
from valence.plans.changes_sql import (
    INCREMENTAL_DEGREE_REFRESH_SQL,
    MERGE_EDGE_CHANGES_SQL,
)
from valence.scratch import ScratchTable
from valence.sources.store import BatchLog, KeyedTable
from valence.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA, read_graph

SCHEMA = "key long, value long"


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(0, create_df(spark, [(1, 1)], SCHEMA))
    log.append(1, create_df(spark, [(2, 2)], SCHEMA))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows_equal(log.read(), [(1, 1)])

    log.append(0, create_df(spark, [(9, 9)], SCHEMA))
    log.append(1, create_df(spark, [(2, 2), (3, 3)], SCHEMA))
    assert_rows_equal(log.read(), [(1, 1), (2, 2), (3, 3)])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_and_deletes_with_and_without_compaction(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    table.create(create_df(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA))
    for batch_id, rows in enumerate(
        [[(1, 11), (4, 40)], [(2, 0), (3, None)], [(2, 22), (4, 0)]]
    ):
        table.upsert(
            batch_id, create_df(spark, rows, SCHEMA), delete=F.col("value") == 0
        )

    assert_rows_equal(table.read(), [(1, 11), (2, 22), (3, None)])
    assert_rows_equal(table.read(before=1), [(1, 11), (2, 20), (3, 30), (4, 40)])
    lookup_keys = ScratchTable(create_df(spark, [(2,), (4,)], "key long"), "wanted")
    assert_rows_equal(table.look_up(lookup_keys, "key", before=2), [(4, 40)])


@pytest.mark.parametrize(("every", "broadcast"), [(1_000, True), (10, False)])
def test_semi_join_broadcasts_only_small_key_sets(strained, capsys, every, broadcast):
    df = strained.range(20_000).selectExpr("id AS src", "id % 7 AS dst")
    keys_df = df.filter(F.col("src") % every == 0)
    result_df = semi_join(
        df, keys_df.selectExpr("int(src) AS src", "dst"), 20_000 // every
    )
    result_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert_rows_equal(result_df, keys_df)


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(spark.range(1_000).selectExpr("id AS key", "-id AS value"))
    lookup_keys = ScratchTable(spark.range(7, 8).selectExpr("int(id) AS key"), "wanted")
    assert 50 < table.versions(near=lookup_keys.rows).count() < 200
    assert_rows_equal(table.look_up(lookup_keys, "key"), [(7, -7)])


def _path_to_bucketed_scan(df, capsys):
    """Return the physical plan text between a bucketed scan and the join that consumes it."""
    df.explain()
    plan_prefix, _ = capsys.readouterr().out.split("Bucketed: true", 1)
    return re.split("SortMergeJoin|ShuffledHashJoin", plan_prefix)[1:][-1]


def test_batch_too_large_to_broadcast_does_not_shuffle_bucketed_table(
    strained, tmp_path, capsys
):
    base_dir = f"{tmp_path}/it's a %41 é"
    table = KeyedTable(strained, f"{base_dir}/keyed", SCHEMA, ["key"])
    table.create(strained.range(3_000).selectExpr("id AS key", "-id AS value"))
    result_df = table.look_up(
        ScratchTable(strained.range(0, 3_000, 3).toDF("key"), "wanted"), "key"
    )
    assert "Exchange" not in _path_to_bucketed_scan(result_df, capsys)
    assert_rows_equal(result_df, [(key, -key) for key in range(0, 3_000, 3)])

    edge_table = EdgeTable(strained, f"{base_dir}/edges")
    initial_edges = [(1, 2, True)] * 40 + [(1, 2, False)] * 15 + [(3, 4, True)]
    edge_table.create(create_df(strained, initial_edges, EDGE_SCHEMA))
    edge_table.merge(
        0, create_df(strained, [make_change(1, 3, 4, "remove", 0)], CHANGE_SCHEMA)
    )
    for df in (edge_table.read(), edge_table.deltas(0)):
        assert "Exchange" not in _path_to_bucketed_scan(df, capsys)
    assert_rows_equal(edge_table.read().drop("changed_at"), initial_edges[:-1])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merge_edge_changes, MERGE_EDGE_CHANGES_SQL),
        (incremental_degree_refresh, INCREMENTAL_DEGREE_REFRESH_SQL),
    ],
    ids=["edges", "degrees"],
)
def test_rerun_with_new_changes_and_batch_count_matches_full_recompute(
    spark, tmp_path, job, sql
):
    tables = edge_case_tables()
    for step, num_batches in ((2, 3), (1, 2)):
        data_dir = write_tables(
            tmp_path, tables | {"edge_changes": tables["edge_changes"][::step]}
        )
        assert_rows_equal(
            job(spark, data_dir, f"{tmp_path}/output", num_batches),
            run_query(data_dir, sql),
        )


def test_refresh_recovers_from_interruption_between_table_writes(
    spark, data_dirs, tmp_path
):
    edge_table = EdgeTable(spark, f"{tmp_path}/edges")
    edge_table.merge(
        0, create_df(spark, edge_case_tables()["edge_changes"][:200], CHANGE_SCHEMA)
    )
    result_df = incremental_degree_refresh(
        spark, data_dirs["awkward"], str(tmp_path), batches=1
    )
    assert_rows_equal(
        result_df, run_query(data_dirs["awkward"], INCREMENTAL_DEGREE_REFRESH_SQL)
    )


def test_upsert_rejects_out_of_order_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(5, create_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(4, create_df(spark, [(1, 2)], SCHEMA))


def test_insert_missing_vertices_is_idempotent(spark, small_graph, tmp_path):
    def insert_missing_vertices():
        table = VertexTable(spark, str(tmp_path))
        table.create(small_graph.listing.filter("id > 2"))
        return table.insert_missing(endpoints(small_graph.edges))

    assert insert_missing_vertices() == 2
    files = sorted(tmp_path.rglob("*"))
    assert insert_missing_vertices() == 0
    assert sorted(tmp_path.rglob("*")) == files


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_edges(
    spark, tmp_path
):
    table = EdgeTable(spark, str(tmp_path))
    newer_changes = [
        make_change(5, 1, 2, "remove", 100),
        make_change(6, 1, 3, "foe", 100),
    ]
    stale_changes = [
        make_change(7, 1, 2, "friend", 99),
        make_change(4, 1, 3, "friend", 100),
    ]
    for batch_id, rows in enumerate([newer_changes, stale_changes]):
        table.merge(batch_id, create_df(spark, rows, CHANGE_SCHEMA))

    assert_rows_equal(table.read().drop("changed_at"), [(1, 3, False)])
    assert table.deltas(1).isEmpty()


def test_batch_rewrites_only_affected_vertices(spark, small_graph, tmp_path):
    table = DegreeTable(spark, str(tmp_path))
    table.create(small_graph)
    table.adjust(0, create_df(spark, [(7, 99, True, 2)], f"{EDGE_SCHEMA}, weight long"))
    assert_rows_equal(
        table.turnover(0), [(7, 0, 0, 0, 0, 0, -1), (7, 0, 2, 2, 2, 0, 1)]
    )


def test_out_of_order_and_replayed_changes_match_full_recompute(
    spark, data_dirs, tmp_path
):
    changes = edge_case_tables()["edge_changes"]
    random.Random(3).shuffle(changes)
    graph = read_graph(spark, data_dirs["awkward"])

    # Batch 0 is interrupted between table writes and retried; batch 1 overlaps it and runs twice.
    attempts = [
        (0, changes[:200], True),
        (0, changes[:200], False),
        *[(1, changes[90:], False)] * 2,
    ]
    for batch_id, rows, is_interrupted in attempts:
        edge_table = EdgeTable(spark, f"{tmp_path}/edges")
        degree_table = DegreeTable(spark, f"{tmp_path}/degrees")
        edge_table.create(graph.edges)
        degree_table.create(graph)
        edge_table.merge(batch_id, create_df(spark, rows, CHANGE_SCHEMA))
        if not is_interrupted:
            degree_table.adjust(batch_id, edge_table.deltas(batch_id))

    expected = run_query(data_dirs["awkward"], INCREMENTAL_DEGREE_REFRESH_SQL)
    assert_rows_equal(degree_table.read().select(expected.column_names), expected)
    assert_rows_equal(
        edge_table.read(), run_query(data_dirs["awkward"], MERGE_EDGE_CHANGES_SQL)
    )

"""Tests that physical plans scale to large inputs."""

import re
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from valence import scratch
from valence.algorithms.adjacency import Adjacency
from valence.operators import degrees, distributions, rankings
from valence.session import (
    create_session,
    create_iterative_session,
    estimate_partition_count,
    session_settings,
)
from valence.sources.tables import read_graph


@pytest.fixture
def graph(spark, data_dirs):
    return read_graph(spark, data_dirs["sf0.001"])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_vertex_degrees_use_one_scan_per_table_one_shuffle_and_no_join(graph, plan_of):
    plan = plan_of(degrees.vertex_degrees(graph, list(degrees.KINDS)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert plan.count("partial_sum") == 4


def test_in_degrees_prune_unused_columns(spark, data_dirs, plan_of):
    plan = plan_of(
        degrees.vertex_degrees(read_graph(spark, data_dirs["sf0.001"]), ["in"])
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<dst:bigint>",
        "struct<id:bigint>",
    ]


def test_friend_filter_is_pushed_down(graph, plan_of):
    assert (
        "(is_friend,true)"
        in plan_of(graph.friend_subgraph().edges).split("PushedFilters")[1]
    )


def test_degree_distribution_computes_denominator_without_rescan(graph, plan_of):
    plan = plan_of(distributions.degree_distribution(graph))
    assert plan.count("FileScan") == 2
    assert not re.search("Join|Cartesian|SinglePartition|Python", plan)


def test_top_by_degree_applies_partial_limit_before_shuffle(graph, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(rankings.top_by_degree(graph))
    )


def test_message_passing_does_not_shuffle_adjacency(strained, data_dirs, plan_of):
    graph = read_graph(strained, data_dirs["awkward"])
    with Adjacency(graph.edges) as adjacency:
        plan = plan_of(adjacency.send(graph.vertices))
    assert adjacency.hubs
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]


def _count_scanned_rows(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    row_metrics = (
        scans.apply(n).metrics().get("numOutputRows") for n in range(scans.size())
    )
    return sum(metric.get().value() for metric in row_metrics if metric.isDefined())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = scratch.ScratchTable(spark.range(3), "numbers")
    assert table.count == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri for uri in table.rows.inputFiles()
    )


def test_scratch_session_cleans_up_only_its_own_tables(spark):
    outer_table = scratch.ScratchTable(spark.range(3), "numbers")
    with scratch.scratch_session(spark) as session:
        inner_table = scratch.ScratchTable(
            create_iterative_session(session, 3).range(3), "numbers"
        )
        files = [Path(urlparse(uri).path) for uri in inner_table.rows.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_table.rows.count() == 3


def test_iterative_session_inherits_parent_config_without_modifying_it(strained):
    parent_conf = strained.conf.getAll
    session = create_iterative_session(strained, 10)
    assert (
        session.conf.get("spark.sql.session.timeZone")
        == parent_conf["spark.sql.session.timeZone"]
    )
    assert strained.conf.getAll == parent_conf


def test_iterative_session_tolerates_static_config_set_after_startup(spark):
    session = create_session(settings={"spark.executor.memory": "3g"})
    assert create_iterative_session(session, 10).range(3).count() == 3


def test_scratch_path_falls_back_to_warehouse_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://w"}, sparkContext=context
    )
    assert scratch.new_scratch_path(session, "anything").startswith(
        "hdfs://w/_scratch/"
    )


def test_partition_count_scales_with_data_size(strained):
    with session_settings(strained, {"spark.sql.shuffle.partitions": "5000"}):
        cores = strained.sparkContext.defaultParallelism
        assert estimate_partition_count(strained, 1_000) == 2
        assert estimate_partition_count(strained, 100_000 * cores) == max(2, cores)
        assert estimate_partition_count(strained, 10**10) == 5_000
        assert estimate_partition_count(strained, 10**12) > 100_000
    assert strained.conf.get("spark.sql.shuffle.partitions") == "8"

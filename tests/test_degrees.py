"""Test the graph model and degree operators on graphs small enough to verify by hand."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.networks import SMALL_EDGES, SMALL_VERTICES, SMALLEST_ID
from tests.support import (
    assert_rows_equal,
    create_df,
    create_graph,
    collect_sorted_rows,
)
from valence.graph import SignedGraph
from valence.operators import (
    degrees,
    distributions,
    rankings,
    ratios,
    statistics,
    validation,
)
from valence.sources.tables import EDGE_SCHEMA, VERTEX_SCHEMA, read_graph, write_graph

SMALL_DEGREES = {
    "in": [2, 2, 3, 4, 0, 0, 0, 0],
    "out": [4, 3, 1, 0, 2, 1, 0, 0],
    "total": [6, 5, 4, 4, 2, 1, 0, 0],
    "friend_out": [3, 1, 1, 0, 0, 1, 0, 0],
    "foe_out": [1, 2, 0, 0, 2, 0, 0, 0],
    "friend_in": [1, 2, 2, 1, 0, 0, 0, 0],
    "foe_in": [1, 0, 1, 3, 0, 0, 0, 0],
}


def test_from_tables_accepts_custom_columns(spark):
    people_df = create_df(spark, [(1,), (1,), (None,)], "person long")
    votes = [(1, 2, 5), (1, 3, None), (None, 1, 5)]
    votes_df = create_df(spark, votes, "voter long, about long, stars long")
    graph = SignedGraph.from_tables(
        people_df,
        votes_df,
        vertex="person",
        src="voter",
        dst="about",
        is_friend=F.col("stars") > 3,
    )
    assert_rows_equal(graph.vertices, [(1,)])
    assert_rows_equal(graph.edges, [(1, 2, True), (1, 3, False)])


def test_signed_subgraphs_keep_all_vertices(small_graph):
    subgraphs = {True: small_graph.friend_subgraph(), False: small_graph.foe_subgraph()}
    for sign, subgraph in subgraphs.items():
        assert subgraph.vertex_count() == 8
        assert_rows_equal(
            subgraph.edges, [edge for edge in SMALL_EDGES if edge[2] == sign]
        )


def test_graph_partitioned_by_sign_round_trips(spark, small_graph, tmp_path):
    write_graph(small_graph, str(tmp_path), by_sign=True)
    assert_rows_equal(read_graph(spark, str(tmp_path)).edges, SMALL_EDGES)
    assert (
        spark.read.parquet(f"{tmp_path}/signed_edges.parquet/is_friend=false").count()
        == 5
    )


@pytest.mark.parametrize("kind", SMALL_DEGREES)
def test_vertex_degrees_for_single_kind(small_graph, kind):
    expected = zip(SMALL_VERTICES, SMALL_DEGREES[kind])
    assert_rows_equal(degrees.vertex_degrees(small_graph, [kind]), expected)


def test_average_ratio_only_includes_sources_with_both_signs(small_graph):
    assert_rows_equal(
        ratios.average_ratio(ratios.count_marks_by_source(small_graph.edges)),
        [(2, 1.75)],
    )


def test_ties_break_by_smallest_id_including_min_long(spark):
    edges_df = create_graph(
        spark, [], [(5, 1, True), (SMALLEST_ID, 1, True), (-5, 1, True)]
    ).edges
    assert_rows_equal(
        rankings.top_sources_by_sign(ratios.count_marks_by_source(edges_df)),
        [("friend", SMALLEST_ID, 1)],
    )


def test_plot_series_are_truncated_without_rescaling(small_graph):
    series_df = distributions.plot_series(
        distributions.degree_distribution(small_graph), {"in": 2}
    )
    assert_rows_equal(
        series_df, [("in", 0, 0.5, -0.30103), ("in", 2, 0.25, -0.60206)], rel=1e-6
    )


def test_detect_spikes_flags_only_degree_cap(spark):
    counts = {degree: 10**7 // degree**2 for degree in range(1, 300)} | {
        200: 900,
        5_000: 2,
    }
    rows = [("out", degree, count) for degree, count in counts.items()]
    histogram_df = create_df(spark, rows, "kind string, degree long, vertex_count long")
    assert_rows_equal(
        distributions.detect_spikes(histogram_df).filter("is_spike").select("degree"),
        [(200,)],
    )


def test_equal_degrees_have_zero_variance_and_inequality(spark):
    cycle_graph = create_graph(
        spark, [1, 2, 3], [(1, 2, True), (2, 3, True), (3, 1, True)]
    )
    histogram_df = distributions.degree_histogram(cycle_graph, ["in"])
    assert_rows_equal(
        statistics.summary(histogram_df), [("in", 1.0, 0.0, 1, 1, 1, 1, 1)]
    )
    assert_rows_equal(
        statistics.compute_inequality_metrics(histogram_df), [("in", 0.0, 1 / 3, 0.0)]
    )


_IDS = st.integers(-2, 6)
_EDGES = st.tuples(_IDS, _IDS, st.none() | st.booleans())


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(_IDS), st.lists(_EDGES), st.integers(1, 5))
def test_histogram_invariants_on_random_multigraphs(
    spark, vertex_ids, edges, num_partitions
):
    graph = create_graph(spark, vertex_ids, edges)
    repartitioned_graph = SignedGraph(
        graph.listing, graph.edges.repartition(num_partitions)
    )
    histogram = collect_sorted_rows(distributions.degree_histogram(repartitioned_graph))

    vertex_counts, degree_sums = Counter(), Counter()
    for kind, degree, count in histogram:
        vertex_counts[kind] += count
        degree_sums[kind] += degree * count
    assert all(
        vertex_counts[kind] == len(set(vertex_ids)) for kind in degrees.REPORT_KINDS
    )
    assert degree_sums["in"] == sum(dst in vertex_ids for _, dst, _ in edges)
    assert degree_sums["out"] == sum(src in vertex_ids for src, _, _ in edges)
    assert (
        degree_sums["friend_out"] + degree_sums["foe_out"]
        == degree_sums["out"]
        == degree_sums["total"] - degree_sums["in"]
    )


def test_validation_allows_self_loops_and_parallel_edges(small_graph):
    validation.require_valid_graph(
        validation.compute_quality_metrics(small_graph.listing, small_graph.edges)
    )


def test_validation_error_lists_all_failed_checks(spark):
    vertices_df = create_df(spark, [(1,), (1,), (None,)], VERTEX_SCHEMA)
    edges_df = create_df(spark, [(1, 2, None), (1, 3, True)], EDGE_SCHEMA)
    expected = "repeated_ids=1, null_ids=1, null_signs=1, unlisted_vertices=2"
    with pytest.raises(validation.InvalidGraphError, match=expected):
        validation.require_valid_graph(
            validation.compute_quality_metrics(vertices_df, edges_df)
        )

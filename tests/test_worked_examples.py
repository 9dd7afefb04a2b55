"""Test jobs on synthetic inputs that are small enough to verify by hand."""

from datetime import date, timedelta
from math import log

import pytest

from tests.networks import START_TIME, make_change, write_tables
from tests.support import assert_rows_equal
from valence.operators.mixing import assortativity
from valence.plans.catalog import JOBS

DAY = 86_400
# Triangle 1, 2, 3 with 4 attached to 1. Degrees are 3, 2, 2 and 1, ignoring foes and duplicates.
KITE_EDGES = [
    (1, 2, True),
    (2, 1, True),
    (2, 3, True),
    (3, 1, True),
    (4, 1, True),
    (3, 4, False),
]
# One pair is friend (twice), foe, removed, then friend; another stays foe. One row is duplicated.
CHANGE_HISTORY = [
    make_change(1, 1, 2, "friend", 0),
    make_change(2, 1, 2, "friend", 5),
    *[make_change(3, 1, 2, "foe", 10)] * 2,
    make_change(4, 1, 2, "remove", 40),
    make_change(5, 1, 2, "friend", 40),
    make_change(6, 2, 1, "foe", 7),
    make_change(7, 2, 1, "Friend", 9),
]
# In March one change replaces two parallel edges; in April one edge is removed and another added.
EVOLVING_GRAPH_TABLES = {
    "vertex_list": [(1,), (2,), (3,), (4,)],
    "signed_edges": [(1, 2, True), (1, 2, True), (1, 3, True), (2, 3, None)],
    "edge_changes": [
        make_change(1, 1, 2, "foe", 0),
        make_change(2, 2, 3, "remove", 30 * DAY),
        make_change(3, 1, 9, "friend", 31 * DAY),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, tables))


def test_assortativity_is_null_for_multi_partition_ring(spark):
    ring = spark.range(0, 196, 1, 4).selectExpr(
        "id src", "(id + 1) % 196 dst", "true is_friend"
    )
    assert_rows_equal(assortativity(ring).select("correlation"), [(None,)] * 4)


def test_power_law_fit_with_single_candidate(run):
    degrees = [1] * 30 + [2] * 10 + [3] * 5 + [4] * 3 + [5] * 2
    edges = [
        (-1, vertex, True)
        for vertex, degree in enumerate(degrees)
        for _ in range(degree)
    ]
    alpha = 1 + 50 / (30 * log(2) + 10 * log(4) + 5 * log(6) + 3 * log(8) + 2 * log(10))
    # The KS distance is attained at degree 5, which 2 of the 50 vertices reach.
    expected = [("in", 1, 50, alpha, 9 ** (1 - alpha) - 0.04)]
    fitted = run(
        "power_law_fit", signed_edges=edges, vertex_list=[(v,) for v in range(50)]
    )
    assert_rows_equal(fitted, [*expected, ("total", *expected[0][1:])])


def test_relation_history(run):
    def timestamp(seconds):
        return START_TIME + timedelta(seconds=seconds)

    expected = [
        (1, 1, 2, True, timestamp(0), timestamp(10)),
        (3, 1, 2, False, timestamp(10), timestamp(40)),
        (5, 1, 2, True, timestamp(40), None),
        (6, 2, 1, False, timestamp(7), None),
    ]
    assert_rows_equal(run("relation_history", edge_changes=CHANGE_HISTORY), expected)


def test_mark_transitions(run):
    expected = [
        ("friend", "foe", 1, 10.0, 0.5),
        ("friend", "none", 1, None, 0.5),
        ("foe", "remove", 1, 30.0, 0.5),
        ("foe", "none", 1, None, 0.5),
        ("remove", "friend", 1, 0.0, 1.0),
    ]
    assert_rows_equal(run("mark_transitions", edge_changes=CHANGE_HISTORY), expected)


def test_feed_lateness_profile(run):
    feed = [
        make_change(n, 1, 2, "foe", 0, delay)
        for n, delay in enumerate([-9, 0, 4, 7, 100])
    ]
    profile = run("feed_lateness_profile", edge_changes=[*feed, feed[2], feed[2]])
    assert_rows_equal(profile, [(0, 2, 0, 1.0), (4, 2, 2, 0.6), (64, 1, 0, 0.2)])


def test_monthly_snapshots(run):
    expected = [
        (date(2025, 3, 1), 1, 2, 1.5, 2, 1.0),
        (date(2025, 4, 1), 2, 1, 1.25, 3, 2.0),
    ]
    assert_rows_equal(
        run("monthly_network_snapshots", **EVOLVING_GRAPH_TABLES), expected
    )


def test_degree_distribution_drift(run):
    # For vertices 1 to 4, in-degrees change from 0 2 2 0 to 0 1 1 0, friend out-degrees from
    # 3 0 0 0 to 2 0 0 0, and foe out-degrees from 0 1 0 0 to 1 0 0 0.
    expected = [
        ("in", 1.0, 0.5, 2, 0.5),
        ("out", 1.0, 0.75, 1, 0.25),
        ("total", 2.0, 1.25, 2, 0.5),
        ("friend_out", 0.75, 0.5, 1, 0.25),
        ("foe_out", 0.25, 0.25, 2, 0.0),
    ]
    assert_rows_equal(
        run("degree_distribution_drift", **EVOLVING_GRAPH_TABLES), expected
    )

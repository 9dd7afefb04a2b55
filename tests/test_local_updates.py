"""Brute-force and invariant checks for truss numbers, earliest arrivals and graph colouring."""

from itertools import pairwise

from tests import brute_force
from tests.networks import make_change, write_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    create_graph,
    collect_sorted_rows,
    parametrize_jobs,
)
from valence.algorithms.arrivals import earliest_arrivals
from valence.algorithms.colouring import greedy_colouring
from valence.plans.catalog import JOBS
from valence.sources.tables import CHANGE_SCHEMA


@parametrize_jobs("link_truss_numbers", "awkward", "shapes", "loops", "empty")
def test_truss_numbers_match_brute_force(outcome):
    assert_rows_equal(outcome.rows, brute_force.truss_numbers(outcome.edges))


@parametrize_jobs("earliest_arrival_times", "sf0.001", "awkward")
def test_earliest_arrivals_match_brute_force(outcome):
    contacts = outcome.select(
        "SELECT changed_at, change_id, src, dst FROM edge_changes "
        "WHERE mark IN ('friend', 'foe') AND src <> dst"
    )
    expected = [
        (origin, vertex, *arrival)
        for (origin,) in outcome.select("SELECT DISTINCT id FROM watched_vertices")
        for vertex, arrival in brute_force.earliest_arrivals(origin, contacts).items()
    ]
    assert_rows_equal(outcome.rows, expected)


def test_longer_path_with_earlier_arrival_reaches_more_vertices(spark):
    direct = [make_change(1, 1, 4, "friend", 50), make_change(2, 4, 5, "foe", 50)]
    indirect = [
        make_change(3, 2, 1, "foe", 10, 10**7),
        make_change(4, 2, 3, "friend", 20),
    ]
    tied = [
        make_change(7, 3, 4, "friend", 30),
        make_change(6, 4, 2, "foe", 30),
        make_change(5, 4, 6, "foe", 30),
    ]
    changes_df = create_df(
        spark,
        [*direct, *indirect, *tied, make_change(8, 5, 7, "remove", 60)],
        CHANGE_SCHEMA,
    )
    actual_df = earliest_arrivals(
        create_df(spark, [(1,)], "id long"), changes_df
    ).select("id", "change_id")
    assert_rows_equal(actual_df, [(2, 3), (3, 4), (4, 6), (5, 2)])


def _assert_greedy_colouring(rows, adjacency):
    colour_by_vertex = {vertex: colour for vertex, colour, _ in rows}
    for vertex, colour, degree in rows:
        neighbour_colours = {
            colour_by_vertex[neighbour] for neighbour in adjacency.get(vertex, ())
        }
        assert colour not in neighbour_colours and neighbour_colours >= set(
            range(colour)
        )
        assert degree == len(adjacency.get(vertex, ()))


def _foe_neighbours(edges):
    return brute_force.neighbours(
        [(a, b) for a, b, is_friend in edges if a != b and not is_friend]
    )


@parametrize_jobs("foe_free_groups", "sf0.001", "awkward", "loops", "empty")
def test_foe_free_groups_form_valid_greedy_colouring(outcome):
    vertices = brute_force.all_vertices(outcome.listed, outcome.edges)
    assert [row[0] for row in outcome.rows] == sorted(vertices)
    _assert_greedy_colouring(outcome.rows, _foe_neighbours(outcome.edges))


@parametrize_jobs("foe_free_groups", "sf0.001")
def test_colouring_is_deterministic_with_bounded_group_count(spark, outcome, tmp_path):
    adjacency = _foe_neighbours(outcome.edges)
    num_groups = len({row[1] for row in outcome.rows})
    k_core = set(adjacency)
    while low_degree := {
        v for v in k_core if len(adjacency[v] & k_core) < num_groups - 2
    }:
        k_core -= low_degree
    assert k_core
    tables = {
        "signed_edges": outcome.edges,
        "vertex_list": [(v,) for v in outcome.listed],
    }
    assert (
        collect_sorted_rows(JOBS[outcome.job](spark, write_tables(tmp_path, tables)))
        == outcome.rows
    )


def test_long_path_is_coloured_in_few_iterations(spark, written):
    edges = [(a, b, False) for a, b in pairwise(range(3_000))]
    _assert_greedy_colouring(
        collect_sorted_rows(greedy_colouring(create_graph(spark, [], edges))),
        _foe_neighbours(edges),
    )
    assert len(written["decided"]) <= 6

"""Test the iterative algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.networks import write_tables
from tests.support import assert_rows_equal, collect_sorted_rows, parametrize_jobs
from valence.algorithms.mutual_scores import hubs_and_authorities
from valence.algorithms.strong_components import strongly_connected_components
from valence.plans.catalog import JOBS
from valence.scratch import ScratchTable

SYNTHETIC_DATASETS = ("awkward", "loops", "empty")
SCRATCH_FOLDER_SETTING = "spark.valence.scratchFolder"


@parametrize_jobs("strong_friend_components", "sf0.001", *SYNTHETIC_DATASETS)
def test_strongly_connected_components(outcome):
    vertices = brute_force.all_vertices(outcome.listed, outcome.edges)
    components = brute_force.strong_components(
        vertices, brute_force.friend_arcs(outcome.edges)
    )
    assert_rows_equal(outcome.rows, brute_force.component_rows(components))


@parametrize_jobs("component_balance", "sf0.001", *SYNTHETIC_DATASETS)
def test_component_balance(outcome):
    assert_rows_equal(outcome.rows, brute_force.component_balance(outcome.edges))


@parametrize_jobs("friend_pagerank", "awkward", "loops")
def test_pagerank(outcome):
    vertices = brute_force.all_vertices(outcome.listed, outcome.edges)
    pairs = dict.fromkeys(brute_force.friend_arcs(outcome.edges), True)
    expected = [row[:2] for row in brute_force.signed_rank(vertices, pairs)]
    assert_rows_equal(outcome.rows, expected, rel=1e-7)


@parametrize_jobs("signed_rank", "awkward", "loops")
def test_signed_rank(outcome):
    vertices = brute_force.all_vertices(outcome.listed, outcome.edges)
    expected = brute_force.signed_rank(
        vertices, brute_force.signed_pairs(outcome.edges)
    )
    assert_rows_equal(outcome.rows, expected, rel=1e-6)


@parametrize_jobs("hub_authority_scores", "sf0.001", "awkward")
def test_hubs_and_authorities(outcome):
    expected = brute_force.hubs_and_authorities(
        brute_force.friend_arcs(outcome.edges), 10
    )
    assert_rows_equal(outcome.rows, expected)


@parametrize_jobs("fairness_goodness_scores", "sf0.001", *SYNTHETIC_DATASETS)
def test_fairness_and_goodness_converge_to_fixed_point(outcome):
    expected = brute_force.fairness_and_goodness(
        brute_force.signed_pairs(outcome.edges)
    )
    assert [row[0] for row in outcome.rows] == sorted(expected)
    assert all(
        row[1:] == pytest.approx(expected[row[0]], abs=2**-11) for row in outcome.rows
    )


@parametrize_jobs("core_numbers", "sf0.001", *SYNTHETIC_DATASETS)
def test_core_numbers(outcome):
    adjacency = brute_force.neighbours(brute_force.signed_links(outcome.edges))
    cores = brute_force.core_numbers(adjacency)
    expected = [(v, len(adjacency.get(v, ())), cores.get(v, 0)) for v in outcome.listed]
    assert_rows_equal(outcome.rows, expected)


@parametrize_jobs("two_camp_split", "sf0.001", "awkward")
def test_two_camp_split_has_low_frustration(outcome):
    links = brute_force.signed_links(outcome.edges)
    camps = {row[0]: row[1] for row in outcome.rows}
    frustrated = [
        (a, b)
        for (a, b), is_friend in links.items()
        if (camps[a] == camps[b]) != is_friend
    ]
    frustration = Counter(vertex for link in frustrated for vertex in link)
    adjacency = brute_force.neighbours(links)

    assert set(camps.values()) == {0, 1}
    assert_rows_equal(
        outcome.rows,
        [(v, camps[v], len(adjacency[v]), frustration[v]) for v in adjacency],
    )
    assert sum(2 * frustration[v] > len(adjacency[v]) for v in adjacency) <= 0.01 * len(
        adjacency
    )
    assert len(frustrated) < Counter(links.values())[False]


@parametrize_jobs("two_camp_split", "sf0.001")
def test_two_camp_split_beats_single_camp_baseline(outcome):
    foe_link_count = Counter(brute_force.signed_links(outcome.edges).values())[False]
    assert sum(row[3] for row in outcome.rows) / 2 <= 0.85 * foe_link_count


def _friend_links(edges):
    return {tuple(sorted(arc)) for arc in brute_force.friend_arcs(edges)}


@parametrize_jobs("friend_communities", "sf0.001", "awkward")
def test_communities_partition_connected_components(outcome):
    adjacency = brute_force.neighbours(_friend_links(outcome.edges))
    members = defaultdict(set)
    for vertex, community, _ in outcome.rows:
        members[community].add(vertex)

    assert [row[0] for row in outcome.rows] == sorted(adjacency)
    assert_rows_equal(outcome.rows, brute_force.component_rows(members.values()))
    assert all(
        group <= brute_force.bfs_distances(v, adjacency).keys()
        for v, group in members.items()
    )


@parametrize_jobs("friend_communities", "sf0.001")
def test_communities_have_high_modularity(outcome):
    community_by_vertex = {row[0]: row[1] for row in outcome.rows}
    assert (
        brute_force.modularity(_friend_links(outcome.edges), community_by_vertex) >= 0.4
    )


@parametrize_jobs(["friend_communities", "two_camp_split"], "awkward")
def test_randomised_results_do_not_depend_on_order_or_partitioning(
    spark, outcome, tmp_path
):
    reordered_dir = write_tables(tmp_path, {"signed_edges": outcome.edges})
    assert collect_sorted_rows(JOBS[outcome.job](spark, reordered_dir)) == outcome.rows


@parametrize_jobs(
    ["hub_authority_scores", "two_camp_split", "friend_communities"], "loops", "empty"
)
def test_graph_without_links_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_jobs(["friend_pagerank", "signed_rank"], "empty")
def test_empty_graph_returns_no_rows(outcome):
    assert outcome.rows == []

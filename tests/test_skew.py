"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.networks import LARGEST_ID, SMALLEST_ID, write_tables
from tests.support import assert_rows_equal, create_df, run_query
from valence.operators import similarity
from valence.operators.similarity import find_similar_lists
from valence.operators.skew import SALT_COLUMN, HotKeys, grid_join


@pytest.fixture
def skewed(strained):
    keys = [SMALLEST_ID] * 120 + [LARGEST_ID] * 30 + list(range(40)) * 3
    values = random.Random(1).sample(range(1_000), len(keys))
    return create_df(strained, list(zip(keys, values)), "key long, value long")


def test_salt_bucket_count_is_proportional_to_row_count(skewed):
    hot_keys = HotKeys.of_groups(skewed, "key")
    max_count_df = (
        hot_keys.deal(skewed, ["key"])
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
    )
    assert_rows_equal(hot_keys.table, [(SMALLEST_ID, 10), (LARGEST_ID, 3)])
    assert max_count_df.first()[0] <= 24


def test_replication_factor_is_bounded_for_large_inputs(strained):
    degrees_df = create_df(
        strained, [(1, 3 * 10**12), (2, 10**12)], "id long, degree long"
    )
    assert_rows_equal(HotKeys.by_load(degrees_df, "degree").table, [(1, 48), (2, 16)])


def test_salts_thousands_of_hot_keys(strained):
    df = strained.range(3_000 * 40).selectExpr("id % 3000 AS key", "id")
    salted_df = HotKeys.of_groups(df, "key").deal(df, ["key"])
    salt_counts_df = salted_df.groupBy("key").agg(
        F.count_distinct(SALT_COLUMN).alias("slices")
    )
    assert salt_counts_df.filter("slices > 1").count() == 3_000


def test_duplicate_rows_are_salted_by_input_partition(strained):
    duplicates_df = strained.range(0, 600, 1, 30).selectExpr("7L AS key")
    salted_df = HotKeys.of_groups(duplicates_df, "key").deal(
        duplicates_df, ["key"], copies=True
    )
    assert salted_df.groupBy(SALT_COLUMN).count().agg(F.max("count")).first()[0] <= 80


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, skewed, how):
    lookup_rows = [(SMALLEST_ID, 1), (SMALLEST_ID, 2), (3, 3), (99, 4)]
    lookup_df = create_df(strained, lookup_rows, "key long, x long")
    joined_df = HotKeys.of_groups(skewed, "key").join(skewed, lookup_df, "key", how)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_grid_join_matches_plain_join(skewed):
    right_df = skewed.toDF("key", "other").filter("other < 500")
    joined_df = grid_join(skewed, right_df, "key", right_df.groupBy("key").count())
    assert_rows_equal(joined_df, skewed.join(right_df, "key"))


def test_compares_lists_that_share_only_frequent_targets(strained):
    lists = {src: [-1, -2, -3, *range(10 * src, 10 * src + 4)] for src in range(1, 40)}
    lists |= {50: [-1, -2, -3, 500], 51: [-1, -2, -3, 510, 511], 52: [-1, -2]}
    arcs = [(src, dst) for src, targets in lists.items() for dst in targets]
    arcs_df = create_df(strained, arcs, "src long, dst long")
    assert_rows_equal(
        find_similar_lists(arcs_df, min_jaccard=0.5, min_shared=3), [(50, 51, 3, 0.5)]
    )


def _arcs_and_matches(spark, lists, min_jaccard, min_shared):
    arcs = [(src, dst) for src, targets in enumerate(lists) for dst in targets]
    overlaps = (
        (a, b, len(lists[a] & lists[b])) for a, b in combinations(range(len(lists)), 2)
    )
    scored = (
        (a, b, n, n / len(lists[a] | lists[b]))
        for a, b, n in overlaps
        if n >= min_shared
    )
    matches = [row for row in scored if row[3] >= min_jaccard]
    return create_df(spark, arcs, "src long, dst long"), matches


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.5, 3), (0.7, 1), (0.25, 1)])
def test_similarity_join_finds_all_matches_with_frequent_targets(
    spark, min_jaccard, min_shared
):
    rng = random.Random(6)
    sizes = [rng.choice([1, 2, 3, 5, 8, 13, 21, 34, 50]) for _ in range(500)]
    lists = [
        set(rng.sample([*range(n * 3 // 2 + 2), -rng.randrange(1, 40)], n))
        for n in sizes
    ]
    arcs_df, expected = _arcs_and_matches(spark, lists, min_jaccard, min_shared)
    assert_rows_equal(find_similar_lists(arcs_df, min_jaccard, min_shared), expected)


def _candidate_counts(session, monkeypatch):
    counts = []
    original_shared_targets = similarity.shared_targets

    def shared_targets_spy(pairs_df, *args):
        if pairs_df.sparkSession is session:
            counts.append(pairs_df.count())
        return original_shared_targets(pairs_df, *args)

    monkeypatch.setattr(similarity, "shared_targets", shared_targets_spy)
    return counts


def test_identical_lists_are_deduplicated_before_comparison(strained, monkeypatch):
    counts = _candidate_counts(strained, monkeypatch)
    lists = [{1, 2, 3, 4}, {1, 2, 3, 5}, {7, 8, 9}, {1, 2}] * 40 + [{1, 2, 3, 4, 5}]
    arcs_df, expected = _arcs_and_matches(strained, lists, 0.5, 3)
    assert_rows_equal(find_similar_lists(arcs_df, 0.5, 3), expected)
    assert counts == [3]


def test_dissimilar_lists_with_frequent_targets_generate_few_candidates(
    spark, monkeypatch
):
    counts = _candidate_counts(spark, monkeypatch)
    rng = random.Random(7)
    lists = [set(rng.sample(range(200), 8)) for _ in range(2_000)]
    arcs_df, expected = _arcs_and_matches(spark, lists, 0.5, 3)
    assert_rows_equal(find_similar_lists(arcs_df, 0.5, 3), expected)
    assert counts[0] < len(lists) / 10

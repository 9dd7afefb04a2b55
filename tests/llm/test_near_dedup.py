"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from contextlib import ExitStack
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    edge_case_documents,
    run_query,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from valence.llm import queries
from valence.llm.chosen_paths import trees_needed
from valence.llm.linking import components
from valence.llm.near_dedup import NearDuplicateConfig, find_near_duplicates
from valence.llm.prefix_filter import build_prefix_index
from valence.llm.queries_sql import NEAR_COPIES_SQL


def _shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def _expected(rows, width):
    shingle_sets = [(doc_id, _shingles(text, width)) for doc_id, text in rows]
    sets_with_ids = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets_with_ids, 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = corpora.min_reachable_ids(
        [doc_id for doc_id, _ in sets_with_ids], edges
    )
    return [
        (i, len(shingles), component_ids.get(i), i == component_ids.get(i))
        for i, shingles in shingle_sets
    ]


def _apply_edits(tokens, num_edits, seed):
    rng, tokens = random.Random(seed), list(tokens)
    for edit in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


def test_edge_case_documents_and_threshold_boundary(spark):
    ten_shingle_words = [f"a{n}" for n in range(10 + 3)]
    eleven_shingle_words = [f"b{n}" for n in range(11 + 3)]
    rows = edge_case_documents() + [
        (20, " ".join(ten_shingle_words)),
        (21, " ".join(ten_shingle_words[:-2]).upper()),
        (22, " ".join(eleven_shingle_words)),
        (23, " ".join(eleven_shingle_words[:-3])),
        (24, "one"),
        (25, "two  words"),
        (26, "Two\nwords"),
        (27, "words two"),
        (28, corpora.generate_text(6, 29_000)),
        (29, corpora.generate_text(10, 30)),
        (None, "two words"),
    ]
    actual_df = find_near_duplicates(
        with_conflicting_columns(table(spark, rows)), NearDuplicateConfig(4)
    )
    assert_rows_equal(actual_df.drop("row_key"), _expected(rows, 4))


def test_oversized_leaves_and_small_blocks_preserve_clusters(strained):
    original = words(1, 120)
    shared_passage = words(2, 60)
    long_document = words(3, 500)
    texts = [_apply_edits(original, 1 + n % 4, n) for n in range(200)]
    texts += [
        " ".join(shared_passage + words(1_000 + n, 5 + n % 30)) for n in range(120)
    ]
    texts += [
        " ".join(long_document[start : start + 100]) for start in range(0, 400, 8)
    ]
    random.Random(4).shuffle(texts)
    rows = list(enumerate(texts))
    actual_df = find_near_duplicates(
        table(strained, rows), NearDuplicateConfig(block_shingles=12_000)
    )
    assert_rows_equal(actual_df.drop("row_key"), _expected(rows, 5))


def test_large_near_duplicate_cluster_has_bounded_visit_count(spark, written):
    rows = [(n, _apply_edits(words(1, 150), 1, n)) for n in range(4_000)]
    actual_df = find_near_duplicates(table(spark, rows))
    assert_rows_equal(actual_df.groupBy("component_id").count(), [(0, 4_000)])
    assert sum(written["visits"]) < len(rows)


def test_templated_pages_have_bounded_visit_count_and_full_recall(spark, written):
    """Pages have 75% Jaccard similarity, and every hundredth page has 80% with the next."""
    template, num_pages = words(1, 124), 8_000
    page_words = [
        [f"page{n}word{position}" for position in range(20)] for n in range(num_pages)
    ]
    for n in range(0, num_pages, 100):
        page_words[n + 1][:5] = page_words[n][:5]
    rows = [(n, " ".join(template + suffix)) for n, suffix in enumerate(page_words)]
    actual_df = find_near_duplicates(table(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(actual_df, [(n, n - (n % 100 == 1)) for n in range(num_pages)])
    assert sum(written["visits"]) < num_pages


def test_prefix_filter_prunes_candidates_without_missing_similar_pairs(strained):
    rng = random.Random(6)
    sets = [
        {*range(rng.randint(10, 16)), *rng.sample(range(100, 160), rng.randint(0, 6))}
        for _ in range(150)
    ]
    rows = [
        (n, np.array(sorted(shingles), np.uint64).tobytes())
        for n, shingles in enumerate(sets)
    ]
    with ExitStack() as stack:
        index_df = build_prefix_index(
            table(strained, rows, "id long, shingles binary"), 0.8, stack
        )
        buckets = (
            index_df.groupBy("node").agg(F.sort_array(F.collect_list("id"))).collect()
        )
    candidate_pairs = {pair for _, ids in buckets for pair in combinations(ids, 2)}
    all_pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(all_pairs) / 3
    )


def test_finds_connected_components_across_shards(spark):
    ids = random.Random(5).sample(range(10**6), 400)
    edges = [*zip(ids[:299], ids[1:300]), *((ids[300], leaf) for leaf in ids[301:])]
    result = components(table(spark, edges, "a long, b long"), links_per_task=120)
    assert_rows_equal(result.rows, corpora.min_reachable_ids(ids, edges).items())


def test_tree_count_increases_with_recall_and_depth():
    assert (
        trees_needed(0.8, 0.9, 4)
        < trees_needed(0.8, 0.999, 4)
        < trees_needed(0.8, 0.999, 8)
    )
    assert trees_needed(1.0, 0.999, 8) == 1


def test_config_rejects_invalid_recall():
    with pytest.raises(ValueError, match="between 0 and 1"):
        NearDuplicateConfig(recall=1.0)


def test_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_near_duplicate_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_rows_equal(
        queries.near_copies(spark, data_dir), run_query(data_dir, NEAR_COPIES_SQL)
    )

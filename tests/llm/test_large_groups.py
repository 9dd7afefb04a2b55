"""Test that heavily skewed groups are balanced across tasks without adaptive query execution."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from tests.support import assert_rows_equal
from valence.llm.embedding_dedup import find_similar_vectors
from valence.llm.exact_dedup import find_exact_duplicates
from valence.llm.groups import GroupTable
from valence.llm.mixing import mix_sources
from valence.llm.near_dedup import find_near_duplicates
from valence.llm.personal_data import BootstrapConfig, _discover_trusted_mentions
from valence.llm.url_filter import classify_urls
from valence.session import derive_session

NUM_ROWS = 2_000


@pytest.fixture
def ids(strained):
    """Return an ``id`` range in 16 partitions, with AQE disabled and one read task per file."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "64",
    }
    return derive_session(strained, settings).range(0, NUM_ROWS, 1, 16)


def _assert_balanced_across_tasks(result_df, expected):
    actual = result_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_rows_equal(actual.drop_columns("task"), expected)
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 0.4 * len(
        actual
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(ids, how):
    members_df = ids.selectExpr(
        "id", "array(IF(id < 100, string(id % 50), NULL)) AS name"
    )
    with GroupTable(
        members_df.groupBy("name").count(), "groups", ["name"], "count"
    ) as groups:
        counts_df = groups.rows.filter("name <> array('7')")
        result_df = groups.join(members_df, counts_df, how)
        expected_df = members_df.join(counts_df, "name", how)
        _assert_balanced_across_tasks(result_df.drop("name"), expected_df.drop("name"))


def test_exact_dedup_balances_identical_texts(ids):
    result_df = find_exact_duplicates(ids.selectExpr("id AS doc_id", "'again' AS text"))
    expected = [(n, 0, NUM_ROWS) for n in range(NUM_ROWS)]
    _assert_balanced_across_tasks(
        result_df.select("doc_id", "keep_id", "group_size"), expected
    )


def test_near_dedup_balances_identical_shingle_sets_and_empty_texts(ids):
    result_df = find_near_duplicates(
        ids.selectExpr("id AS doc_id", "IF(id % 2 = 0, 'again', '') AS text")
    )
    expected = [(n, n if n % 2 else 0) for n in range(NUM_ROWS)]
    _assert_balanced_across_tasks(result_df.select("doc_id", "component_id"), expected)


def test_embedding_dedup_balances_identical_and_zero_vectors(ids):
    vectors_df = ids.selectExpr(
        "id AS vec_id", "array(1D - id % 2, 0D) AS embedding", "1 AS label"
    )
    expected = [
        (n, 0, n) if n % 2 else (n, NUM_ROWS // 2 - 1, 0) for n in range(NUM_ROWS)
    ]
    _assert_balanced_across_tasks(
        find_similar_vectors(vectors_df).drop("kept"), expected
    )


def test_source_mixing_balances_duplicate_rows(ids):
    docs_df = ids.selectExpr(
        "7L AS doc_id", "'again' AS text", "string(NULL) AS source"
    )
    mixed_df = mix_sources(docs_df, [1], budget_ratio=1.5, max_epochs=2)
    _assert_balanced_across_tasks(mixed_df, [(7, "again", None)] * (NUM_ROWS * 3 // 2))


def test_url_classification_balances_pages_with_same_template(ids):
    pages_df = ids.selectExpr(
        "id AS page_id", "concat('https://made-up.test/item/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df, table(ids.sparkSession, [], "url string, is_bad boolean")
    )
    expected = [(n, "made-up.test/*/*") for n in range(NUM_ROWS)]
    _assert_balanced_across_tasks(classified_df.select("page_id", "template"), expected)


def test_mention_discovery_balances_skewed_identifier_and_pattern(ids):
    docs_df = ids.selectExpr("'cue' AS text")
    mentions_df = ids.selectExpr(
        "id AS row",
        "id < 100 AS is_seed",
        "least(id, 100) AS value",
        "array(struct('before' AS side, xxhash64('cue') AS phrase)) AS patterns",
    )
    with ExitStack() as exit_stack:
        result_df = _discover_trusted_mentions(
            docs_df, mentions_df, BootstrapConfig(), exit_stack
        )
        _assert_balanced_across_tasks(
            result_df.select("row"), [(n,) for n in range(100, NUM_ROWS)]
        )

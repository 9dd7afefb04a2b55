"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    run_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from valence.llm import exact_dedup, queries
from valence.llm.exact_dedup import (
    PatriciaTrie,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from valence.llm.queries_sql import EXACT_COPIES_SQL

KEYS = st.text("ab", min_size=1, max_size=6).map(str.encode)
DUPLICATE_ROWS = [
    (20, "Same Text"),
    (21, "same TEXT"),
    (None, "same text"),
    (22, "É"),
    (23, "é"),
]


def _expected(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@given(st.lists(st.tuples(KEYS, st.integers())))
def test_trie_deduplicates_keys_and_keeps_smallest_id(entries):
    trie, groups = PatriciaTrie(), defaultdict(list)
    for key, doc_id in entries:
        trie.insert(key, doc_id)
        groups[key].append(doc_id)
    assert sorted(trie.spill()) == sorted(
        (key, min(ids), len(ids)) for key, ids in groups.items()
    )
    assert trie.held_bytes == 0


def test_largest_subtree_spills_first():
    trie = PatriciaTrie()
    for doc_id, key in enumerate([b"a" * 9_000, b"ab", b"b"]):
        trie.insert(key, doc_id)
    assert {keep_id for _, keep_id, _ in trie.spill(down_to_bytes=1_000)} == {0, 1}
    assert list(trie.spill()) == [(b"b", 2, 1)]


def test_partial_aggregation_collapses_duplicates_to_one_row():
    duplicates = pa.record_batch({"doc_id": range(5_000), "text": [b"Again"] * 5_000})
    (aggregated,) = exact_dedup._partial_aggregate(min, 10_000, iter([duplicates]))
    assert aggregated.drop_columns("key").to_pylist() == [
        {"keep_id": 0, "group_size": 5_000}
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "trie_bytes"),
    [("smallest", min, 1 << 20), ("largest", max, 2_000)],
)
def test_edge_case_rows_with_and_without_spilling(spark, keep, choose, trie_bytes):
    rows = (
        edge_case_documents()
        + DUPLICATE_ROWS
        + [(100 + n, generate_text(n % 40, 20)) for n in range(300)]
    )
    result_df = find_exact_duplicates(
        with_conflicting_columns(table(spark, rows)), keep, trie_bytes
    )
    assert_rows_equal(result_df.drop("row_key"), _expected(rows, choose))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        *DUPLICATE_ROWS,
        (20, "SAME TEXT"),
        (30, "twice"),
        (30, "twice"),
        (None, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(20,), (22,), (23,), (30,), (None,)]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_rows_equal(
        queries.exact_copies(spark, data_dir), run_query(data_dir, EXACT_COPIES_SQL)
    )

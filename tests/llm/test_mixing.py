"""Tests for weighted fair queueing against hand-computed targets and a reference queue."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    edge_case_documents,
    run_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries
from valence.llm.documents import row_key
from valence.llm.mixing import mix_sources, plan_mix
from valence.llm.totals import running_total
from valence.session import derive_session

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def spread(strained):
    return derive_session(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def _corpus(doc_counts_by_source):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (n, "w " * (5 if n % 2 else 15), source) for n, source in enumerate(sources)
    ]


def test_running_total_spans_range_partitions_of_skewed_key(spread):
    rng = random.Random(1)
    keys = [None, None, None, "a", "b"]
    rows = [(rng.choice(keys), position, rng.randrange(9)) for position in range(400)]
    expected = [
        (*row, sum(r[2] for r in rows[: row[1] + 1] if r[0] == row[0])) for row in rows
    ]
    input_df = table(spread, rows, "key string, place long, value long")
    with running_total(input_df, ["key"], ["place"], "value", "total") as totals_df:
        assert_rows_equal(totals_df, expected)


def test_plan_meets_targets_and_interleaves_sources_deterministically(spark, spread):
    rows = _corpus({"B": 10, "a": 300, "é": 100, "😀": 150, None: 40})
    # Weights 3, 1, 2, 3, 1 split 9,000 words. Every source but "a" is capped at twice its size.
    targets = {"B": 200, "a": 3_000, "é": 2_000, "😀": 3_000, None: 800}
    plan_df = plan_mix(table(spread, rows, SCHEMA), (3, 1, 2), 1.5, 2)
    plan_rows = plan_df.collect()
    assert {row.source: row.target for row in plan_rows} == targets
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan_rows)

    samples = sorted(
        (start, row.size, row.source) for row in plan_rows for start in row.starts
    )
    ends = list(accumulate(size for _, size, _ in samples))
    assert [start for start, _, _ in samples] == [0, *ends[:-1]]
    assert 9_000 - 15 < ends[-1] <= 9_000
    for fraction in (0.3, 1.0):
        sampled_words = Counter()
        for start, size, source in samples:
            sampled_words[source] += size * (start < fraction * 9_000)
        expected = {name: fraction * target for name, target in targets.items()}
        assert sampled_words == pytest.approx(expected, abs=30)

    assert_rows_equal(
        plan_mix(table(spark, rows[::-1], SCHEMA, 5), (3, 1, 2), 1.5, 2).select(
            "doc_id", "starts"
        ),
        plan_df.select("doc_id", "starts"),
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = table(spark, _corpus({"a": 100, None: 100, "other": 200}), SCHEMA)
    plan_df = plan_mix(docs_df, {"a": 3, None: 1}, budget_ratio=0.2)
    assert_rows_equal(
        plan_df.select("source", "target").distinct(),
        [("a", 600), (None, 200), ("other", 0)],
    )
    assert plan_df.filter("source = 'other' AND taken > 0").isEmpty()


def test_mix_includes_all_non_blank_edge_case_documents(spark):
    rows = [(*row, ["a", None][len(row[1] or "") % 2]) for row in edge_case_documents()]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs_df, [1], budget_ratio=5, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    expected = [row for row in rows if (row[1] or "").strip()] * 2
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    plan_df = plan_mix(table(spark, rows, SCHEMA), (3, 1, 2), 1.5, 2)
    assert_rows_equal(
        plan_df.select(plan_df.columns[:5]), [(1, 0, 0, 0.0, 0)] * len(rows)
    )


def _reference_targets(totals):
    """Allocate 1.5x the total word count by weights 3, 1, 2, ..., capped at 2x each source's size."""
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(totals))
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        rate = (1.5 * totals.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source in uncapped_weights
            if rate * uncapped_weights[source] > 2 * totals[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 2.0 * totals[source] for source in over_cap}


def test_source_mix_query_matches_reference_queue(spread, data_dirs):
    data_dir = data_dirs["sf0.01"]
    docs = collect_sorted_rows(
        run_query(data_dir, "SELECT doc_id, text, source FROM documents")
    )
    sizes = {doc_id: len(text.encode().split()) for doc_id, text, _ in docs}
    totals = Counter()
    for doc_id, _, source in docs:
        totals[source] += sizes[doc_id]
    targets = _reference_targets(totals)
    assert sum(targets[source] < 2 * totals[source] for source in totals) > 2

    epochs_df = queries.read_corpus_table(spread, data_dir, "documents")
    epochs_df = epochs_df.withColumn("epoch", F.explode(F.lit([1, 2])))
    sort_key = F.xxhash64(F.lit(0), "epoch", row_key("source"))
    queued_words, finish_times = Counter(), []
    for _, _, doc_id, source in collect_sorted_rows(
        epochs_df.select("epoch", sort_key, "doc_id", "source")
    ):
        queued_words[source] += sizes[doc_id]
        finish_times.append((queued_words[source] / targets[source], source, doc_id))
    sampled_words = Counter()
    for _, _, doc_id in sorted(finish_times):
        if sampled_words.total() + sizes[doc_id] > 1.5 * totals.total():
            break
        sampled_words[doc_id] += sizes[doc_id]
    expected = [
        (n, sizes[n], totals[source], targets[source], sampled_words[n])
        for n, _, source in docs
    ]
    assert_rows_equal(queries.source_mix(spread, data_dir), expected)

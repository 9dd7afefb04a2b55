"""Tests that key prefiltering has no false negatives and few false positives."""

from tests.support import collect_sorted_rows
from valence.operators.lookup import prefilter_by_keys


def test_prefilters_scan_when_key_set_is_too_large_to_broadcast(strained):
    df = strained.range(-10_000, 10_000).selectExpr("id AS src", "id % 7 AS dst")
    keys_df = df.filter("src % 10 = 0")
    filtered_rows = set(
        collect_sorted_rows(
            prefilter_by_keys(df, keys_df.selectExpr("int(src) AS src", "dst"), 2_000)
        )
    )
    assert (
        filtered_rows >= set(collect_sorted_rows(keys_df))
        and len(filtered_rows) < 3_000
    )

"""Tests for URL rules and path templates against hand-computed cases and a reference tree.

All hosts are fictional.
"""

import random

import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_rows_equal
from valence.llm import queries
from valence.llm.url_filter import Rule, TreeSettings, classify_urls

PAGES = "page_id long, url string"
EXAMPLES = "url string, is_bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    cases = [
        (
            "X://A.Example.NET/en/P?q=/de/#x",
            "a.example.net",
            "/en/P",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        (
            "://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (f"http://long.test{deep_path}", "long.test", deep_path, None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        table(spark, [(n, case[0]) for n, case in cases_with_ids], PAGES)
    )
    invalid_examples = [(None, True), ("http://planet/", None)]
    examples_df = with_conflicting_columns(table(spark, invalid_examples, EXAMPLES))
    rules = [
        *queries.URL_RULES,
        Rule("block", "tie.test", "/"),
        Rule("allow", "tie.test", "/"),
    ]
    classified_df = classify_urls(pages_df, examples_df, rules).drop(
        "template", "purity"
    )
    assert_rows_equal(classified_df, [(n, *case[1:]) for n, case in cases_with_ids])


def test_templates_generalize_merge_and_block(strained):
    labelled = [
        (f"shop.test/{section}/{n}", False)
        for section in ("news", "blog")
        for n in range(60)
    ]
    labelled += [
        (f"shop.test/tag/{a}{b}/page-{ord(a)}", True) for a in "abcde" for b in "uvwx"
    ]
    labelled += [
        (f"calm.test/{section}/{n}", n == 0)
        for section in ("news", "blog")
        for n in range(30)
    ]
    labelled += [(f"spam.test/{n}", True) for n in range(40)] + [
        ("once.test/a", True)
    ] * 50
    expected = {
        "shop.test/tag/unseen/page-99": ("shop.test/tag/*/*", "block"),
        "shop.test/tag/vetted/page-1": ("shop.test/tag/*/*", "allow"),
        "shop.test/about": ("shop.test/*", "allow"),
        "calm.test/news/777": ("calm.test/*/*", "allow"),
        "calm.test/blog/0": ("calm.test/*/*", "allow"),
        "spam.test/anything": ("spam.test/*", "block"),
        "once.test/a": ("once.test/*", "allow"),
        "unknown.test/tag/au/page-1": ("unknown.test/*/*/*", "allow"),
    }
    classified_rows = classify_urls(
        table(
            strained, [(n, f"https://{url}") for n, url in enumerate(expected)], PAGES
        ),
        table(
            strained, [(f"https://{url}", is_bad) for url, is_bad in labelled], EXAMPLES
        ),
        [Rule("allow", "shop.test", "/tag/vetted/")],
    ).collect()
    assert {
        row.host + row.path: (row.template, row.verdict) for row in classified_rows
    } == expected
    purity_by_host = {row.host: row.purity for row in classified_rows}
    assert purity_by_host["unknown.test"] is None
    assert purity_by_host["once.test"] == pytest.approx((1 + 5 * 63 / 241) / 6)


def test_label_is_counted_once_across_tree_levels(spark):
    deep_url = "https://once.test/a/b/c/d/e/f/g/h"
    labelled = [
        (deep_url, True),
        *((f"https://calm.test/{n}", False) for n in range(9)),
    ]
    classified_df = classify_urls(
        table(spark, [(1, deep_url)], PAGES), table(spark, labelled, EXAMPLES)
    )
    assert_rows_equal(
        classified_df.select("verdict", "purity"), [("allow", (1 + 5 * 0.1) / 6)]
    )


def _reference_template(segments, examples, prior):
    """Recursively compute a template's segments and purity from ``(segments, is_bad)`` examples."""

    def compute_smoothed_purity(subset):
        return (sum(is_bad for _, is_bad in subset) + 5 * prior) / (len(subset) + 5)

    def choose_branch(segment):
        labels = [is_bad for path, is_bad in examples if path[:1] == [segment]]
        variance = (
            bad_rate * (1 - bad_rate) * len(labels) * (1 - len(labels) / len(examples))
        )
        return (
            segment
            if (sum(labels) - len(labels) * bad_rate) ** 2 >= 10.83 * variance > 0
            else "*"
        )

    if (
        not segments
        or len({is_bad for _, is_bad in examples}) < 2
        or len(examples) < 10.83
    ):
        return ["*"] * len(segments), compute_smoothed_purity(examples)
    bad_rate = sum(is_bad for _, is_bad in examples) / len(examples)
    branch_by_segment = {
        segment: choose_branch(segment)
        for segment in {path[0] for path, _ in examples if path}
    }
    branch = choose_branch(segments[0])
    child_examples = [
        (path[1:], is_bad)
        for path, is_bad in examples
        if path and branch_by_segment[path[0]] == branch
    ]
    other_examples = [
        (path, is_bad)
        for path, is_bad in examples
        if not path or branch_by_segment[path[0]] != branch
    ]
    child_template, purity = _reference_template(
        segments[1:], child_examples, compute_smoothed_purity(other_examples)
    )
    return [branch, *child_template], purity


def _classify_urls(spark, urls, labelled, **settings):
    pages_df = table(
        spark, [(n, f"https://{url}") for n, url in enumerate(urls)], PAGES
    )
    examples_df = table(
        spark,
        [(f"https://{url}", is_bad) for url, is_bad in labelled.items()],
        EXAMPLES,
    )
    return classify_urls(pages_df, examples_df, settings=TreeSettings(**settings))


def test_templates_match_recursive_reference_tree(spark):
    rng = random.Random(3)
    depths = rng.choices([0, 1, 3, 6, 9], [1, 1, 8, 30, 2], k=1_500)
    urls = [
        "/".join([rng.choice("xy"), *rng.choices("aabc", k=depth)]) for depth in depths
    ]
    labelled = {
        url: rng.random() < (0.9 if url[4:5] + url[10:11] in ("ab", "b") else 0.1)
        for url in urls[:1_200]
        if len(url) < 15
    }
    prior = sum(labelled.values()) / len(labelled)
    expected = []
    for n, (host, *segments) in enumerate(url.split("/") for url in urls):
        examples = [
            (url.split("/")[1:], is_bad)
            for url, is_bad in labelled.items()
            if url[0] == host
        ]
        template, purity = _reference_template(segments, examples, prior)
        expected.append((n, "/".join([host, *template]), purity))
    assert_rows_equal(
        _classify_urls(spark, urls, labelled).select("page_id", "template", "purity"),
        expected,
    )
    assert "x/*/a/*/*/b/*" in {template for _, template, _ in expected}


def test_blocks_bad_branch_at_any_depth_in_few_passes(spark, written):
    prefixes = [f"depth{depth}.test" + "/a" * depth for depth in (1, 8, 500)]
    branches = [
        (prefix, section) for prefix in prefixes for section in ("spam", "news")
    ]
    labelled = {
        f"{prefix}/{section}/{n}": section == "spam"
        for prefix, section in branches
        for n in range(100)
    }
    classified_df = _classify_urls(
        spark, [f"{prefix}/{section}/new" for prefix, section in branches], labelled
    )
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), enumerate(["block", "allow"] * 3)
    )
    assert len(written["branches"]) == 1


def test_blocks_when_purity_equals_threshold(spark):
    classified_df = _classify_urls(
        spark, ["a.test/c"], {"a.test/a": True, "a.test/b": False}, block_from=0.5
    )
    assert_rows_equal(classified_df.select("verdict", "purity"), [("block", 0.5)])


def test_empty_input(spark):
    assert classify_urls(table(spark, [], PAGES), table(spark, [], EXAMPLES)).isEmpty()


def test_url_query_classifies_every_page_from_labelled_documents(spark, data_dirs):
    classified_rows = queries.url_verdicts(spark, data_dirs["sf0.01"]).collect()
    assert sorted(row.page_id for row in classified_rows) == list(range(250))
    assert all(
        row.verdict == "block"
        for row in classified_rows
        if row.rule in ("net/", "example.com/de/")
    )
    assert sum(row.purity is not None for row in classified_rows) > 125

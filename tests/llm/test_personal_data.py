"""Tests for PII seed detection against reference regexes, and for identifier bootstrapping.

All addresses, numbers and identifiers are synthetic.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import prod

import pytest

from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    run_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import personal_data, queries
from valence.llm.personal_data import find_personal_data

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET_PATTERN = r'(?:(?i:token) = "|\b(?=AKIA))(\w+)'
FRAGMENTS = [
    *"a_@.-+ ()0é😀\n",
    *"1.2|255.|256|007.|x@y.z|4111 1111|11111111|+1 ".split("|"),
]


def _is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def _reference_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def _detect_spans(docs_df):
    rows = find_personal_data(docs_df).collect()
    return [(row.doc_id, [span[:3] for span in row.spans]) for row in rows]


def test_seed_spans_match_reference_on_edge_cases_and_random_text(spark):
    rng = random.Random(1)
    rows = edge_case_documents()
    rows += [(100 + n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(800)]
    rows += [(20, "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 +4111-1111-1111-1111")] * 2
    actual = _detect_spans(with_conflicting_columns(table(spark, rows)))
    seeds = [
        (doc_id, [span for span in spans if span[0] in PII_PATTERNS])
        for doc_id, spans in actual
    ]
    assert_rows_equal(
        seeds, [(doc_id, _reference_seed_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in seeds for span in spans} == set(PII_PATTERNS)


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    repeats = 100_000
    texts = [
        "1 " * repeats,
        "77" * repeats,
        "aa" * repeats + " @",
        "a@b" + ".c" * repeats,
        "a@b.c " * 9_000,
    ]
    counts = [
        len(spans) for _, spans in sorted(_detect_spans(table(spark, enumerate(texts))))
    ]
    assert counts == [0, 0, 0, 1, 9_000]


def _chained_corpus():
    texts = [f"please reach me at user{n}@example.org" for n in range(12)]
    texts += [f"please reach me at 555-010{n}" for n in range(8)]
    texts += [f"my pager code 555-010{n}" for n in range(8)]
    texts += ["my pager code PX-77120", *(f"part number 8800{n}{n}" for n in range(9))]
    texts += [
        *(f"the host{n}@example.org" for n in range(9)),
        "the 1999-2004",
        "the end " * 90,
    ]
    return [
        (n, f"{generate_text(n, 8)} {text} {generate_text(100 + n, 8)}")
        for n, text in enumerate(texts)
    ]


def _detect_identifiers(docs_df, rows):
    return [
        rows[doc_id][1][start:end]
        for doc_id, spans in sorted(_detect_spans(docs_df))
        for kind, start, end in spans
        if kind == "identifier"
    ]


def test_trust_propagates_only_through_specific_patterns(strained, monkeypatch):
    rows = _chained_corpus()
    expected = [f"555-010{n}" for n in range(8)] * 2 + ["PX-77120"]
    assert _detect_identifiers(table(strained, rows), rows) == expected
    monkeypatch.setattr(personal_data, "_MOST_BROADCAST_PHRASES", 0)
    assert _detect_identifiers(table(strained, rows), rows) == expected


def _reference_trust_scores(texts):
    """Compute trust scores by value. Each text must contain one email address or one ``id-123``."""
    values_by_pattern = defaultdict(set)
    pattern_counts = Counter()
    ngram_counts = Counter()
    for text in texts:
        before, value, after = re.split(r"(\S+@\S+|id-\d+)", text)
        left_words, right_words, all_words = (
            re.findall(r"[^\W\d_]+", part) for part in (before, after, text)
        )
        ngram_counts.update([*zip(all_words), *pairwise(all_words)])
        for pattern in (
            (0, *left_words[-1:]),
            (0, *left_words[-2:]),
            (1, *right_words[:2]),
        ):
            values_by_pattern[pattern].add(value)
            pattern_counts[pattern] += 1
    candidate_sets = [
        v
        for p, v in values_by_pattern.items()
        if len(v) > 3 and pattern_counts[p] >= 0.2 * ngram_counts[p[1:]]
    ]
    seeds = trust = {
        value: 1.0 for values in candidate_sets for value in values if "@" in value
    }
    for _ in range(200):
        error_probs = defaultdict(list)
        for values in candidate_sets:
            confidence = sum(trust.get(value, 0) for value in values) / (
                len(values) + 1
            )
            if len(values & trust.keys()) >= 3 and confidence >= 0.5:
                for value in values:
                    error_probs[value].append(1 - confidence)
        trust = {value: 1 - prod(probs) for value, probs in error_probs.items()} | seeds
    return trust


def test_trust_propagation_converges_on_long_chain(spark):
    values = [[f"user{n}@example.org" for n in range(54)]]
    values += [
        [f"id-{size}0{n}" for n in range(size)] for size in (36, 24, 16, 10, 6, 3)
    ]
    contexts = ["alphaq", "betaq", "gammaq" + " ." * 100, "deltaq", "epsilonq", "zetaq"]
    mentions = [
        (context, v)
        for context, pair in zip(contexts, pairwise(values))
        for v in sum(pair, [])
    ]
    mentions += [("unrelatedq", f"id-999{n}") for n in range(9)]
    texts = [
        f"{generate_text(n, 4)} {context} {v} {generate_text(-n - 999, 4)}"
        for n, (context, v) in enumerate(mentions)
    ]
    actual = find_personal_data(table(spark, enumerate(texts))).collect()
    confidence = {
        mentions[row.doc_id][1]: span.confidence for row in actual for span in row.spans
    }
    assert confidence.keys() == set(sum(values, []))
    assert confidence == pytest.approx(_reference_trust_scores(texts), abs=2e-3)


def test_secrets_seed_identifier_discovery(spark):
    seed_secrets = [f'"{n:x}{"c0ffee" * 6}"' for n in range(8)]
    seed_secrets += ["AKIA" + "EXAMPLE0" * 2, "ghp_" + "0" * 36]
    texts = [f"passkey: {value}" for value in [*seed_secrets, "hunter2024"]] + [
        f"commit {'c0ffee1' * 6}"
    ]
    actual = sorted(_detect_spans(table(spark, enumerate(texts))))
    kinds = [[span[0] for span in spans] for _, spans in actual]
    assert kinds == [["secret"]] * 10 + [["identifier"], []]


def test_empty_input(spark):
    assert find_personal_data(table(spark, [])).isEmpty()


def test_personal_data_query_hashes_base_spans_and_appends_secrets(spark, data_dirs):
    expected, secrets = [], set()
    for doc_id, text in collect_sorted_rows(
        run_query(data_dirs["sf0.01"], "SELECT doc_id, text FROM documents")
    ):
        seeds = _reference_seed_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in seeds)
        counts = [sum(span[0] == kind for span in seeds) for kind in PII_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
        secrets |= {
            (doc_id, "{}:{}".format(*m.span(1)))
            for m in re.finditer(SECRET_PATTERN, text)
        }
    actual = collect_sorted_rows(
        queries.personal_data_spans(spark, data_dirs["sf0.01"])
    )
    assert [row[:6] for row in actual] == [row[:6] for row in expected]
    assert all(
        row[6].startswith(expected_row[6])
        for row, expected_row in zip(actual, expected)
    )
    extra_span_pattern = r"(?:secret|identifier):(\d+:\d+)"
    assert {
        (row[0], span)
        for row in actual
        for span in re.findall(extra_span_pattern, row[6])
    } == secrets
    assert secrets

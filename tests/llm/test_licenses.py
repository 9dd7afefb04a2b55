"""Tests for license scanning and SPDX expression evaluation.

Scans are compared with a naive phrase search, and expressions with their source trees.
All notices and tags are synthetic.
"""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries
from valence.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    read_tokens,
    to_postfix,
)
from valence.llm.licenses import (
    COMMON_LICENSES,
    LicenseCatalogue,
    drop_restricted,
    scan_licenses,
)

SPDX_TAG = "SPDX-License-Identifier: "
LICENSE_SCORES = {"a": 0.1, "b": 0.3, "c": 0.6, "d": 0.9}
DECLARATION_CASES = {
    "Nothing is declared, not even a permit license.": ("", 0.0),
    "Released under the MIT\n-- LICENSE.": ("mit", 0.2),
    "mit licensé, mit licenses, émit license": ("", 0.0),
    "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.8),
    "The GNU Lesser General Public License applies.": ("gpl,lgpl", 0.4),
    "Under the MIT License, or at your option the GNU General Public License.": (
        "gpl,mit",
        0.2,
    ),
    "Apache License, Version 2.0 and the General Public License": ("apache,gpl", 0.6),
    "MIT License. Or so they say. All rights reserved.": ("mit,proprietary", 1.0),
    f"/* {SPDX_TAG}GPL-2.0+ OR BSD-3-Clause */": ("bsd,gpl", 0.2),
    f"// {SPDX_TAG}MIT OR Apache-2.0 AND SSPL-1.0": ("apache,mit,sspl", 0.2),
    f"# {SPDX_TAG}(MIT OR Apache-2.0) AND SSPL-1.0\nOR MIT": ("apache,mit,sspl", 0.8),
    f"é {SPDX_TAG}GPL-2.0-only WITH Classpath-exception-2.0": ("gpl", 0.4),
    f"{SPDX_TAG}GPL-3.0 WITH Unheard-of-exception": ("gpl", 0.6),
    f"{SPDX_TAG}CC-BY-NC-SA-4.0. More prose follows": ("cc-by,cc-by-nc", 0.8),
    f"{SPDX_TAG}CC-BY-NC-4.0 OR MIT": ("cc-by,cc-by-nc,mit", 0.2),
    f"{SPDX_TAG}MIT {SPDX_TAG}MPL-2.0 and so on": ("mit,mpl,unknown", 1.0),
    f"{SPDX_TAG}LicenseRef-Ours": ("unknown", 1.0),
    f"{SPDX_TAG}(MIT OR": ("mit,unknown", 1.0),
    f"{SPDX_TAG}{'(' * 5000}ISC{')' * 5000}": ("isc", 0.2),
    '{"spdx_license_identifier": "Zlib"}': ("zlib", 0.2),
    "An SPDX license identifier names a licence.": ("", 0.0),
}


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_notices(text, phrases):
    words = tokenize_words(text)
    return sorted(
        (start, phrase)
        for phrase, phrase_words in ((phrase, phrase.split()) for phrase in phrases)
        for start, word in enumerate(words)
        if word == phrase_words[0]
        and words[start : start + len(phrase_words)] == phrase_words
    )


def test_notices_match_naive_phrase_search(spark):
    rng = random.Random(1)
    fragments = [
        *COMMON_LICENSES.notices,
        *"MIT cc by nc general Public license é 7".split(),
    ]
    separators = [" ", " ", "\n", "_", ", ", "", "\xa0", "\0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(200)
    ]
    docs = [*enumerate(texts, 100), *corpora.edge_case_documents()]
    scanned = scan_licenses(
        corpora.with_conflicting_columns(corpora.table(spark, docs))
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((notice.word, notice.phrase) for notice in row.notices),
        )
        for row in scanned
    ]
    phrases = COMMON_LICENSES.notices
    expected = [
        (doc_id, len(tokenize_words(text)), find_notices(text, phrases))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_labels_and_scores_license_declarations(spark):
    docs_df = corpora.table(spark, list(enumerate(DECLARATION_CASES)))
    actual = {
        row.doc_id: (",".join(row.labels), row.score)
        for row in scan_licenses(docs_df).collect()
    }
    assert actual == dict(enumerate(DECLARATION_CASES.values()))
    allowed_df = drop_restricted(corpora.with_conflicting_columns(docs_df), up_to=0.4)
    assert {row.doc_id for row in allowed_df.collect()} == {
        doc_id for doc_id in actual if actual[doc_id][1] <= 0.4
    }


def test_supports_non_ascii_and_empty_catalogues(spark):
    docs_df = corpora.table(
        spark, [(1, "Tous droits réservés. 版权 所有"), (2, "mit license")]
    )
    catalogue = LicenseCatalogue(
        {"ours": 0.5}, {"droits réservés": "ours", "版权 所有": "ours"}, {}
    )
    actual_df = scan_licenses(docs_df, catalogue).selectExpr(
        "doc_id", "notices.word", "score"
    )
    assert_rows_equal(actual_df, [(1, [1, 3], 0.5), (2, [], 0.0)])
    assert_rows_equal(
        scan_licenses(docs_df, LicenseCatalogue({}, {}, {}, ())).select("score"),
        [(0.0,)] * 2,
    )
    assert scan_licenses(docs_df.limit(0)).count() == 0


def _compound_expressions(operands):
    def combine_operands(operator, left, right):
        precedence = ["or", "and"].index(operator)
        texts = (
            text if operand_precedence >= precedence else f"({text})"
            for text, operand_precedence, _ in (left, right)
        )
        return (
            f" {operator.upper()} ".join(texts),
            precedence,
            [min, max][precedence](left[2], right[2]),
        )

    return st.builds(
        combine_operands, st.sampled_from(["or", "and"]), operands, operands
    )


_LEAVES = [(name, 2, value) for name, value in LICENSE_SCORES.items()] + [
    ("d with b", 2, 0.3)
]


@given(st.recursive(st.sampled_from(_LEAVES), _compound_expressions))
def test_expression_score_matches_source_tree(tree):
    text, _, expected_score = tree
    postfix = to_postfix(read_tokens(text.encode(), 0, len(text)))
    assert evaluate(postfix, LICENSE_SCORES.get, LICENSE_SCORES.get) == expected_score


@pytest.mark.parametrize(
    "text", ["", "()", "a)", "(a", "or a", "a and or b", "a with (b or c)"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(
            to_postfix(read_tokens(text.encode(), 0, len(text))),
            LICENSE_SCORES.get,
            LICENSE_SCORES.get,
        )


def test_license_query_reports_base_notices_per_document(spark, data_dirs):
    def build_expected_row(doc_id, text):
        notices = find_notices(text, queries.BASE_NOTICES)
        starts = [start for start, _ in notices] or [None]
        labels = ",".join(
            sorted({COMMON_LICENSES.notices[phrase] for _, phrase in notices})
        )
        return (
            doc_id,
            len(tokenize_words(text)),
            len(notices),
            starts[0],
            starts[-1],
            labels,
        )

    docs = collect_sorted_rows(
        corpora.run_query(data_dirs["sf0.01"], "SELECT doc_id, text FROM documents")
    )
    actual = collect_sorted_rows(queries.license_notices(spark, data_dirs["sf0.01"]))
    assert [row[:6] for row in actual] == [build_expected_row(*doc) for doc in docs]
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )
    assert {row[7] for row in actual} == {0.0, 0.2, 0.6, 0.8, 1.0}

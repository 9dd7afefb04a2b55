"""Tests for spelling variant grouping against an all-pairs reference, using synthetic misspellings."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest

from tests.llm import corpora
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries
from valence.llm.queries_sql import SPELLING_VARIANTS_SQL
from valence.llm.spelling import group_spellings, word_occurrences


def one_edit_apart(left, right):
    differ_at_both_ends = (
        len(left) > 1 and left[0] != right[:1] and left[-1] != right[-1:]
    )
    if differ_at_both_ends or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def reference_groups(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbors = defaultdict(list)
    for left, right in combinations(counts, 2):
        if one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        w: min(neighbors[w], key=lambda neighbor: (-counts[neighbor], neighbor))
        for w in counts
        if neighbors[w]
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def extract_words(text):
    return re.findall("[A-Za-z\xc0-\xff]+", (text or "").encode().lower().decode())


def run_group_spellings(spark, words, **rule):
    words_df = corpora.table(spark, [(word,) for word in words], "word string")
    return group_spellings(corpora.with_conflicting_columns(words_df), **rule)


def test_groups_dense_vocabulary_with_ties_and_repeated_letters(strained):
    rng = random.Random(3)
    random_words = [
        "".join(rng.choices("abÿ😀$", k=rng.randint(0, 4))) for _ in range(900)
    ]
    words = [word for word in random_words for _ in range(rng.choice([1, 1, 2, 4, 9]))]
    actual_df = run_group_spellings(strained, [*words, None], min_length=0, min_count=2)
    assert_rows_equal(actual_df, reference_groups(words, 0, 2))


def test_detects_edits_at_every_position_in_long_words(spark):
    rng = random.Random(4)
    words = []
    for length in (31, 32, 33, 64, 97):
        word = "".join(rng.choices("abé", k=length))
        words += [word] * 2
        for position in range(length):
            words += [
                word[:position] + edit + word[position + 1 :]
                for edit in ("", "z", "zy")
            ]
    long_word = "".join(rng.choices("abé", k=30_000))
    words += [
        long_word,
        long_word,
        long_word[:17_000] + long_word[17_001:],
        long_word[:-1] + "z",
        f"z{long_word}z",
    ]
    assert_rows_equal(
        run_group_spellings(spark, words, min_count=1),
        reference_groups(words, min_count=1),
    )


def test_resolves_correction_chain_to_root(spark):
    words = [
        "b" * step + "a" * (10 - step) for step in range(11) for _ in range(3 * 2**step)
    ]
    actual = collect_sorted_rows(run_group_spellings(spark, words))
    assert actual == collect_sorted_rows(reference_groups(words))
    assert {row[2] for row in actual} == {"b" * 10}


def test_edge_case_documents_and_empty_input(spark):
    docs = [
        *corpora.edge_case_documents(),
        *[(10, "x" * 20_000 + " ÉCOLE Élève×élève")] * 3,
    ]
    docs_df = corpora.with_conflicting_columns(corpora.table(spark, docs))
    expected = reference_groups(
        [word for _, text in docs for word in extract_words(text)]
    )
    assert_rows_equal(group_spellings(word_occurrences(docs_df)), expected)
    assert group_spellings(word_occurrences(docs_df.limit(0))).count() == 0
    with pytest.raises(ValueError):
        group_spellings(word_occurrences(docs_df), dominance=1)


def test_spelling_variants_query_matches_reference_sql(spark, data_dirs):
    expected = corpora.run_query(data_dirs["sf0.01"], SPELLING_VARIANTS_SQL)
    assert_rows_equal(queries.spelling_variants(spark, data_dirs["sf0.01"]), expected)
    assert expected["form"].null_count < len(expected)

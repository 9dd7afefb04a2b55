"""Group rare spelling variants under more frequent words at edit distance 1.

A permuterm index stores every rotation of a word and its terminator: ``cat$``, ``at$c``, ``t$ca``,
``$cat``. Each character comes last in one rotation. Dropping it leaves a prefix, such as ``t$c``,
and the rotations that equal that prefix or extend it by one character belong to words that are one
edit apart: ``ct``, ``cat``, ``cot``, ``cut``. A window partitioned by prefix scans each group once
to compute every member's neighbour count and the group's most frequent word.

A group has at most one word per letter of the alphabet, plus one, so there are no hot keys.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.llm.documents import doc_id, lower_ascii, text_or_empty
from valence.llm.tasks import Batches, map_batches
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable, materialize
from valence.session import estimate_partition_count

LETTERS = r"[A-Za-z\xC0-\xFF]+"

# These sentinels encode to 0xFF and 0xFE, which UTF-8 never uses, so words may hold any character.
_TERMINATOR, _ABRIDGED = "\udcff", "\udcfe"
_BLOCK_SIZE = 32
_ENTRIES_PER_BATCH = 50_000

# Match types: a rotation equals the prefix or extends it by one character. If that character
# repeats the previous one, deleting either gives the same word, which must be counted only once.
_EQUAL, _LONGER, _DOUBLED = range(3)


def word_occurrences(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id, word`` for every match of ``pattern`` in the full, ASCII-lowercased text.

    Null and empty texts yield no words, duplicate rows each count, and other columns are ignored.
    """
    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(pattern), 0)
    return docs.select(doc_id(), F.explode(words).alias("word"))


def _build_prefixes(word: str) -> list[str]:
    """Return ``word[:0]``, ``word[:1]`` and so on, replacing the full blocks of each with a digest.

    This bounds the size of a rotation, so very long words take linear time and space.
    """
    prefixes, digest = [], ""
    for start in range(0, len(word) + 1, _BLOCK_SIZE):
        if start:
            hash_input = (digest[1:] + word[start - _BLOCK_SIZE : start]).encode()
            digest = _ABRIDGED + blake2b(hash_input, digest_size=20).hexdigest()
        stops = range(start, min(start + _BLOCK_SIZE, len(word) + 1))
        prefixes += [digest + word[start:stop] for stop in stops]
    return prefixes


def _entries(rank: int, word: str) -> Iterator[tuple[str, int, int]]:
    """Yield index entries for a word's rotations, keyed with and without their last character."""
    prefixes = _build_prefixes(word)
    for pos, reversed_suffix in enumerate(reversed(_build_prefixes(word[::-1]))):
        terminated_suffix = reversed_suffix[::-1] + _TERMINATOR
        yield terminated_suffix + prefixes[pos], _EQUAL, rank
        if pos:
            is_doubled = pos > 1 and word[pos - 1] == word[pos - 2]
            yield terminated_suffix + prefixes[pos - 1], (
                _DOUBLED if is_doubled else _LONGER
            ), rank


def _generate_rotations(batches: Batches) -> Batches:
    for batch in batches:
        words = zip(batch["rank"].to_pylist(), batch["word"].to_pylist())
        entries = (entry for rank, word in words for entry in _entries(rank, word))
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            prefixes, match_types, ranks = zip(*chunk)
            keys = [prefix.encode(errors="surrogateescape") for prefix in prefixes]
            yield pa.record_batch(
                {
                    "prefix": keys,
                    "fit": pa.array(match_types, pa.int8()),
                    "rank": pa.array(ranks),
                }
            )


def _find_neighbours(vocabulary: ScratchTable) -> DataFrame:
    """Return ``rank, n_near, best`` for each word with a neighbour at edit distance 1.

    ``best`` is the smallest rank among the word and its neighbours.
    """
    n_partitions = estimate_partition_count(
        vocabulary.rows.sparkSession, 2 * (vocabulary.metrics["letters"] or 0)
    )
    words = vocabulary.rows.select("rank", "word").repartition(n_partitions, "rank")
    prefix_window = Window.partitionBy("prefix")
    match_type = F.col("fit")
    n_equal, n_longer, n_doubled = (
        F.count_if(match_type == kind).over(prefix_window)
        for kind in (_EQUAL, _LONGER, _DOUBLED)
    )
    n_substitutions = n_longer + n_doubled - 1
    n_near = F.when(match_type == _EQUAL, n_longer).when(
        match_type == _LONGER, n_substitutions + n_equal
    )
    return (
        map_batches(words, _generate_rotations, "prefix binary, fit byte, rank long")
        .select(
            "rank",
            n_near.otherwise(n_substitutions).alias("near"),
            F.min("rank").over(prefix_window).alias("best"),
        )
        .filter("near > 0")
        .groupBy("rank")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(forms: DataFrame) -> ScratchTable:
    """Resolve each ``rank, best, form`` chain to its final form, ``root``, by pointer jumping."""
    initial = forms.selectExpr("*", "best AS top", "form AS root", "true AS moved")
    state = ScratchTable(initial, "roots", moved=F.bool_or("moved"))
    while state.metrics["moved"]:
        parents = state.rows.selectExpr(
            "rank AS top", "top AS next_top", "root AS next_root"
        )
        updated = (
            HotKeys.of_table(state, "top")
            .join(state.rows, parents, "top", "left")
            .selectExpr(
                *forms.columns,
                "coalesce(next_top, top) AS top",
                "coalesce(next_root, root) AS root",
                "next_top IS NOT NULL AS moved",
            )
        )
        state = state.replace_with(
            ScratchTable(updated, "roots", moved=F.bool_or("moved"))
        )
    return state


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Count the occurrences of each ``word`` and map it to its canonical spelling.

    The vocabulary contains words with at least ``min_length`` code points and ``min_count`` rows.
    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    Returns each ``word``; its ``form``, the most frequent neighbour if at least ``dominance`` times
    as frequent, else null; its ``root``, the end of the ``form`` chain; its count ``n``;
    ``n_near``, its number of neighbours; and ``form_n``, the count of its form.

    Ties between equally frequent forms go to the first in code point order. Words may be of any
    length. Null words are skipped, other columns are ignored, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so dominance must exceed 1"
        )
    counts = (
        occurrences.select("word")
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    # The rank is a compact surrogate key for the word; preferred forms have smaller ranks.
    ranked = counts.orderBy(F.desc("n"), "word").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    with (
        ScratchTable(
            ranked, "vocabulary", letters=F.sum(F.length("word"))
        ) as vocabulary,
        ScratchTable(
            vocabulary.rows.join(_find_neighbours(vocabulary), "rank", "left"), "near"
        ) as stats,
    ):
        candidates = vocabulary.rows.selectExpr(
            "rank AS best", "word AS form", "n AS form_n"
        )
        forms = stats.rows.join(candidates, "best").filter(
            F.col("form_n") >= dominance * F.col("n")
        )
        with _resolve_roots(forms.select("rank", "best", "form", "form_n")) as roots:
            grouped = stats.rows.join(roots.rows, "rank", "left").selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
            return materialize(grouped, "spellings")

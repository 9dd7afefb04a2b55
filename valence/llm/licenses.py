"""Detect licence declarations in text and score how restrictive they are.

A single Aho-Corasick automaton matches all notice phrases and identifier tags in one pass over the
words of a text, regardless of catalogue size. A *declaration* is either the expression after a tag
or a sequence of notices joined by "and" or "or". Each is parsed and evaluated. All declarations
apply, so the most restrictive one determines the score. The job is a single scan with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from valence.llm import license_expressions as expressions
from valence.llm.documents import doc_id, text_bytes
from valence.llm.tasks import ship_library

# Restriction score for each licence category.
FREE = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
RESERVED = 1.0
UNKNOWN = "unknown"

_FINDINGS_SCHEMA = """
    n_words long,
    notices array<struct<phrase string, label string, word long>>,
    declarations array<struct<expression string, labels array<string>, word long,
        is_valid boolean, restriction double>>
"""

# Words consist of ASCII letters, digits and any non-ASCII bytes.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()
_TAG_SEPARATOR = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
# Text allowed between two notices of one declaration, e.g. "..., version 2.0, or under the ...".
_CONNECTIVE = re.compile(
    r"(?:(?:licen[sc]e|version|v?[0-9]+) )*(and|or) "
    r"(?:(?:at|your|option|under|the|terms|of|gnu) )*"
)


@dataclass(frozen=True)
class LicenseCatalogue:
    """The licences, notice phrases and tags to scan for. All entries must be lowercase.

    Attributes:
        restrictions: Restriction score per label, from 0 to 1. Identifiers are resolved by longest
            prefix match, so ``cc-by-nc-4.0`` maps to ``cc-by-nc``; unmatched ones are ``unknown``.
        notices: Label per notice phrase. Words in a phrase are separated by single spaces.
        exceptions: The score each exception lowers a licence to, also resolved by longest prefix.
        tags: Phrases that introduce an expression when followed by a colon or an equals sign.
    """

    restrictions: Mapping[str, float]
    notices: Mapping[str, str]
    exceptions: Mapping[str, float]
    tags: tuple[str, ...] = ("spdx license identifier",)


COMMON_LICENSES = LicenseCatalogue(
    restrictions={
        **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], FREE),
        **dict.fromkeys(
            ["apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"], PERMISSIVE
        ),
        **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
        **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl"], COPYLEFT),
        **dict.fromkeys(["busl", "cc-by-nc", "cc-by-nd", "sspl"], LIMITED_USE),
        "proprietary": RESERVED,
    },
    notices={
        "affero general public license": "agpl",
        "all rights reserved": "proprietary",
        "apache license": "apache",
        "boost software license": "bsl",
        "bsd license": "bsd",
        "business source license": "busl",
        "cc by": "cc-by",
        "cc by nc": "cc-by-nc",
        "cc by nd": "cc-by-nd",
        "cc by sa": "cc-by-sa",
        "cc0": "cc0",
        "creative commons attribution": "cc-by",
        "creative commons attribution noderivatives": "cc-by-nd",
        "creative commons attribution noncommercial": "cc-by-nc",
        "creative commons attribution sharealike": "cc-by-sa",
        "eclipse public license": "epl",
        "free documentation license": "gfdl",
        "general public license": "gpl",
        "isc license": "isc",
        "lesser general public license": "lgpl",
        "mit license": "mit",
        "mozilla public license": "mpl",
        "permission is hereby granted free of charge": "mit",
        "redistribution and use in source and binary forms": "bsd",
        "released into the public domain": "public-domain",
    },
    exceptions={
        **dict.fromkeys(
            ["classpath-exception", "font-exception", "gcc-exception"], WEAK_COPYLEFT
        ),
        "linux-syscall-note": WEAK_COPYLEFT,
        "llvm-exception": PERMISSIVE,
    },
)


class _PhraseMatch(NamedTuple):
    """A matched phrase spanning word indices ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    phrase: str


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _get_license_family(name: str, families: Mapping[str, float]) -> str:
    stem = f"{name.rstrip('+')}-"
    return max(
        (key for key in families if stem.startswith(f"{key}-")),
        key=len,
        default=UNKNOWN,
    )


class _LicenseScanner:
    """Extracts notices and declarations from a text using an automaton built from a catalogue."""

    def __init__(self, catalogue: LicenseCatalogue):
        self._catalogue = catalogue
        self._automaton = ahocorasick.Automaton()
        for phrase in (*catalogue.notices, *catalogue.tags):
            # Latin-1 maps each byte to one character; space padding enforces whole-word matches.
            key = f" {phrase} ".encode().decode("latin-1")
            self._automaton.add_word(key, phrase)
        self._automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> Iterator[_PhraseMatch]:
        if not len(self._automaton):
            return
        padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
        prev_offset = end = 0
        for offset, phrase in self._automaton.iter(padded_text):
            end += padded_text.count(" ", prev_offset, offset)
            prev_offset = offset
            yield _PhraseMatch(end - phrase.count(" ") - 1, end, phrase)

    def _in_prose(
        self, words: list[bytes], notices: list[_PhraseMatch]
    ) -> list[tuple[int, list[str]]]:
        """Return the start word index and tokens of each run of notices, skipping nested matches."""
        runs, end = [], 0
        for notice in sorted(notices, key=lambda match: (match.first, -match.end)):
            if notice.end <= end:
                continue
            label = self._catalogue.notices[notice.phrase]
            gap_text = b" ".join([*words[end : notice.first], b""]).decode("latin-1")
            if runs and (connective := _CONNECTIVE.fullmatch(gap_text)):
                runs[-1][1].extend([connective[1], label])
            else:
                runs.append((notice.first, [label]))
            end = notice.end
        return runs

    def _after_tags(
        self, text: bytes, tags: list[_PhraseMatch]
    ) -> Iterator[tuple[range, list[str]]]:
        """Yield the word range covering each tag and its expression, with the expression tokens."""
        if not tags:
            return
        is_word_byte = (
            np.frombuffer(text.translate(_WORD_TRANSLATION_TABLE), np.uint8) != 32
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        stops = [*(starts[tag.first] for tag in tags[1:]), len(text)]
        for tag, stop in zip(tags, stops):
            if separator := _TAG_SEPARATOR.match(text, ends[tag.end - 1]):
                tokens = list(expressions.read_tokens(text, separator.end(), stop))
                yield range(
                    tag.first, tag.end + len(_words(" ".join(tokens).encode()))
                ), tokens

    def _declaration(self, word_index: int, tokens: list[str]) -> tuple:
        restrictions = self._catalogue.restrictions
        exceptions = self._catalogue.exceptions
        labels = [
            _get_license_family(token, restrictions)
            for prev_token, token in zip([None, *tokens], tokens)
            if expressions.is_identifier(token) and prev_token != "with"
        ]
        try:
            restriction = expressions.evaluate(
                expressions.to_postfix(tokens),
                lambda name: restrictions.get(
                    _get_license_family(name, restrictions), RESERVED
                ),
                lambda name: exceptions.get(
                    _get_license_family(name, exceptions), RESERVED
                ),
            )
        except expressions.MalformedExpression:
            return " ".join(tokens), [*labels, UNKNOWN], word_index, False, RESERVED
        return " ".join(tokens), labels, word_index, True, restriction

    def scan(self, text: bytes) -> tuple:
        """Return the word count, notices and declarations of a text."""
        words = _words(text)
        matches = sorted(self._matches(words))
        labels = self._catalogue.notices
        notices = [match for match in matches if match.phrase in labels]
        tags = [match for match in matches if match.phrase in self._catalogue.tags]
        declarations, tagged_indices = [], set()
        for span, tokens in self._after_tags(text, tags):
            declarations.append((span.start, tokens))
            tagged_indices.update(span)
        declarations += self._in_prose(
            words, [n for n in notices if n.first not in tagged_indices]
        )
        return (
            len(words),
            [
                (notice.phrase, labels[notice.phrase], notice.first)
                for notice in notices
            ],
            [
                self._declaration(word_index, tokens)
                for word_index, tokens in sorted(declarations)
            ],
        )


def _build_findings_column(spark: SparkSession, catalogue: LicenseCatalogue) -> Column:
    ship_library(spark)
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(catalogue)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    return scan(text_bytes())


def _restriction_score(declarations: Column) -> Column:
    return F.coalesce(F.array_max(declarations["restriction"]), F.lit(FREE))


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = COMMON_LICENSES
) -> DataFrame:
    """Detect and score the licences declared in each ``doc_id, text`` row.

    Returns ``doc_id``; ``n_words``; ``notices``, every match of a phrase on consecutive words, as
    ``phrase, label, word``; ``declarations``, as ``expression, labels, word, is_valid,
    restriction``; the sorted distinct ``labels`` of both; and ``score``, the highest restriction
    among the declarations. Word indices are zero-based, and matching is ASCII case-insensitive.

    Unknown identifiers and malformed expressions are labelled ``unknown`` and treated as all rights
    reserved. Texts are scanned in full. Null and empty texts have no words, and a text with no
    declarations scores 0. Rows with null or duplicate ids are scanned independently. Other columns
    are ignored, and empty input produces empty output.
    """
    findings = docs.select(
        doc_id(), _build_findings_column(docs.sparkSession, catalogue).alias("found")
    )
    labels = F.array_union("notices.label", F.flatten("declarations.labels"))
    return findings.select("doc_id", "found.*").withColumns(
        {
            "labels": F.sort_array(labels),
            "score": _restriction_score(F.col("declarations")),
        }
    )


def drop_restricted(
    docs: DataFrame,
    up_to: float = PERMISSIVE,
    catalogue: LicenseCatalogue = COMMON_LICENSES,
) -> DataFrame:
    """Filter ``docs`` to rows with a licence score of at most ``up_to``, preserving all columns.

    Null and empty texts have no declarations and are kept. Duplicates are all kept or all dropped.
    """
    return docs.where(
        _restriction_score(
            _build_findings_column(docs.sparkSession, catalogue)["declarations"]
        )
        <= up_to
    )

"""Detect personal data by bootstrapping from known formats, using only DataFrame operations.

Email addresses, IP addresses, card numbers, phone numbers and unambiguous credentials are matched
by regex and serve as *seeds*. The words around a mention are its context *patterns*. Patterns and
the values they occur with form a bipartite graph. Confidence propagates from the seeds to patterns
that mostly occur with trusted values, and from those patterns to their other identifiers, until
convergence.

Scratch tables store offsets and hashes, never the raw values.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.numeric import sum_or_zero
from valence.llm.documents import doc_id, text_or_empty
from valence.llm.groups import GroupTable
from valence.scratch import ScratchTable, materialize

BASE_KINDS = ("email", "ip", "card", "phone")
SEED_KINDS = (*BASE_KINDS, "secret")
KINDS = (*SEED_KINDS, "identifier")

# Regex for each kind. Possessive quantifiers and lookbehinds do not change the matches; they keep
# matching linear and avoid stack overflows on long runs. An identifier is any token with a digit or
# @. A secret is a key with a well-known prefix, or a quoted lowercase hex string of 128+ bits.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": (
        r"""(?<=["'])[0-9a-f]{32,}+(?=["'])"""
        r"|(?<!\w)(?:AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{20,}+)(?!\w)"
    ),
    "identifier": (
        r"(?<![\w.@+/-])[(+]?(?=[A-Za-z_.+/-]*+[0-9@])"
        r"\w++(?:[.@+/-]\w++|(?<=[0-9])\)?\x20[0-9]\w*+)*+"
    ),
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TWO_WORDS = r"^\P{L}*+\p{L}*+\P{L}*+\p{L}*+"
_PATTERN = ["side", "phrase"]
_MOST_BROADCAST_PHRASES = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a context pattern.

    A pattern must occur with at least ``min_support`` distinct trusted values, and the mean trust
    of all its values must reach ``min_confidence``. At least ``min_specificity`` of its corpus
    occurrences must be next to an identifier, which excludes common words. Propagation stops when
    no new pattern is accepted and the total confidence increases by less than ``tolerance``.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    tolerance: float = 1e-3


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n_digits = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": n_digits.between(16, 19) & _passes_luhn(digits),
        "phone": n_digits.between(8, 15),
        "secret": F.lit(True),
        "identifier": (F.length(value) >= 6) & ((n_digits >= 3) | value.contains("@")),
    }[kind]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _phrase_hash(*words: Column) -> Column:
    """Hash consecutive words, returning null if the first or last word is null."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from a mention's previous word, previous two words and next two words.

    The words may be at any distance, up to the adjacent matches of the same regex.
    """
    left = F.reverse(
        _words(F.reverse(F.regexp_extract(F.reverse(before), _TWO_WORDS, 0)))
    )
    right = _words(F.regexp_extract(after, _TWO_WORDS, 0))
    phrases = [
        ("before", _phrase_hash(F.get(left, 0))),
        ("before", _phrase_hash(F.get(left, 1), F.get(left, 0))),
        ("after", _phrase_hash(F.get(right, 0), F.get(right, 1))),
    ]
    patterns = [
        F.struct(F.lit(side).alias("side"), col.alias("phrase"))
        for side, col in phrases
    ]
    return F.filter(F.array(*patterns), lambda pattern: pattern["phrase"].isNotNull())


def _matches(text: Column, kind: str) -> Column:
    """Return the leftmost matches of ``kind``. ``advance`` is the distance between match ends."""
    gaps = F.split(text, _FORMS[kind])
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(_FORMS[kind]), 0).alias("value"),
        gaps.alias("before"),
        F.slice(gaps, 2, F.size(gaps)).alias("after"),
    )

    def to_struct(match: Column) -> Column:
        value = match["value"]
        patterns = F.when(
            _is_valid(kind, value), _context_patterns(match["before"], match["after"])
        )
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.length(match["before"]) + F.length(value)).alias("advance"),
            F.length(value).alias("length"),
            F.xxhash64(value).alias("value"),
            patterns.alias("patterns"),
        )

    matches = F.transform(
        F.filter(zipped, lambda match: match["value"].isNotNull()), to_struct
    )
    return F.when(text.rlike(_FORMS[kind]), matches).otherwise(F.array())


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, excluding identifiers that overlap a seed."""
    matches = scanned.select("row", F.posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    kind_window = (
        Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(*cumulative_frame)
    )
    valid = (
        matches.repartition("row")
        .withColumn("end", F.sum("advance").over(kind_window))
        .filter("patterns IS NOT NULL")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("is_seed", F.col("kind") < len(SEED_KINDS))
    )
    asc_window = Window.partitionBy("row").orderBy("start")
    desc_window = Window.partitionBy("row").orderBy(F.desc("start"))
    prev_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(asc_window)
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(desc_window)
    overlaps = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid.withColumn("overlaps", overlaps)
        .filter("is_seed OR overlaps IS NOT TRUE")
        .select("row", "kind", "start", "end", "is_seed", "value", "patterns")
    )


def _count_phrases(docs: DataFrame, phrases: ScratchTable) -> DataFrame:
    """Count corpus occurrences of the given unigrams and bigrams, as ``phrase, count``."""
    words = docs.select(_words(text_or_empty()).alias("word"))
    bigrams = F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next"))
    hashes = F.array(
        _phrase_hash(F.col("word")), _phrase_hash(F.col("word"), F.col("next"))
    )
    ngrams = words.select(F.inline_outer(bigrams)).select(
        F.explode(hashes).alias("phrase")
    )
    targets = phrases.rows.select("phrase")
    if phrases.count <= _MOST_BROADCAST_PHRASES:
        return (
            ngrams.join(F.broadcast(targets), "phrase", "left_semi")
            .groupBy("phrase")
            .count()
        )
    return ngrams.groupBy("phrase").count().join(targets, "phrase", "left_semi")


def _build_pattern_graph(
    docs: DataFrame, edges: DataFrame, patterns: GroupTable, settings: BootstrapConfig
) -> DataFrame:
    """Filter ``edges`` to the patterns that meet ``min_specificity``."""
    specific = patterns.rows.join(_count_phrases(docs, patterns), "phrase").filter(
        F.col("hits") >= settings.min_specificity * F.col("count")
    )
    return patterns.join(edges, specific.select(_PATTERN)).drop("mentions")


def _propagate_trust(
    graph: DataFrame,
    patterns: GroupTable,
    values: GroupTable,
    settings: BootstrapConfig,
) -> ScratchTable:
    """Compute ``value, trust`` by combining the confidences of accepted patterns with a noisy-OR.

    Trust and confidence are non-decreasing and bounded by 1, so the iteration converges.
    """
    seeds = graph.filter("is_seed").selectExpr("value", "1D AS trust").distinct()
    trusted = ScratchTable(seeds, "trust")
    count = 0
    total = 0.0
    is_accepted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    while True:
        scored = values.join(graph, trusted.rows, "left").groupBy(_PATTERN)
        scored = scored.agg(
            F.count("trust").alias("support"),
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
        )
        qualifying = scored.filter(is_accepted)
        with ScratchTable(
            qualifying, "believed", total=sum_or_zero("confidence")
        ) as accepted:
            if (
                accepted.count == count
                and accepted.metrics["total"] - total < settings.tolerance
            ):
                return trusted
            count, total = accepted.count, accepted.metrics["total"]
            error_prob = F.when(F.col("is_seed"), 0.0).otherwise(
                1 - F.col("confidence")
            )
            updated = patterns.join(graph, accepted.rows, "left").groupBy("value")
            updated = updated.agg((1 - F.product(error_prob)).alias("trust")).dropna()
            trusted = trusted.replace_with(ScratchTable(updated, "trust"))


def _discover_trusted_mentions(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig, scratch: ExitStack
) -> DataFrame:
    """Return the non-seed mentions that receive a ``trust`` score through propagation."""
    register = scratch.enter_context
    edges = mentions.select("value", "is_seed", F.inline("patterns")).groupBy(
        *_PATTERN, "value"
    )
    edges = edges.agg(
        F.bool_or("is_seed").alias("is_seed"), F.count("*").alias("mentions")
    )
    edges = register(ScratchTable(edges, "patterns")).rows
    pattern_stats = edges.groupBy(_PATTERN).agg(
        F.sum("mentions").alias("hits"),
        F.count("*").alias("size"),
        F.count_if("is_seed").alias("seeds"),
    )
    supported = pattern_stats.filter(F.col("size") > settings.min_support)
    patterns = register(
        GroupTable(supported, "phrases", _PATTERN, "size", seeds=F.max("seeds"))
    )
    candidates = mentions.filter("NOT is_seed")
    if not patterns.metrics["seeds"]:
        return candidates.limit(0).withColumn("trust", F.lit(0.0))
    values = register(
        GroupTable(mentions.groupBy("value").count(), "values", ["value"], "count")
    )
    graph = register(
        ScratchTable(_build_pattern_graph(docs, edges, patterns, settings), "graph")
    ).rows
    return values.join(
        candidates, register(_propagate_trust(graph, patterns, values, settings)).rows
    )


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect personal data, returning ``doc_id, spans`` for each ``doc_id, text`` row.

    A span is ``kind, start, end, confidence``, with code point offsets and an exclusive end. Spans
    are sorted by kind in :data:`KINDS` order, then by start. Each seed kind yields its leftmost
    non-overlapping matches. Matches that fail validation (IP octets up to 255, 16 to 19 digits and
    Luhn for cards, 8 to 15 digits for phones) are dropped without a retry. Seeds have confidence 1,
    and those of different kinds may overlap. A discovered ``identifier`` never overlaps a seed.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null or
    duplicate ids are preserved; a repeated value counts only once towards a pattern's support.
    Other columns are ignored, and empty input produces empty output.
    """
    text = text_or_empty()
    matches = F.when(
        text.rlike("[0-9@]"), F.concat(*(_matches(text, kind) for kind in KINDS))
    )
    columns = [
        F.monotonically_increasing_id().alias("row"),
        doc_id(),
        matches.alias("matches"),
    ]
    with ExitStack() as scratch:
        register = scratch.enter_context
        scanned = register(ScratchTable(docs.select(columns), "matches")).rows
        mentions = register(ScratchTable(_extract_mentions(scanned), "mentions")).rows
        seeds = mentions.filter("is_seed").withColumn("trust", F.lit(1.0))
        detected = seeds.unionByName(
            _discover_trusted_mentions(docs, mentions, settings, scratch)
        )
        sorted_spans = F.array_sort(
            F.collect_list(F.struct("kind", "start", "end", "trust"))
        )
        spans = F.transform(
            F.coalesce("spans", F.array()),
            lambda span: F.struct(
                F.lit(list(KINDS))[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                span["trust"].alias("confidence"),
            ),
        )
        result = scanned.join(
            detected.groupBy("row").agg(sorted_spans.alias("spans")), "row", "left"
        )
        return materialize(
            result.select("doc_id", spans.alias("spans")), "personal-data"
        )

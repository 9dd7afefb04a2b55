"""URL classification by explicit rules, falling back to a per-host tree of path templates.

Segments that look like numbers or ids are replaced with placeholders up front. Branches of a
template whose labels are statistically similar to their siblings' are then merged into ``*``, along
with their subtrees, while a significantly different branch keeps its segment. A template's *purity*
is its fraction of bad pages, smoothed towards a prior estimated from the rest of its host.

Paths may be of any depth. Each iteration advances a template directly to the next level that has a
significant branch or ends a labelled path. A template whose labels are too few or too uniform for
any branch to be significant covers its entire subtree.

All counts are aggregations over distinct paths, so no host is ever collected into a single task.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.documents import lower_ascii
from valence.llm.groups import GroupTable
from valence.scratch import ScratchTable, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Patterns for the variable parts of a path (hashes, UUIDs and numbers) and their placeholders.
# Literal asterisks are escaped to distinguish them from the wildcard used for merged branches.
_PLACEHOLDER_PATTERNS = (
    (r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])", "{id}"),
    (r"[0-9]+", "{n}"),
    (r"\*+", "{*}"),
)


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for splitting and classifying templates.

    A branch is significant if a two-proportion test against its siblings gives a chi-square of at
    least ``distinct_from``. The prior has the weight of ``smoothing`` labelled pages. Templates of
    hosts with labelled pages are blocked when their purity is at least ``block_from``.
    """

    distinct_from: float = 10.83
    smoothing: float = 5.0
    block_from: float = 0.7


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``rule, verdict`` of the longest rule matching ``host, path``. Block wins ties."""
    cases = [F.lit(None).cast("struct<rule string, verdict string>")]
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        cases.append(
            F.when(
                host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
            )
        )
    return F.coalesce(*reversed(cases))


def _parse_urls(urls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse the ``url`` column into ``host, path`` and normalised path ``segments``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    normalised_path = reduce(
        lambda acc, x: F.regexp_replace(acc, *x), _PLACEHOLDER_PATTERNS, path
    )
    segments = F.array_remove(F.split(normalised_path, "/"), "").alias("segments")
    return urls.select(
        *extra_cols, lower_ascii(host).alias("host"), path.alias("path"), segments
    )


def _tally(paths: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("labelled", "bad"))
    return paths.groupBy(*keys).agg(*sums, F.count("*").alias("members"))


def _is_significant_branch(settings: TreeSettings) -> Column:
    """Test whether a branch's bad-page rate differs significantly from the rest of its parent."""
    n_branch = F.col("labelled").cast("double")
    n_rest = F.col("all_labelled") - F.col("labelled")
    rate = F.try_divide("all_bad", "all_labelled")
    variance = rate * (1 - rate) * F.try_divide(n_branch * n_rest, "all_labelled")
    return (
        F.try_divide((F.col("bad") - n_branch * rate) ** 2, variance)
        >= settings.distinct_from
    )


def _find_significant_branches(
    paths: DataFrame, settings: TreeSettings
) -> ScratchTable:
    """Return ``template, run, segment`` per significant branch, after ``run`` merged levels."""
    lookahead = F.posexplode(F.slice("rest", 1, F.col("shortest") + 1)).alias(
        "run", "segment"
    )
    exploded = paths.filter("labelled > 0").select("*", lookahead)
    branches = _tally(exploded, "template", "run", "segment", "all_labelled", "all_bad")
    splits = branches.filter(_is_significant_branch(settings)).select(
        "template", "run", "segment"
    )
    return ScratchTable(splits.withColumn("branch", F.col("segment")), "branches")


def _grow_template_tree(
    paths: DataFrame, settings: TreeSettings, scratch: ExitStack
) -> DataFrame:
    """Assign a template and purity to each ``host, segments, labelled, bad, prior`` row.

    ``rest`` holds the segments not yet covered by a row's current template, and ``all_labelled``
    and ``all_bad`` are that template's counts. Each iteration updates the row's prior with only the
    pages in other branches, so no label is counted twice.
    """

    def smooth_bad_rate(bad: Column, labelled: Column) -> Column:
        return (bad + settings.smoothing * F.col("prior")) / (
            labelled + settings.smoothing
        )

    def finalise_templates(df: DataFrame) -> DataFrame:
        template = F.expr("concat(template, repeat('/*', size(rest))) AS template")
        purity = smooth_bad_rate(F.col("all_bad"), F.col("all_labelled")).alias(
            "purity"
        )
        return df.select("host", "segments", template, purity)

    enter_context, results = scratch.enter_context, []
    labelled = F.col("own_labelled")
    bad = F.col("own_bad")
    prior = F.when(labelled > 0, F.col("prior"))
    # A two-proportion chi-square statistic cannot exceed the number of observations.
    can_split = bad.between(1, labelled - 1) & (labelled >= settings.distinct_from)
    paths = paths.withColumns({"template": F.col("host"), "rest": F.col("segments")})
    while True:
        totals = paths.groupBy("template").agg(
            F.sum("labelled").alias("own_labelled"),
            F.sum("bad").alias("own_bad"),
            F.count("*").alias("members"),
            F.expr("min(IF(labelled > 0, size(rest), NULL)) AS shortest"),
        )
        templates = enter_context(
            GroupTable(totals, "templates", ["template"], "members")
        )
        enriched = templates.join(paths, templates.rows).withColumns(
            {
                "prior": prior,
                "all_labelled": labelled,
                "all_bad": bad,
                "grows": can_split & (F.size("rest") > 0),
            }
        )
        enriched = enriched.drop("own_labelled", "own_bad", "members")
        enriched = enter_context(
            ScratchTable(enriched, "paths", grows=F.bool_or("grows"))
        )
        results.append(finalise_templates(enriched.rows.filter("NOT grows")))
        if not enriched.metrics["grows"]:
            return reduce(DataFrame.union, results)

        splittable = enriched.rows.filter("grows")
        splits = enter_context(_find_significant_branches(splittable, settings)).rows
        first_splits = splits.groupBy("template").agg(F.min("run").alias("run"))
        frontier = templates.join(splittable, first_splits, "left")
        frontier = frontier.withColumn("run", F.coalesce("run", "shortest"))
        frontier = frontier.withColumn("segment", F.get("rest", F.col("run")))
        results.append(finalise_templates(frontier.filter("segment IS NULL")))
        remaining = frontier.filter("segment IS NOT NULL")
        paths = templates.join(
            remaining, splits, "left", also_on=["run", "segment"]
        ).selectExpr(
            *(
                "host",
                "segments",
                "labelled",
                "bad",
                "prior",
                "all_labelled",
                "all_bad",
            ),
            "concat(template, repeat('/*', run), '/', coalesce(branch, '*')) AS template",
            "slice(rest, run + 2, size(rest)) AS rest",
        )
        prior = smooth_bad_rate(
            F.col("all_bad") - bad, F.col("all_labelled") - labelled
        )


def classify_urls(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each ``page_id, url`` row, training on ``examples`` (``url, is_bad``).

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lower-cased;
    the path runs from there up to ``?`` or ``#``. Returns ``page_id, host, path, rule`` (the
    longest match, or null), ``verdict`` (from the rule, falling back to the template), ``template``
    and ``purity``.

    A null URL, or one without ``://``, has an empty host and path. A host without examples has a
    null purity and is allowed. Examples containing a null are dropped; the rest are deduplicated by
    URL and labelled bad if any duplicate is. Pages with null or duplicate ids are each classified,
    and URLs are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    parsed_pages = _parse_urls(pages, "page_id")
    labels = examples.select("url", F.col("is_bad").cast("boolean")).dropna()
    labels = labels.groupBy("url").agg(F.bool_or("is_bad").cast("long").alias("bad"))
    labels = _parse_urls(labels, F.lit(1).alias("labelled"), "bad")
    unlabelled = parsed_pages.selectExpr(
        "host", "segments", "0 AS labelled", "0L AS bad"
    )
    paths = _tally(unlabelled.unionByName(labels.drop("path")), "host", "segments")
    with ExitStack() as scratch:
        base_rate = F.try_divide(F.sum("bad"), F.sum("labelled"))
        path_groups = GroupTable(
            paths, "paths", ["host", "segments"], "members", overall=base_rate
        )
        prior = F.lit(path_groups.metrics["overall"]).cast("double")
        roots = (
            scratch.enter_context(path_groups)
            .rows.drop("members")
            .withColumn("prior", prior)
        )
        templates = materialize(
            _grow_template_tree(roots, settings, scratch), "templates"
        )
    tree_verdict = F.when(F.col("purity") >= settings.block_from, "block").otherwise(
        "allow"
    )
    scored_pages = path_groups.join(parsed_pages, templates, "left")
    return scored_pages.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", tree_verdict).alias("verdict"),
        "template",
        "purity",
    )

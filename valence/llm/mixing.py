"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source enqueues its documents in shuffled order, once per epoch. A document's virtual finish
time is (cumulative words in its source) / (the source's target). Sorting all queues by finish time
interleaves the sources in the target proportions throughout the mix, which is then truncated at
the total budget. Only ids and sizes are shuffled, never texts.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.documents import (
    WORD_PATTERN,
    row_key,
    deduplicate_by_key,
    text_or_empty,
)
from valence.llm.groups import GroupTable
from valence.llm.totals import running_total
from valence.scratch import ScratchTable, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def _source_weight(weights: Weights) -> Column:
    """Look up each source's weight by ``source`` name (mapping) or by ``rank`` (sequence)."""
    if not isinstance(weights, Mapping):
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return weight_array[((F.col("rank") - 1) % len(weights)).cast("int")]
    entries = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]
    weight_map = F.create_map(*map(F.lit, chain(*entries))).cast("map<string, double>")
    null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    return F.coalesce(
        null_source_weight, F.try_element_at(weight_map, "source"), F.lit(0.0)
    )


def _source_join_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct, where nulls compare equal."""
    return F.struct("source").alias("queue")


def _compute_source_weights(sizes: DataFrame, weights: Weights) -> GroupTable:
    """Return ``queue, source_size, weight``, with the corpus word count as the ``words`` metric."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("members"),
        F.lit(1).alias("one"),
    )
    with running_total(
        sources, [], [F.asc_nulls_last("source")], "one", "rank"
    ) as ranked:
        weight = _source_weight(weights).alias("weight")
        weighted = ranked.select(_source_join_key(), "members", "source_size", weight)
        return GroupTable(
            weighted, "sources", ["queue"], "members", words=F.sum("source_size")
        )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's budget share, redistributing any excess over its limit by weight."""
    limit = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = limit <= F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_rate <= words_per_weight:
            return F.least(limit.cast("double"), F.col("weight") * words_per_weight)
        words_per_weight = next_rate


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times, and at which offsets, each ``doc_id, text, source`` row is sampled.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned
    round-robin to the sources in code point order. The total budget is ``budget_ratio`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own size and comes within
    about one document of its target.

    Returns, per input row, ``doc_id, size`` (word count), ``source_size, target`` (per source),
    ``taken`` (words sampled, including repeats), ``starts`` (word offset of each occurrence in the
    mix), ``source`` and ``row_key``. The result depends on ``seed`` but not on partitioning.

    Null is treated as a separate source and is assigned its weight last. Null, empty and blank
    texts have size 0 and are never sampled. Rows with null or duplicate ids are treated as ordinary
    documents. Ties in finish time are broken by source. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "Give weights and a budget that are not negative, and an epoch at least."
        )
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row"),
        row_key("source"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    with ScratchTable(doc_sizes, "sizes") as sizes, _compute_source_weights(
        sizes.rows, weights
    ) as sources:
        budget = budget_ratio * (sources.metrics["words"] or 0)
        target = _allocate_budget(sources.rows, budget, max_epochs).alias("target")
        targets = sources.rows.select("queue", "source_size", target)
        queued_docs = (
            sources.join(sizes.rows.select("*", _source_join_key()), targets)
            .drop("queue")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
            .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "row_key"))
        )
        return _schedule_queues(queued_docs, budget)


def _schedule_queues(queued_docs: DataFrame, budget: float) -> DataFrame:
    """Schedule queued documents by virtual finish time until the budget is exhausted."""
    queue_order = ["epoch", "lot", "row_key", "row"]
    with running_total(
        queued_docs, ["source"], queue_order, "size", "queue_end"
    ) as queues:
        finish_time = F.when(F.col("size") > 0, F.try_divide("queue_end", "target"))
        with_finish = queues.withColumn("finish", finish_time).drop(
            "epoch", "lot", "queue_end"
        )
        finish_order = [F.asc_nulls_last("finish"), "source", "row"]
        with running_total(with_finish, [], finish_order, "size", "mix_end") as merged:
            is_selected = F.isnotnull("finish") & (F.col("mix_end") <= budget)
            start = F.when(is_selected, F.col("mix_end") - F.col("size"))
            offsets = merged.groupBy(
                "row", "row_key", "source", "size", "source_size", "target"
            ).agg(F.array_sort(F.collect_list(start)).alias("starts"))
            plan = offsets.selectExpr(
                "row_key.doc_id",
                "size",
                "source_size",
                "target",
                "size * cardinality(starts) AS taken",
                "starts",
                "source",
                "row_key",
            )
            return materialize(plan, "mix")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` samples it, in arbitrary order.

    The plan's ``starts`` define the mix order. All columns are preserved, regardless of name. Rows
    with no words are dropped, texts are never truncated, and duplicate rows count separately. Null
    ids and sources are allowed, and empty input produces empty output.
    """
    plan = plan_mix(docs, weights, budget_ratio, max_epochs, seed)
    samples = plan.select("row_key", F.explode("starts").alias("start"))
    repeated_keys = (
        samples.groupBy("row_key").count().filter(F.col("count") > max_epochs)
    )
    with GroupTable(repeated_keys, "repeats", ["row_key"], "count") as repeats:
        return repeats.join(
            samples, deduplicate_by_key(docs, row_key("source"))
        ).select("row.*")

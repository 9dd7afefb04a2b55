"""Change feed operators for marks that are set, flipped or removed after a graph was stored.

A change sets the sign of an ordered pair or removes it, replacing all of the pair's edges. Changes
are applied in order of ``changed_at``, then ``change_id``, regardless of arrival order. A
redelivered change is an exact duplicate of the original row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.dates import seconds_between
from valence.functions.numeric import power_of_two_floor, share_of_group
from valence.operators.lookup import semi_join
from valence.operators.ordering import with_adjacent
from valence.operators.skew import HotKeys

FRIEND, FOE, REMOVE = "friend", "foe", "remove"
MARKS = (FRIEND, FOE, REMOVE)
PAIR_KEY = ("src", "dst")
CHANGE_ORDER = ("changed_at", "change_id")


def filter_valid_changes(
    changes: DataFrame, marks: tuple[str, ...] = MARKS
) -> DataFrame:
    """Return changes with a non-null ``dst`` and a mark in ``marks``. Duplicates are kept."""
    return changes.filter(F.isnotnull("dst") & F.col("mark").isin(*marks))


def last_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid ``changed_at, change_id, mark`` per pair and ``group_cols``."""
    latest = F.max(F.struct(*CHANGE_ORDER, "mark")).alias("last")
    keys = [*PAIR_KEY, *group_cols]
    return (
        filter_valid_changes(changes).groupBy(keys).agg(latest).select(*keys, "last.*")
    )


def count_by_pair(edges: DataFrame) -> DataFrame:
    """Count edges by sign per ordered pair as ``src, dst, friends, foes``, including self-loops."""
    return edges.groupBy(*PAIR_KEY).agg(
        F.expr("count_if(is_friend) AS friends"),
        F.expr("count_if(NOT is_friend) AS foes"),
    )


def edge_deltas(
    transitions: DataFrame, stored_pairs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``src, dst, is_friend, weight`` for edges added (positive) or retracted (negative).

    Args:
        transitions: ``src, dst, mark, previous_mark`` and ``extra_cols``. The first transition of
            a pair has a null ``previous_mark`` and replaces the pair's stored edges.
        stored_pairs: :func:`count_by_pair` of the edges before any change.
    """
    weighted_marks = F.expr(
        "inline(array(struct(mark, 1L AS weight), struct(previous_mark AS mark, -1L AS weight)))"
    )
    mark_deltas = (
        transitions.select(*PAIR_KEY, *extra_cols, weighted_marks)
        .filter(F.col("mark") != REMOVE)
        .select(
            *PAIR_KEY,
            *extra_cols,
            (F.col("mark") == FRIEND).alias("is_friend"),
            "weight",
        )
    )
    first_transitions = transitions.filter(F.isnull("previous_mark")).select(
        *PAIR_KEY, *extra_cols
    )
    return mark_deltas.unionByName(
        _retract_stored_edges(stored_pairs, first_transitions)
    )


def _retract_stored_edges(stored_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``is_friend`` and ``weight``, the pair's negated stored edge count for that sign."""
    by_sign = F.expr("stack(2, true, -friends, false, -foes) AS (is_friend, weight)")
    # Spark pushes a broadcast semi join below the aggregate, which avoids the large shuffle.
    return (
        semi_join(stored_pairs, pairs.select(*PAIR_KEY), pairs.count())
        .join(pairs, list(PAIR_KEY))
        .select(*pairs.columns, by_sign)
        .filter("weight < 0")
    )


def _get_mark_intervals(changes: DataFrame) -> DataFrame:
    """Return changes that alter their pair's mark, each with the ``next`` such change or null."""
    deduped = (
        filter_valid_changes(changes)
        .select(*PAIR_KEY, *CHANGE_ORDER, "mark")
        .distinct()
    )
    hot_keys = HotKeys.of_groups(filter_valid_changes(changes), *PAIR_KEY)
    transitions = (
        with_adjacent(
            deduped, PAIR_KEY, CHANGE_ORDER, hot_keys, value="mark", name="before"
        )
        .filter(~F.col("mark").eqNullSafe(F.col("before")))
        .withColumn("turn", F.struct("changed_at", "mark"))
    )
    return with_adjacent(
        transitions,
        PAIR_KEY,
        CHANGE_ORDER,
        hot_keys,
        value="turn",
        name="next",
        following=True,
    )


def relation_periods(changes: DataFrame) -> DataFrame:
    """Return each pair's friend and foe validity periods. Open periods have a null ``valid_to``."""
    intervals = _get_mark_intervals(changes).filter(F.col("mark") != REMOVE)
    return intervals.select(
        "change_id",
        *PAIR_KEY,
        (F.col("mark") == FRIEND).alias("is_friend"),
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
    )


def transition_counts(changes: DataFrame) -> DataFrame:
    """Count transitions from ``mark`` to ``next_mark`` (or ``none``), with mean elapsed time."""
    duration = seconds_between("changed_at", "next.changed_at")
    return (
        _get_mark_intervals(changes)
        .groupBy("mark", F.coalesce("next.mark", F.lit("none")).alias("next_mark"))
        .agg(F.count("*").alias("change_count"), F.avg(duration).alias("mean_seconds"))
        .withColumn("share", share_of_group("change_count", "mark"))
    )


def lateness_profile(changes: DataFrame) -> DataFrame:
    """Count changes, valid or not, in power-of-two bins of arrival delay in whole seconds."""
    delay = F.floor(seconds_between("changed_at", "received_at"))
    count = F.sum("change_count")
    tail_share = count.over(Window.orderBy(F.desc("delay_low"))) / count.over(
        Window.partitionBy()
    )
    return (
        changes.groupBy("change_id", power_of_two_floor(delay).alias("delay_low"))
        .count()
        .groupBy("delay_low")
        .agg(
            F.count("*").alias("change_count"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
        )
        .withColumn("tail_share", tail_share)
    )


def arrival_batches(changes: DataFrame, count: int) -> list[DataFrame]:
    """Split a stored feed deterministically into ``count`` equal ``received_at`` intervals."""
    received_micros = F.unix_micros("received_at")
    earliest, latest = changes.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if earliest is None:
        return [changes]
    bounds = [earliest + (latest + 1 - earliest) * i // count for i in range(count + 1)]
    timestamps = [F.timestamp_micros(F.lit(bound)) for bound in bounds]
    return [
        changes.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        for start, end in zip(timestamps, timestamps[1:])
    ]

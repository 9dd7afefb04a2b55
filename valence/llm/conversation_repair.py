"""Detect faults in conversations and repair their structure at minimum edit cost.

Spark detects the faults and rebuilds the turns. Python receives only one character per row, which
:mod:`valence.llm.turn_alignment` uses to choose the edits. The texts are shuffled once.

A conversation too long for one task is split into parts by turn. Each part is summarized as sixteen
transition costs, which determine the states at the part boundaries, and is then repaired between
its entry and exit states. The edits are identical to those for the unsplit conversation.
"""

import hashlib
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.llm import turn_alignment as alignment
from valence.llm.documents import text_or_empty
from valence.llm.tasks import Batches, map_batches, ship_library
from valence.llm.turn_alignment import EditCosts, Transition
from valence.operators.skew import HotKeys, get_slice_rows
from valence.scratch import ScratchTable, materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_MAX_LONG = 2**63 - 1
# Bytes of text that count as one row when estimating a conversation's load.
_BYTES_PER_ROW = 500
# Range partition bounds are collected on the driver, so they use only a text prefix of this length.
_BOUND_CHARACTERS = 40
_PART_KEYS = ["conv_id", "part"]


def _estimate_load() -> Column:
    return F.count("*") + F.sum(F.octet_length("text")) / _BYTES_PER_ROW


def _with_faults(df: DataFrame) -> DataFrame:
    """Add ``occurrence`` (row number per part, role and text) and the first matching ``fault``."""
    duplicate_window = Window.partitionBy(*_PART_KEYS, "role", "text").orderBy("turn")
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("in_earlier_part") | (F.col("occurrence") > 1), "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated")
    )
    numbered = df.withColumns(
        {"occurrence": F.row_number().over(duplicate_window), "last": last_char}
    )
    return numbered.withColumn("fault", fault).drop("last", "in_earlier_part")


def _aggregate_parts(df: DataFrame) -> DataFrame:
    """Aggregate each part's fault counts, turn ``numbers``, ``initials``, ``shape`` and texts."""
    initial = F.expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')")
    delete_marker = F.lit(alignment.MUST_GO)
    first_copy = F.when(F.isnull("fault"), initial)
    first_copy = first_copy.when(
        F.col("fault") == "truncated", F.upper(initial)
    ).otherwise(delete_marker)
    copies = F.col("copies").cast("int")
    row = F.struct(
        "turn",
        "role",
        "text",
        "occurrence",
        F.repeat(initial, copies).alias("initials"),
        F.concat(first_copy, F.repeat(delete_marker, copies - 1)).alias("shape"),
    )
    return (
        df.groupBy(_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.expr("sum(IF(fault = 'blank', copies, 0)) AS blank"),
            F.expr(
                "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies "
                "ELSE copies - 1 END) AS duplicate"
            ),
            F.expr("count_if(fault = 'truncated') AS truncated"),
        )
        .withColumns(
            {
                "numbers": F.array_compact("rows.turn"),
                "initials": F.array_join("rows.initials", ""),
                "shape": F.array_join("rows.shape", ""),
                "sources": F.filter(
                    "rows", lambda row: ~row["shape"].startswith(delete_marker)
                ),
            }
        )
        .drop("rows")
    )


def _prepare_unsplit_conversations(df: DataFrame) -> DataFrame:
    defaults = {
        "part": F.lit(0),
        "copies": F.lit(1).cast("long"),
        "in_earlier_part": F.lit(False),
    }
    return _aggregate_parts(
        _with_faults(df.repartition("conv_id").withColumns(defaults))
    ).withColumns(
        {
            "shape": F.concat("shape", F.lit(alignment.END)),
            "parts": F.lit(1),
            "entry": F.lit(alignment.START),
            "exit": F.lit(alignment.START),
            "first_turn": F.lit(0).cast("long"),
        }
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``conv_id`` in a ``conversation`` struct for use as a null-safe join key."""
    return df.withColumn("conversation", F.struct("conv_id"))


def _split_into_parts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their ``copies`` count, ``part`` and faults."""
    deduplicated = df.groupBy("conv_id", "turn", "role", "text").agg(
        F.count("*").alias("copies")
    )
    with ScratchTable(
        deduplicated, "long-conversations", load=_estimate_load()
    ) as staged:
        num_parts = ceil(staged.metrics["load"] / get_slice_rows(df.sparkSession))
        order_by = ["conv_id", "turn", "role", F.left("text", F.lit(_BOUND_CHARACTERS))]
        content_hash = F.concat(F.sha2("role", 256), F.sha2("text", 256))
        partitioned = staged.rows.repartitionByRange(num_parts, *order_by).withColumn(
            "said", content_hash
        )
        # Range bounds are sampled, so materialize the rows to keep part assignments stable.
        parts = ScratchTable(
            partitioned.withColumn("part", F.spark_partition_id()), "parts"
        )
    with parts:
        join_keys = ["conversation", "said", "part"]
        first_part = F.min("part").over(Window.partitionBy("conversation", "said"))
        part_hashes = _with_null_safe_key(parts.rows).select(join_keys).distinct()
        part_hashes = part_hashes.withColumn(
            "in_earlier_part", F.col("part") > first_part
        )
        flagged = (
            _with_null_safe_key(parts.rows)
            .join(part_hashes, join_keys)
            .drop("conversation", "said")
        )
        return materialize(_with_faults(flagged.repartition(*_PART_KEYS)), "faults")


def _compute_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute boundary states and offsets from summaries of a few hundred bytes per part."""
    transition_schema = "entry int, exit int, cost long, audit int, turns long"
    transition_type = pa.struct(
        zip(Transition._fields, ["int32", "int32", "int64", "int32", "int64"])
    )
    boundary_type = pa.struct(
        {"entry": pa.int32(), "exit": pa.int32(), "first_turn": pa.int64()}
    )

    @F.arrow_udf(f"array<struct<{transition_schema}>>")
    def summarize(shapes: pa.Array) -> pa.Array:
        summaries = [alignment.summary(shape, costs) for shape in shapes.to_pylist()]
        return pa.array(summaries, pa.list_(transition_type))

    @F.arrow_udf("array<struct<entry int, exit int, first_turn long>>")
    def resolve_boundaries(conversations: pa.Array) -> pa.Array:
        boundaries = []
        for summaries in conversations.to_pylist():
            path = list(
                alignment.find_best_path(
                    [[Transition(**step) for step in part] for part in summaries]
                )
            )
            turn_offsets = accumulate((step.turns for step in path), initial=0)
            boundaries.append(
                [(*step[:2], offset) for step, offset in zip(path, turn_offsets)]
            )
        return pa.array(boundaries, pa.list_(boundary_type))

    conv_window = Window.partitionBy("conversation").orderBy("part")
    part_summaries = _with_null_safe_key(parts).select(
        "conversation",
        "part",
        F.array_max("numbers").alias("last_number"),
        F.right("initials", F.lit(1)).alias("last_initial"),
        summarize("shape").alias("summary"),
    )
    part_metadata = part_summaries.select(
        "conversation",
        F.struct(
            "part",
            F.lag("last_number").over(conv_window).alias("number_before"),
            F.lag("last_initial", 1, "").over(conv_window).alias("initial_before"),
            "summary",
        ).alias("facts"),
    )
    return (
        part_metadata.groupBy("conversation")
        .agg(F.sort_array(F.collect_list("facts")).alias("facts"))
        .withColumn("crossing", resolve_boundaries("facts.summary"))
        .select(
            "conversation",
            F.size("facts").alias("parts"),
            F.posexplode(F.arrays_zip("facts", "crossing")).alias("place", "one"),
        )
        .select("conversation", "parts", "place", "one.facts.*", "one.crossing.*")
        .drop("summary")
    )


def _prepare_long_conversations(df: DataFrame, costs: EditCosts) -> DataFrame:
    split_df = _split_into_parts(df)
    last_parts = (
        _with_null_safe_key(split_df)
        .groupBy("conversation")
        .agg(F.max("part").alias("part"))
    )
    end_markers = last_parts.withColumn("end", F.lit(alignment.END))
    join_keys = ["conversation", "part"]
    parts = _with_null_safe_key(_aggregate_parts(split_df)).join(
        end_markers, join_keys, "left"
    )
    parts = parts.withColumn("shape", F.concat_ws("", "shape", "end")).drop("end")
    boundary_states = materialize(_compute_boundary_states(parts, costs), "crossings")
    return (
        parts.join(boundary_states, join_keys)
        .withColumns(
            {
                "part": F.col("place"),
                "numbers": F.array_compact(
                    F.array_prepend("numbers", F.col("number_before"))
                ),
                "initials": F.concat("initial_before", "initials"),
            }
        )
        .drop("conversation", "place", "number_before", "initial_before")
    )


def _choose_edits(costs: EditCosts) -> Column:
    origin_type = pa.struct({"source": pa.int32(), "role": pa.string()})
    result_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "origins": pa.list_(origin_type)}
    )

    @F.arrow_udf(
        "cost long, audit string, origins array<struct<source int, role string>>"
    )
    def compute_edits(
        shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        cached_repair = cache(lambda *args: alignment.repair(*args, costs))
        inputs = (column.to_pylist() for column in (shapes, entry_states, exit_states))
        return pa.array(map(cached_repair, *inputs), result_type)

    return compute_edits("shape", "entry", "exit")


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair conversations of ``conv_id, turn, role, text`` rows to have a valid role sequence.

    A valid conversation is either empty, or an optional system turn followed by alternating user
    and assistant turns, ending with the assistant. Roles are identified by their first letter. A
    row can be kept (K), relabeled as user or assistant (R) or deleted (D), and empty turns can be
    inserted (I). Only a row's first matching fault counts: *blank* if it has only whitespace,
    *duplicate* if the same role and text occurred earlier, and *truncated* unless it ends in ``.``,
    ``!`` or ``?``. Blank and duplicate rows are always deleted. Cost ties are broken by the
    lexicographically smallest audit string.

    Returns one row per ``conv_id`` and ``part``, from 0 to ``parts`` - 1; only conversations too
    long for one task have multiple parts. Each row has the counts of ``gaps`` in the turn numbers,
    ``blank``, ``duplicate`` and ``truncated`` rows and ``illegal`` role transitions; the ``cost``;
    the ``audit`` string of edit codes in order; and the repaired ``turns``, numbered from
    ``first_turn``.

    Rows are ordered by turn, nulls first, with ties broken by role and text. Null roles and texts
    are treated as empty, and rows with a null id form one conversation. Texts are never split or
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    ship_library(turns.sparkSession)
    df = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("key", F.xxhash64("conv_id"))
    hot_keys = HotKeys.by_load(
        df.groupBy("key").agg(_estimate_load().alias("load")), "load", ["key"]
    )
    regular_df, skewed_df = hot_keys.split(df, ["key"])
    parts = _prepare_unsplit_conversations(regular_df)
    if hot_keys:
        parts = parts.unionByName(_prepare_long_conversations(skewed_df, costs))

    def build_turn(origin: Column) -> Column:
        source = F.get("sources", origin["source"])
        role = F.coalesce(origin["role"], source["role"])
        return F.struct(
            role.alias("role"), F.coalesce(source["text"], F.lit("")).alias("text")
        )

    span = "cast(array_max(numbers) AS decimal(20)) - array_min(numbers) + 1"
    gaps = f"least(coalesce({span} - size(array_distinct(numbers)), 0), {_MAX_LONG})"
    return parts.withColumn("edits", _choose_edits(costs)).select(
        *_PART_KEYS,
        "parts",
        F.expr(f"bigint({gaps}) AS gaps"),
        "blank",
        "duplicate",
        "truncated",
        F.regexp_count("initials", F.lit("(?!su|ua|au).(?=.)"))
        .cast("long")
        .alias("illegal"),
        "edits.cost",
        "edits.audit",
        "first_turn",
        F.transform("edits.origins", build_turn).alias("turns"),
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to ``conv_id, turn, role, text`` without gaps."""
    exploded = repairs.select(
        "conv_id", "first_turn", F.posexplode("turns").alias("place", "said")
    )
    return exploded.selectExpr(
        "conv_id", "first_turn + place AS turn", "said.role", "said.text"
    )


def _merge_part_reports(parts: Iterable[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {
            name: min(total + part[name], _MAX_LONG) for name, total in totals.items()
        }
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    return totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _merge_report_batches(batches: Batches) -> Batches:
    parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        report = {
            name: [value] for name, value in _merge_part_reports(conv_parts).items()
        }
        yield pa.record_batch({"conv_id": pa.array([conv_id], pa.int64()), **report})


def repair_report(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize :func:`repair_conversations` output as one row per conversation, without texts.

    Returns ``conv_id``, the counts, the full ``audit`` and ``repaired_sha256``, the digest of the
    repaired turns as ``role:text`` lines. Every ``conv_id`` in ``expected`` also gets a row; ids
    missing from ``repairs`` get zero counts, an empty audit and the digest of the empty string.

    A digest must be computed sequentially, so a long conversation's parts stream through one task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcripts = repairs.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    )
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    unsplit_df = transcripts.filter("parts = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    split_df = transcripts.filter("parts > 1").drop("turns")
    ordered = split_df.repartition("conv_id").sortWithinPartitions(_PART_KEYS)
    report = unsplit_df.union(
        map_batches(
            ordered, _merge_report_batches, unsplit_df.schema.toNullable().toDDL()
        )
    )
    if expected is None:
        return report
    expected_keys = (
        _with_null_safe_key(expected.select(F.col("conv_id").cast("long")))
        .drop("conv_id")
        .distinct()
    )
    return (
        _with_null_safe_key(report)
        .join(expected_keys, "conversation", "full")
        .select("conversation.conv_id", *report.columns[1:])
        .fillna(0, COUNT_COLUMNS)
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )

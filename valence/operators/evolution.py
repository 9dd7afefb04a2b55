"""Metrics that track how a stored graph evolves as its change feed is applied.

No later snapshot of the graph is ever built. Changes are converted to signed degree deltas, so the
cost does not multiply with the number of points in time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.dates import utc_month
from valence.functions.numeric import power_of_two_floor
from valence.functions.signs import friend_foe_ratio
from valence.graph import SignedGraph
from valence.operators.changes import (
    CHANGE_ORDER,
    FOE,
    FRIEND,
    PAIR_KEY,
    count_by_pair,
    edge_deltas,
    last_changes,
    filter_valid_changes,
)
from valence.operators.degrees import (
    REPORT_KINDS,
    union_vertex_list,
    degree_columns,
    degree_sum,
    degree_sums,
    explode_endpoints,
    aggregate_per_listed_vertex,
)
from valence.operators.lookup import semi_join
from valence.scratch import ScratchTable, materialize


def _monthly_transitions(changes: DataFrame) -> DataFrame:
    """Return each pair's latest ``mark`` per ``month`` with a change, and its ``previous_mark``."""
    previous_mark = F.lag("mark").over(Window.partitionBy(*PAIR_KEY).orderBy("month"))
    latest = last_changes(changes.withColumn("month", utc_month("changed_at")), "month")
    return latest.select(
        *PAIR_KEY, "month", "mark", previous_mark.alias("previous_mark")
    )


def _degree_intervals(graph: SignedGraph, transitions: DataFrame) -> DataFrame:
    """Return one row per vertex and month range (``since`` to ``until``) of constant degrees."""
    kinds = ("total", "friend_out", "foe_out")
    # Stored edges and the vertex list have a null month, which sorts first.
    weighted_edges = edge_deltas(
        transitions, count_by_pair(graph.edges), "month"
    ).unionByName(graph.edges.withColumn("weight", F.lit(1)), allowMissingColumns=True)
    vertex_window = Window.partitionBy("id").orderBy("month")
    return (
        union_vertex_list(explode_endpoints(weighted_edges, kinds), graph.listing)
        .groupBy("id", "month")
        .agg(F.bool_or("listed").alias("listed"), *degree_sums(kinds, "weight"))
        .select(
            F.col("month").alias("since"),
            F.lead("month").over(vertex_window).alias("until"),
            F.bool_or("listed").over(vertex_window).alias("listed"),
            *(
                F.sum(name).over(vertex_window).alias(name)
                for name in degree_columns(kinds)
            ),
        )
    )


def compute_monthly_metrics(graph: SignedGraph, changes: DataFrame) -> DataFrame:
    """Compute month-end edge counts, degree statistics and the mean friend/foe ratio.

    Covers each UTC month with a change. Vertices are pre-aggregated per month range, so only those
    few aggregates are exploded per month.
    """
    transitions = ScratchTable(
        _monthly_transitions(changes),
        "transitions",
        months=F.collect_set(F.unix_date("month")),
    )
    months = F.transform(
        F.lit(sorted(transitions.metrics["months"])).cast("array<int>"),
        F.date_from_unix_date,
    )
    intervals = _degree_intervals(graph, transitions.rows)
    degree = F.when(F.col("listed"), F.col("total_degree"))
    ratio = friend_foe_ratio("friend_out", "foe_out")
    interval_stats = intervals.groupBy("since", "until").agg(
        F.sum("friend_out").alias("friend_edges"),
        F.sum("foe_out").alias("foe_edges"),
        F.count(degree).alias("vertices"),
        F.sum(degree).alias("degree_sum"),
        F.max(degree).alias("max_degree"),
        F.count(ratio).alias("mixed_sources"),
        F.sum(ratio).alias("ratio_sum"),
    )
    distinct_months = transitions.rows.selectExpr("month AS month_start").distinct()
    return (
        interval_stats.withColumn("month_start", F.explode(months))
        .filter(
            "(since IS NULL OR since <= month_start) AND (until IS NULL OR month_start < until)"
        )
        .groupBy("month_start")
        .agg(
            F.sum("friend_edges").alias("friend_edges"),
            F.sum("foe_edges").alias("foe_edges"),
            F.try_divide(F.sum("degree_sum"), F.sum("vertices")).alias("avg_degree"),
            F.max("max_degree").alias("max_degree"),
            F.try_divide(F.sum("ratio_sum"), F.sum("mixed_sources")).alias("avg_ratio"),
        )
        .join(distinct_months, "month_start", "right")
        .fillna(0, ["friend_edges", "foe_edges"])
    )


def _degrees_before_and_after(graph: SignedGraph, changes: DataFrame) -> DataFrame:
    """Return each listed vertex's degree per ``kind``, ``before`` and ``after`` the changes."""
    transitions = materialize(
        last_changes(changes).select(*PAIR_KEY, "mark"), "transitions"
    )
    net_transitions = transitions.withColumn(
        "previous_mark", F.lit(None).cast("string")
    )
    # After the union, stored edges are identified by a null weight.
    deltas = edge_deltas(net_transitions, count_by_pair(graph.edges))
    edges = graph.edges.unionByName(deltas, allowMissingColumns=True)
    degree_changes = [
        F.struct(
            F.lit(kind).alias("kind"),
            degree_sum(kind, "IF(weight IS NULL, 1, 0)").alias("before"),
            degree_sum(kind, "coalesce(weight, 1)").alias("after"),
        )
        for kind in REPORT_KINDS
    ]
    endpoints = explode_endpoints(edges, REPORT_KINDS)
    by_vertex = aggregate_per_listed_vertex(
        endpoints, graph.listing, F.array(*degree_changes).alias("movements")
    )
    return by_vertex.select(F.inline("movements"))


def degree_drift(graph: SignedGraph, changes: DataFrame) -> DataFrame:
    """Return the mean degree before and after, changed vertex count and KS distance per kind."""
    unpivot_expr = "stack(2, before, true, after, false) AS (degree, was)"
    is_before = F.col("was")
    histograms = (
        _degrees_before_and_after(graph, changes)
        .selectExpr("kind", "before <> after AS moved", unpivot_expr)
        .groupBy("kind", "degree")
        .agg(
            F.count_if(is_before).alias("before"),
            F.count_if(~is_before).alias("after"),
            F.count_if(is_before & F.col("moved")).alias("moved"),
        )
    )
    cumulative_diff = F.sum(F.col("before") - F.col("after")).over(
        Window.partitionBy("kind").orderBy("degree")
    )
    vertex_count = F.sum("before")
    return (
        histograms.withColumn("gap", F.abs(cumulative_diff))
        .groupBy("kind")
        .agg(
            (F.sum(F.col("degree") * F.col("before")) / vertex_count).alias(
                "mean_before"
            ),
            (F.sum(F.col("degree") * F.col("after")) / vertex_count).alias(
                "mean_after"
            ),
            F.sum("moved").alias("changed_vertices"),
            (F.max("gap") / vertex_count).alias("ks_distance"),
        )
    )


def attachment_curve(graph: SignedGraph, changes: DataFrame) -> DataFrame:
    """Count new incoming pairs per listed vertex, in power-of-two bins of stored in-degree."""
    first_mark = F.min_by("mark", F.struct(*CHANGE_ORDER))
    by_pair = filter_valid_changes(changes, (FRIEND, FOE)).groupBy(*PAIR_KEY)
    marked = ScratchTable(
        by_pair.agg((first_mark == FRIEND).alias("gained_friend")), "marked"
    )
    # Prefilter the stored pairs, or the anti join would shuffle them all even for few marked pairs.
    stored = semi_join(
        graph.edges.select(*PAIR_KEY).distinct(),
        marked.rows.select(*PAIR_KEY),
        marked.count,
    )
    new_pairs = marked.rows.join(stored, list(PAIR_KEY), "left_anti").selectExpr(
        "dst AS id", "gained_friend"
    )
    combined = explode_endpoints(graph.edges, ["in"]).unionByName(
        new_pairs, allowMissingColumns=True
    )
    return (
        aggregate_per_listed_vertex(
            combined,
            graph.listing,
            *degree_sums(["in"]),
            F.count_if("gained_friend").alias("friends"),
            F.count_if(~F.col("gained_friend")).alias("foes"),
        )
        .groupBy(power_of_two_floor(F.col("in_degree")).alias("band_low"))
        .agg(
            F.count("*").alias("vertex_count"),
            F.sum("friends").alias("friend_gains"),
            F.sum("foes").alias("foe_gains"),
            ((F.sum("friends") + F.sum("foes")) / F.count("*")).alias(
                "gains_per_vertex"
            ),
        )
    )

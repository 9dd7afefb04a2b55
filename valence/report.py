"""The network report: ten small CSV results that describe a signed graph.

Each ``build_*_results`` function formats metrics as named two-column DataFrames for
:func:`valence.sources.results.write_results`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.signs import friend_foe_ratio
from valence.graph import SignedGraph
from valence.operators.degrees import REPORT_KINDS, all_degrees, unpivot_degrees
from valence.operators.distributions import with_probability
from valence.operators.rankings import leaders
from valence.operators.statistics import mean_and_max
from valence.scratch import ScratchTable
from valence.sources.results import read_results, write_results
from valence.sources.text import load_graph

Results = dict[str, DataFrame]

# Output names of the ten results, and the constant labels of the three scalar results.
DISTRIBUTION_RESULTS = {
    "total": "degree_dist",
    "in": "in-degree_dist",
    "out": "out-degree_dist",
    "friend_out": "out-degree_friend_dist",
    "foe_out": "out-degree_foe_dist",
}
TOP_SOURCE_RESULTS = {"friend": "vertex_max_friend", "foe": "vertex_max_foe"}
SCALAR_LABELS = {
    "avg_degree": "Average degree",
    "max_degree": "Maximum Degree",
    "avg_ratio": "0",
}
RESULTS = (*DISTRIBUTION_RESULTS.values(), *TOP_SOURCE_RESULTS.values(), *SCALAR_LABELS)


def build_distribution_results(
    distribution_df: DataFrame, kinds: Sequence[str]
) -> Results:
    """Build a ``degree,probability`` result for each of the given degree kinds."""
    return {
        DISTRIBUTION_RESULTS[kind]: distribution_df.filter(f"kind = '{kind}'")[
            "degree", "probability"
        ]
        for kind in kinds
    }


def build_top_source_results(top_sources_df: DataFrame) -> Results:
    """Build an ``id,edge_count`` result for the vertex with the most outgoing edges per sign."""
    return {
        name: top_sources_df.filter(f"sign = '{sign}'").select("id", "edge_count")
        for sign, name in TOP_SOURCE_RESULTS.items()
    }


def build_scalar_results(metrics_df: DataFrame) -> Results:
    """Build a labelled result for each ``SCALAR_LABELS`` column in a single-row DataFrame."""
    return {
        name: metrics_df.select(F.lit(label).alias("label"), name)
        for name, label in SCALAR_LABELS.items()
        if name in metrics_df.columns
    }


def degree_summary(graph: SignedGraph) -> DataFrame:
    """Compute all report aggregates with one scan of the edges and one large shuffle.

    Returns one row per ``kind`` and ``degree``, so the result is as small as the histograms.
    ``vertex_count`` counts only listed vertices. The minimum ``id`` and the count and sum of the
    friend-to-foe ratios also include unlisted vertices.
    """
    degrees_df = all_degrees(graph).withColumn(
        "ratio", friend_foe_ratio("friend_out", "foe_out")
    )
    return (
        unpivot_degrees(degrees_df, REPORT_KINDS)
        .groupBy("kind", "degree")
        .agg(
            F.count_if("listed").alias("vertex_count"),
            F.min("id").alias("id"),
            F.count("ratio").alias("ratio_count"),
            F.sum("ratio").alias("ratio_sum"),
        )
    )


def _build_all_results(summary_df: DataFrame) -> Results:
    histogram_df = summary_df.filter("vertex_count > 0")
    edge_counts_df = summary_df.filter("kind IN ('friend_out', 'foe_out')").selectExpr(
        "substring_index(kind, '_', 1) AS sign", "id", "degree AS edge_count"
    )
    avg_ratio_df = (
        summary_df.filter("kind = 'out' AND ratio_count > 0")
        .groupBy("kind")
        .agg(F.expr("sum(ratio_sum) / sum(ratio_count) AS avg_ratio"))
    )
    return (
        build_distribution_results(with_probability(histogram_df), REPORT_KINDS)
        | build_scalar_results(mean_and_max(histogram_df.filter("kind = 'total'")))
        | build_top_source_results(leaders(edge_counts_df, ["sign"], "edge_count"))
        | build_scalar_results(avg_ratio_df)
    )


def write_report(graph: SignedGraph, output_dir: str) -> DataFrame:
    """Write the ten results and read them back as ``result, label, value``.

    Every run overwrites every result, so a rerun completes an interrupted report and leaves no
    stale output. No output file is modified until the degree summary has been materialized.
    """
    spark = graph.edges.sparkSession
    with ScratchTable(degree_summary(graph), "degree-summary") as summary_table:
        # Each file is written by a single task anyway, so coalesce first to avoid shuffles.
        write_results(
            spark, _build_all_results(summary_table.rows.coalesce(1)), output_dir
        )
    return read_results(spark, output_dir, RESULTS)


def write_report_from_tables(
    vertices: DataFrame, edges: DataFrame, output_dir: str
) -> DataFrame:
    """Write the report from vertex (``id``) and edge (``src, dst, is_friend``) DataFrames."""
    return write_report(SignedGraph.from_tables(vertices, edges), output_dir)


def write_report_from_files(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write the report from vertex and edge text files.

    Unless ``strict`` is set, malformed lines are quarantined under ``output_dir``.
    """
    graph = load_graph(spark, vertex_path, edge_path, None if strict else output_dir)
    return write_report(graph, output_dir)


def write_distributions(
    distribution_df: DataFrame, output_dir: str, kinds: Sequence[str]
) -> None:
    """Write the given kinds of a ``kind, degree, probability`` table under their report names."""
    with ScratchTable(distribution_df, "distribution") as table:
        write_results(
            distribution_df.sparkSession,
            build_distribution_results(table.rows, kinds),
            output_dir,
        )


def read_distributions(
    spark: SparkSession, results_dir: str, kinds: Sequence[str]
) -> DataFrame:
    """Read saved distributions as ``kind, degree, probability``."""
    result_names = [DISTRIBUTION_RESULTS[kind] for kind in kinds]
    results_df = read_results(
        spark, results_dir, result_names, "degree long, probability double"
    )
    kind = F.map_from_arrays(F.lit(result_names), F.lit(list(kinds)))[F.col("result")]
    return results_df.select(kind.alias("kind"), "degree", "probability")

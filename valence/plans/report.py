"""Jobs that write the full network report or its parts. Parts may share an output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence import report
from valence.operators import distributions, rankings, ratios, statistics
from valence.scratch import materialize, new_scratch_path
from valence.session import run_concurrently
from valence.sources.archive import unpack
from valence.sources.results import read_results, write_results
from valence.sources.tables import read_edges, read_graph, read_table


def network_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write all ten report results from a crawl's archived vertex and edge lists.

    The archive is unpacked into text files and read like any crawl. Malformed lines are quarantined
    alongside the report, or fail the job if ``strict``. Returns one row per output line, with the
    ``result`` name and the line's ``label`` and ``value`` fields.
    """
    vertex_path, edge_path = run_concurrently(
        spark,
        lambda: unpack(read_table(spark, data_dir, "vertex_lines")),
        lambda: unpack(read_table(spark, data_dir, "edge_lines")),
    )
    report_dir = output_dir or new_scratch_path(spark, "report")
    return report.write_report_from_files(
        spark, vertex_path, edge_path, report_dir, strict
    )


def stored_graph_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ten report results from the stored graph, overwriting any old or partial report.

    Returns one row per output line, with the ``result`` name and the line's ``label`` and ``value``
    fields.
    """
    return report.write_report_from_tables(
        read_table(spark, data_dir, "vertex_list"),
        read_table(spark, data_dir, "signed_edges"),
        output_dir or new_scratch_path(spark, "report"),
    )


def _write_and_read_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None, kinds: Sequence[str]
) -> DataFrame:
    report_dir = output_dir or new_scratch_path(spark, "report")
    distribution = distributions.degree_distribution(read_graph(spark, data_dir), kinds)
    report.write_distributions(distribution, report_dir, kinds)
    return report.read_distributions(spark, report_dir, kinds)


def total_degree_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the total degree distribution.

    Returns ``degree, probability`` for each observed degree, including 0.
    """
    return _write_and_read_distributions(spark, data_dir, output_dir, ["total"]).drop(
        "kind"
    )


def in_out_degree_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the in-degree and out-degree distributions.

    Returns ``kind, degree, probability``, where the kind is ``in`` or ``out``.
    """
    return _write_and_read_distributions(spark, data_dir, output_dir, ["in", "out"])


def signed_out_degree_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the friend and foe out-degree distributions over all vertices.

    Returns ``sign, degree, probability``. A vertex with no outgoing edges of a sign has degree 0
    for that sign.
    """
    distribution = _write_and_read_distributions(
        spark, data_dir, output_dir, ["friend_out", "foe_out"]
    )
    return distribution.select(
        F.substring_index("kind", "_", 1).alias("sign"), "degree", "probability"
    )


def distribution_plot_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write four degree distributions and read them back as series for log-scale plots.

    Returns ``kind, degree, probability, log10_probability`` up to each plot's degree limit.
    Probabilities are not renormalized after truncating the tail.
    """
    kinds = list(distributions.PLOT_LIMITS)
    return distributions.plot_series(
        _write_and_read_distributions(spark, data_dir, output_dir, kinds)
    )


def average_and_max_degree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average and maximum total degree as labelled values.

    Returns the two output lines as ``label, value``, or no rows for a graph without vertices.
    """
    report_dir = output_dir or new_scratch_path(spark, "report")
    histogram = distributions.degree_histogram(read_graph(spark, data_dir), ["total"])
    results = report.build_scalar_results(
        materialize(statistics.mean_and_max(histogram), "figures")
    )
    write_results(spark, results, report_dir)
    return read_results(spark, report_dir, results).drop("result")


def most_friends_and_foes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source vertex with the most friend edges and the one with the most foe edges.

    Returns ``sign, id, edge_count`` for each sign present. Only outgoing edges count, sources
    missing from the vertex list are eligible, and ties are broken by smallest id.
    """
    report_dir = output_dir or new_scratch_path(spark, "report")
    edge_counts = ratios.count_marks_by_source(read_edges(spark, data_dir))
    top_sources = materialize(rankings.top_sources_by_sign(edge_counts), "markers")
    write_results(spark, report.build_top_source_results(top_sources), report_dir)
    return top_sources


def average_friend_foe_ratio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean friend-to-foe ratio of sources with edges of both signs.

    Returns their count, ``mixed_sources``, and the unweighted mean ``avg_ratio``. The result is
    empty if no source has both signs.
    """
    report_dir = output_dir or new_scratch_path(spark, "report")
    edge_counts = ratios.count_marks_by_source(read_edges(spark, data_dir))
    avg_ratio = materialize(ratios.average_ratio(edge_counts), "average-ratio")
    write_results(spark, report.build_scalar_results(avg_ratio), report_dir)
    return avg_ratio

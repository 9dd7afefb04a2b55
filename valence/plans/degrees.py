"""Jobs that compute degrees, degree distributions and friend-to-foe ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.operators import (
    degrees,
    distributions,
    power_law,
    rankings,
    ratios,
    statistics,
)
from valence.sources.tables import read_edges, read_graph, read_table


def _load_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.degree_histogram(read_graph(spark, data_dir))


def vertex_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-, out-, total, friend and foe degrees of every vertex in the vertex list.

    Returns ``id, in_degree, out_degree, total_degree, friend_out, foe_out``, with zeros for an
    isolated vertex.
    """
    return degrees.vertex_degrees(read_graph(spark, data_dir))


def edges_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outgoing friend and foe edges of each source vertex.

    Returns ``sign, id, edge_count``, omitting signs for which a source has no edges.
    """
    return degrees.edge_counts_by_sign(read_edges(spark, data_dir))


def friend_foe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friend-to-foe ratio of every source with edges of both signs.

    Returns ``id``, its outgoing ``friends`` and ``foes``, and their ``ratio``.
    """
    return ratios.mixed_source_ratios(
        ratios.count_marks_by_source(read_edges(spark, data_dir))
    )


def vertex_sign_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by whether they have outgoing edges of both signs, one sign or neither.

    Returns ``vertex_count`` and ``share`` per ``sign_class``: ``mixed``, ``friend_only``,
    ``foe_only``, ``target_only`` (incoming edges only) or ``isolated``. Only ``mixed`` vertices
    have a friend-to-foe ratio.
    """
    return ratios.sign_classes(read_graph(spark, data_dir))


def ratio_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate friend-to-foe ratios by out-degree bucket.

    Sources are bucketed by powers of two, with lower bound ``band_low``. Returns each bucket's
    ``source_count``, the ``foe_share`` of its edges, and the ``avg_ratio`` and exact
    ``median_ratio`` of its ``mixed_sources`` (sources with edges of both signs).
    """
    return ratios.ratios_by_activity(
        ratios.count_marks_by_source(read_edges(spark, data_dir))
    )


def top_vertices_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 vertices for each of the seven degree kinds.

    Returns ``kind, position, id, degree`` for the five default kinds plus ``friend_in`` and
    ``foe_in``. Ties are broken by smallest id, and vertices with degree 0 are excluded.
    """
    return rankings.top_by_degree(read_graph(spark, data_dir), top=100)


def vertex_reputation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every vertex in the vertex list by reputation score.

    Returns ``id``, ``fans`` and ``critics`` (counts of distinct other vertices that mark it as
    friend and as foe), their difference ``score``, ``score_rank`` (ties share a rank), and
    ``percentile``, the share of vertices with an equal or lower score.
    """
    return rankings.reputation_ranks(read_graph(spark, data_dir))


def signed_in_degree_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friend and foe in-degree distributions.

    Returns ``sign, degree, vertex_count`` and the ``probability`` over the full vertex list.
    """
    histogram = distributions.degree_histogram(
        read_graph(spark, data_dir), ["friend_in", "foe_in"]
    )
    return distributions.with_probability(histogram).select(
        F.substring_index("kind", "_", 1).alias("sign"),
        "degree",
        "vertex_count",
        "probability",
    )


def degree_tail_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of vertices and of edge endpoints at or above each degree (CCDF).

    Returns, per ``kind`` and ``degree``, the number of ``tail_vertices`` with at least that degree,
    their share ``tail_probability``, and their share of edge endpoints, ``tail_edge_share``.
    """
    return distributions.tail_distribution(_load_degree_histogram(spark, data_dir))


def log_binned_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the degree distributions by powers of two to smooth heavy tails for plotting.

    Returns ``kind``, the inclusive bounds ``bin_low`` and ``bin_high``, the ``vertex_count`` and
    the ``density``, which is the share of vertices divided by the bin width.
    """
    return distributions.log_bin_histogram(_load_degree_histogram(spark, data_dir))


def degree_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the degree histogram, such as those caused by platform limits or bots.

    Returns, for every ``kind`` and ``degree`` above 5, its ``vertex_count``, the ``expected_count``
    from the ten nearest degrees, and an ``is_spike`` flag.
    """
    return distributions.detect_spikes(_load_degree_histogram(spark, data_dir))


def joint_degree_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distributions of in- and out-degree, and of friend and foe out-degree.

    Returns, per ``pairing`` (``in_out`` or ``friend_foe``), ``first_degree`` and ``second_degree``:
    the ``vertex_count``, its ``probability``, and its ``conditional_probability`` given the first
    degree.
    """
    pairings = {"in_out": ("in", "out"), "friend_foe": ("friend_out", "foe_out")}
    return distributions.joint_distribution(read_graph(spark, data_dir), pairings)


def degree_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact percentiles and maximum of each degree kind.

    Returns ``kind, mean_degree``, the population ``stddev_degree``, ``p50, p90, p99, p999`` and
    ``max_degree``. Percentiles are observed degrees, never interpolated.
    """
    return statistics.summary(_load_degree_histogram(spark, data_dir))


def degree_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inequality metrics for each degree distribution.

    Returns per ``kind`` the ``gini`` coefficient, the ``top_percent_share`` of edge endpoints
    belonging to the top 1% of vertices, and the ``entropy`` of the distribution in nats.
    """
    return statistics.compute_inequality_metrics(
        _load_degree_histogram(spark, data_dir)
    )


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of each degree distribution, selecting the best lower cutoff.

    Returns per ``kind`` the tail's ``min_degree`` and ``tail_vertices``, the exponent ``alpha`` and
    the ``ks_distance`` between fit and data. A tail needs at least 50 vertices and 5 distinct
    degrees; kinds with no qualifying tail are omitted.
    """
    return power_law.fit_power_law(_load_degree_histogram(spark, data_dir))


def mapped_table_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five degree distributions of a graph built from sales data.

    Demonstrates mapping relational tables, here ``orders`` and ``lineitem``, to a graph: edges go
    from orders to parts, and returned items are foe edges. Returns ``kind, degree, probability``.
    """
    graph = SignedGraph.from_tables(
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "lineitem"),
        vertex="o_orderkey",
        src="l_orderkey",
        dst="l_partkey",
        is_friend=F.col("l_returnflag") != "R",
    )
    return distributions.degree_distribution(graph)

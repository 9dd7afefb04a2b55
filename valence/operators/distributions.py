"""Degree histograms and the distributions derived from them.

Distinct degrees of one kind sum to at most the number of edge endpoints, so E edges give at most
about 2 * sqrt(E) histogram rows per kind. This bound makes window functions over a histogram safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.numeric import power_of_two_floor, share_of_group
from valence.graph import SignedGraph
from valence.operators.degrees import (
    KINDS,
    REPORT_KINDS,
    unpivot_degrees,
    vertex_degrees,
)

# The largest degree shown in the plot of each distribution.
PLOT_LIMITS = {"in": 500, "out": 420, "friend_out": 401, "foe_out": 250}


def count_degrees(
    degrees: DataFrame, kinds: Sequence[str], vertices_per_row: Column | None = None
) -> DataFrame:
    """Build a ``kind, degree, vertex_count`` histogram from a table with a column per kind."""
    count = F.count("*") if vertices_per_row is None else F.sum(vertices_per_row)
    return (
        unpivot_degrees(degrees, kinds)
        .groupBy("kind", "degree")
        .agg(count.alias("vertex_count"))
    )


def degree_histogram(
    graph: SignedGraph, kinds: Sequence[str] = REPORT_KINDS
) -> DataFrame:
    """Return ``kind, degree, vertex_count`` for each degree of a listed vertex, including 0."""
    return count_degrees(vertex_degrees(graph, kinds), kinds)


def with_probability(histogram: DataFrame) -> DataFrame:
    """Add ``probability``, normalised per kind because every kind covers all vertices."""
    return histogram.withColumn("probability", share_of_group("vertex_count", "kind"))


def degree_distribution(
    graph: SignedGraph, kinds: Sequence[str] = REPORT_KINDS
) -> DataFrame:
    """Return the fraction of listed vertices with each degree as ``kind, degree, probability``."""
    return with_probability(degree_histogram(graph, kinds)).drop("vertex_count")


def plot_series(
    distribution: DataFrame, limits: Mapping[str, int] = PLOT_LIMITS
) -> DataFrame:
    """Truncate each kind at its limit, without renormalising, and add ``log10_probability``."""
    limit = F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[
        F.col("kind")
    ]
    truncated = distribution.filter(F.col("degree").between(0, limit))
    return truncated.withColumn("log10_probability", F.log10("probability"))


def tail_distribution(histogram: DataFrame) -> DataFrame:
    """Return the count, share (CCDF) and endpoint share of vertices at or above each degree."""
    kind_window = Window.partitionBy("kind")
    tail_window = kind_window.orderBy(F.desc("degree"))
    vertices = F.sum("vertex_count")
    endpoints = F.sum(F.col("degree") * F.col("vertex_count"))
    return histogram.select(
        "kind",
        "degree",
        vertices.over(tail_window).alias("tail_vertices"),
        (vertices.over(tail_window) / vertices.over(kind_window)).alias(
            "tail_probability"
        ),
        F.try_divide(endpoints.over(tail_window), endpoints.over(kind_window)).alias(
            "tail_edge_share"
        ),
    )


def log_bin_histogram(histogram: DataFrame) -> DataFrame:
    """Group degrees into the bins 0, 1, 2-3, 4-7, ... and compute their probability densities."""
    bin_low = F.col("bin_low")
    bin_width = F.greatest(bin_low, F.lit(1))
    return (
        histogram.groupBy("kind", power_of_two_floor(F.col("degree")).alias("bin_low"))
        .agg(F.sum("vertex_count").alias("vertex_count"))
        .select(
            "kind",
            bin_low,
            (bin_low + bin_width - 1).alias("bin_high"),
            "vertex_count",
            (share_of_group("vertex_count", "kind") / bin_width).alias("density"),
        )
    )


def detect_spikes(
    histogram: DataFrame, radius: int = 5, z_threshold: float = 5.0
) -> DataFrame:
    """Compare each degree above ``radius`` with the ``radius`` degrees on either side of it.

    A spike has at least twice their mean count, and exceeds that mean by at least ``z_threshold``
    standard deviations, estimated as ``sqrt(mean + 1)``.
    """
    window = Window.partitionBy("kind").orderBy("degree").rangeBetween(-radius, radius)
    count = F.col("vertex_count")
    expected = F.col("expected_count")
    excess_threshold = F.greatest(expected, z_threshold * F.sqrt(expected + 1))
    return (
        histogram.withColumn(
            "expected_count", (F.sum(count).over(window) - count) / (2 * radius)
        )
        .filter(F.col("degree") > radius)
        .withColumn("is_spike", count - expected >= excess_threshold)
    )


def joint_distribution(
    graph: SignedGraph, pairings: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute joint and conditional distributions for named pairs of degree kinds."""
    kinds = sorted({kind for pairing in pairings.values() for kind in pairing})
    degree_pairs = [
        F.struct(
            F.lit(name).alias("pairing"),
            F.col(KINDS[first_kind].column).alias("first_degree"),
            F.col(KINDS[second_kind].column).alias("second_degree"),
        )
        for name, (first_kind, second_kind) in pairings.items()
    ]
    joint_histogram = (
        vertex_degrees(graph, kinds)
        .select(F.inline(F.array(*degree_pairs)))
        .groupBy("pairing", "first_degree", "second_degree")
        .agg(F.count("*").alias("vertex_count"))
    )
    # A joint histogram can have far more rows than a marginal one, so avoid a window for its total.
    totals = joint_histogram.groupBy("pairing").agg(
        F.sum("vertex_count").alias("vertices")
    )
    return joint_histogram.join(F.broadcast(totals), "pairing").select(
        *joint_histogram.columns,
        (F.col("vertex_count") / F.col("vertices")).alias("probability"),
        share_of_group("vertex_count", "pairing", "first_degree").alias(
            "conditional_probability"
        ),
    )

"""Exact degree statistics, computed from the degree histogram to avoid sorting vertices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PERMILLE = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}


def _endpoint_count() -> Column:
    return F.col("degree") * F.col("vertex_count")


def with_running_counts(histogram: DataFrame) -> DataFrame:
    """Add per-kind totals (``vertices``, ``degree_sum``) and running vertex counts.

    ``below`` and ``above`` count the vertices with a lower and a higher degree, respectively.
    """
    kind_window = Window.partitionBy("kind")
    vertex_count = F.sum("vertex_count")
    cumulative = vertex_count.over(kind_window.orderBy("degree"))
    return histogram.withColumns(
        {
            "vertices": vertex_count.over(kind_window),
            "degree_sum": F.sum(_endpoint_count()).over(kind_window),
            "below": cumulative - F.col("vertex_count"),
            "above": vertex_count.over(kind_window) - cumulative,
        }
    )


def count_in_top_percent(percent: int) -> Column:
    """Count the vertices of a :func:`with_running_counts` row that are in the top ``percent``."""
    top_count = F.expr(f"(vertices * {percent} + 99) DIV 100")
    return F.greatest(F.lit(0), F.least("vertex_count", top_count - F.col("above")))


def mean_and_max(histogram: DataFrame) -> DataFrame:
    """Return ``kind, avg_degree, max_degree``, or no rows if there are no vertices."""
    return histogram.groupBy("kind").agg(
        (F.sum(_endpoint_count()) / F.sum("vertex_count")).alias("avg_degree"),
        F.max("degree").alias("max_degree"),
    )


def summary(histogram: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation, exact percentiles and maximum per kind."""
    mean = F.col("degree_sum") / F.col("vertices")
    sum_of_squares = F.sum(F.col("vertex_count") * (F.col("degree") - mean) ** 2)
    cumulative = F.col("below") + F.col("vertex_count")
    percentiles = [
        F.min(
            F.when(cumulative * 1000 >= F.col("vertices") * permille, F.col("degree"))
        ).alias(name)
        for name, permille in _PERMILLE.items()
    ]
    return (
        with_running_counts(histogram)
        .groupBy("kind")
        .agg(
            F.max(mean).alias("mean_degree"),
            F.sqrt(sum_of_squares / F.sum("vertex_count")).alias("stddev_degree"),
            *percentiles,
            F.max("degree").alias("max_degree"),
        )
    )


def compute_inequality_metrics(histogram: DataFrame) -> DataFrame:
    """Compute the Gini coefficient, edge share of the top 1% of vertices, and entropy per kind."""
    # In the sum of pairwise differences, a degree is added once per smaller degree and subtracted
    # once per larger one.
    gini_weight = (F.col("below") - F.col("above")) / F.col("vertices")
    probability = F.col("vertex_count") / F.col("vertices")
    degree_sum = F.sum(_endpoint_count())
    top_degree_sum = F.sum(F.col("degree") * count_in_top_percent(1))
    return (
        with_running_counts(histogram)
        .groupBy("kind")
        .agg(
            F.try_divide(F.sum(_endpoint_count() * gini_weight), degree_sum).alias(
                "gini"
            ),
            F.try_divide(top_degree_sum, degree_sum).alias("top_percent_share"),
            F.sum(probability * F.ln(1 / probability)).alias("entropy"),
        )
    )

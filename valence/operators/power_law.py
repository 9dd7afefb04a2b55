"""Power-law fits to degree distribution tails, following Clauset, Shalizi and Newman (2009)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.scratch import materialize

# Growth factor of the geometrically spaced offsets at which a tail is probed.
_PROBE_GROWTH = 1.25


def _fit_tails(histogram: DataFrame) -> DataFrame:
    """Fit the tail starting at each positive degree; ``place`` 1 is the highest degree."""
    tail_window = Window.partitionBy("kind").orderBy(F.desc("degree"))
    tail_vertices = F.sum("vertex_count").over(tail_window)
    mean_log = (
        F.sum(F.col("vertex_count") * F.ln("degree")).over(tail_window) / tail_vertices
    )
    return histogram.filter(F.col("degree") > 0).select(
        "kind",
        "degree",
        F.row_number().over(tail_window).alias("place"),
        tail_vertices.alias("tail_vertices"),
        (1 + 1 / (mean_log - F.ln(F.col("degree") - 0.5))).alias("alpha"),
    )


def _compute_ks_distance(
    fits: DataFrame, tails: DataFrame, offsets: Column
) -> DataFrame:
    """Compute each fit's Kolmogorov-Smirnov distance over the given ``offsets`` into its tail."""
    observed = tails.select(
        "kind", "place", "degree", F.col("tail_vertices").alias("observed")
    )
    model_ccdf = ((F.col("degree") - 0.5) / (F.col("min_degree") - 0.5)) ** (
        1 - F.col("alpha")
    )
    deviation = F.abs(F.col("observed") / F.col("tail_vertices") - model_ccdf)
    return (
        fits.withColumn("offset", F.explode(offsets))
        .withColumn("place", F.col("tail_degrees") - F.col("offset"))
        .join(observed, ["kind", "place"])
        .groupBy("kind", "min_degree", "tail_degrees", "tail_vertices", "alpha")
        .agg(F.max(deviation).alias("ks_distance"))
    )


def _select_best_fit(fits: DataFrame) -> DataFrame:
    window = Window.partitionBy("kind").orderBy("ks_distance", "min_degree")
    return (
        fits.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )


def fit_power_law(
    histogram: DataFrame, min_vertices: int = 50, min_degrees: int = 5
) -> DataFrame:
    """Return the tail fit with the smallest Kolmogorov-Smirnov distance for each degree kind.

    Comparing every cutoff with every degree above it is quadratic. Instead, a few probes give each
    cutoff a lower bound on its distance. The cutoff with the lowest bound is evaluated in full, and
    cutoffs whose bound exceeds that distance are pruned. The result matches an exhaustive search.
    """
    tails = materialize(_fit_tails(histogram), "degree-tails")
    fits = tails.filter(
        (F.col("tail_vertices") >= min_vertices) & (F.col("place") >= min_degrees)
    ).withColumnsRenamed({"degree": "min_degree", "place": "tail_degrees"})

    exponents = F.sequence(F.lit(0), F.floor(F.log(_PROBE_GROWTH, "tail_degrees")))
    probes = F.array_distinct(
        F.transform(exponents, lambda k: F.floor(_PROBE_GROWTH**k) - 1)
    )
    all_offsets = F.sequence(F.lit(0), F.col("tail_degrees") - 1)

    lower_bounds = materialize(_compute_ks_distance(fits, tails, probes), "fit-bounds")
    upper_bound = _compute_ks_distance(
        _select_best_fit(lower_bounds), tails, all_offsets
    ).select("kind", F.col("ks_distance").alias("to_beat"))
    candidates = lower_bounds.join(F.broadcast(upper_bound), "kind").filter(
        "ks_distance <= to_beat"
    )
    return _select_best_fit(_compute_ks_distance(candidates, tails, all_offsets)).drop(
        "tail_degrees"
    )

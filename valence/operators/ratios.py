"""Friend-to-foe ratios of each vertex's outgoing edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.numeric import power_of_two_floor, share_of_group, sum_if
from valence.functions.signs import friend_foe_ratio
from valence.graph import SignedGraph
from valence.operators.degrees import endpoint_degrees, vertex_degrees


def count_marks_by_source(edges: DataFrame) -> DataFrame:
    """Return ``id, friends, foes``: outgoing edge counts for every source, listed or not."""
    return endpoint_degrees(edges, ["friend_out", "foe_out"]).toDF(
        "id", "friends", "foes"
    )


def mixed_source_ratios(counts: DataFrame) -> DataFrame:
    """Filter :func:`count_marks_by_source` rows to sources with both signs and add ``ratio``."""
    return counts.withColumn("ratio", friend_foe_ratio("friends", "foes")).dropna(
        subset="ratio"
    )


def average_ratio(counts: DataFrame) -> DataFrame:
    """Return ``mixed_sources, avg_ratio``, or no row if no source has both signs."""
    return (
        mixed_source_ratios(counts)
        .agg(F.count("*").alias("mixed_sources"), F.avg("ratio").alias("avg_ratio"))
        .filter(F.col("mixed_sources") > 0)
    )


def sign_classes(graph: SignedGraph) -> DataFrame:
    """Count listed vertices by the signs of their outgoing edges: both, one, or none."""
    has_friends = F.col("friend_out") > 0
    has_foes = F.col("foe_out") > 0
    sign_class = (
        F.when(has_friends & has_foes, "mixed")
        .when(has_friends, "friend_only")
        .when(has_foes, "foe_only")
        .when(F.col("in_degree") > 0, "target_only")
        .otherwise("isolated")
    )
    return (
        vertex_degrees(graph, ["in", "friend_out", "foe_out"])
        .groupBy(sign_class.alias("sign_class"))
        .agg(F.count("*").alias("vertex_count"))
        .withColumn("share", share_of_group("vertex_count"))
    )


def ratios_by_activity(counts: DataFrame) -> DataFrame:
    """Compute the foe share and mean and median ratio per power-of-two out-degree band.

    The exact median comes from cumulative counts over distinct ratios, so sources are never sorted.
    """
    degree = F.col("friends") + F.col("foes")
    ratio = F.col("ratio")
    ratio_histogram = counts.groupBy(
        power_of_two_floor(degree).alias("band_low"),
        friend_foe_ratio("friends", "foes").alias("ratio"),
    ).agg(
        F.count("*").alias("sources"),
        F.sum("foes").alias("foes"),
        F.sum(degree).alias("given"),
    )

    band_window = Window.partitionBy("band_low")
    mixed_count = F.sum(F.when(ratio.isNotNull(), F.col("sources")))
    median_offset = 2 * mixed_count.over(band_window.orderBy(ratio)) - mixed_count.over(
        band_window
    )
    lower_median = F.min(F.when(F.col("past_middle") >= 0, ratio))
    upper_median = F.min(F.when(F.col("past_middle") > 0, ratio))
    return (
        ratio_histogram.withColumn("past_middle", median_offset)
        .groupBy("band_low")
        .agg(
            F.sum("sources").alias("source_count"),
            sum_if(ratio.isNotNull(), "sources").alias("mixed_sources"),
            (F.sum("foes") / F.sum("given")).alias("foe_share"),
            (F.sum(ratio * F.col("sources")) / mixed_count).alias("avg_ratio"),
            ((lower_median + upper_median) / 2).alias("median_ratio"),
        )
    )

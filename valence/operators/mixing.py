"""Mixing patterns: degree correlations, rich-club density, reciprocity and hub removal."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.numeric import power_of_two_floor, share_of_group
from valence.functions.signs import sign_name
from valence.graph import SignedGraph
from valence.operators.degrees import all_degrees, endpoint_degrees, link_degrees
from valence.operators.distributions import count_degrees
from valence.operators.ordering import with_position
from valence.operators.skew import HotKeys
from valence.operators.statistics import count_in_top_percent, with_running_counts
from valence.operators.views import symmetrize, two_way_links
from valence.scratch import materialize


def _correlation(x_col: str, y_col: str) -> Column:
    # Merging partial aggregates can give a constant column a tiny non-zero variance.
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    pearson_r = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson_r)))


def assortativity(edges: DataFrame) -> DataFrame:
    """Correlate source and target in- and out-degrees over the edges of each sign."""
    kinds = ("in", "out")
    max_degree = F.greatest("in_degree", "out_degree")
    degrees, hubs = HotKeys.with_table(endpoint_degrees(edges, kinds), max_degree)
    correlations = [
        F.struct(
            F.lit(src_kind).alias("src_kind"),
            F.lit(dst_kind).alias("dst_kind"),
            F.count("*").alias("edge_count"),
            _correlation(f"src_{src_kind}_degree", f"dst_{dst_kind}_degree").alias(
                "correlation"
            ),
        )
        for src_kind, dst_kind in product(kinds, kinds)
    ]
    return (
        hubs.join_ends(edges, degrees, copies=True)
        .groupBy("is_friend")
        .agg(F.array(*correlations).alias("correlations"))
        .select(sign_name().alias("sign"), F.inline("correlations"))
    )


def rich_club(links: DataFrame) -> DataFrame:
    """Compute the size and density of the subgraph of vertices with at least ``min_degree`` links.

    A link is included once its lower-degree endpoint is, so all thresholds can be computed from
    running sums over one histogram.
    """
    links = materialize(links, "links")
    degrees, hubs = HotKeys.with_table(link_degrees(links), "degree")
    link_thresholds = hubs.join_ends(links, degrees).selectExpr(
        "least(src_degree, dst_degree) AS min_degree", "true AS link"
    )
    vertex_thresholds = degrees.selectExpr("degree AS min_degree", "false AS link")
    club_window = Window.orderBy(F.desc("min_degree"))
    club_size = F.col("club_vertices").cast("double")
    return (
        link_thresholds.unionByName(vertex_thresholds)
        .groupBy("min_degree")
        .agg(
            F.count_if(~F.col("link")).alias("vertices"),
            F.count_if("link").alias("links"),
        )
        .select(
            "min_degree",
            F.sum("vertices").over(club_window).alias("club_vertices"),
            F.sum("links").over(club_window).alias("club_links"),
        )
        .withColumn(
            "density",
            F.try_divide(2 * F.col("club_links"), club_size * (club_size - 1)),
        )
    )


def neighbour_degrees(links: DataFrame) -> DataFrame:
    """Compute the mean neighbour degree per power-of-two degree bin.

    ``outdone_share`` is the fraction of a bin whose mean neighbour degree exceeds their own degree.
    """
    links = materialize(links, "links")
    degrees, hubs = HotKeys.with_table(link_degrees(links), "degree")
    return (
        hubs.join(symmetrize(links), degrees.toDF("dst", "degree"), "dst")
        .groupBy("src")
        .agg(
            F.count("*").alias("own"), (F.sum("degree") / F.count("*")).alias("around")
        )
        .groupBy(power_of_two_floor(F.col("own")).alias("band_low"))
        .agg(
            F.count("*").alias("vertex_count"),
            F.avg("own").alias("mean_degree"),
            F.avg("around").alias("mean_neighbour_degree"),
            F.expr("count_if(around > own) / count(*) AS outdone_share"),
        )
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Count ordered pairs by their sign and the sign of the reverse pair (``answer``)."""
    return (
        two_way_links(edges)
        .groupBy("ahead", "back")
        .count()
        .selectExpr(
            "stack(2, ahead, back, back, ahead) AS (is_friend, answer)", "count"
        )
        .dropna(subset="is_friend")
        .groupBy("is_friend", "answer")
        .agg(F.sum("count").alias("pair_count"))
        .select(
            sign_name().alias("sign"),
            F.coalesce(sign_name("answer"), F.lit("none")).alias("answer"),
            "pair_count",
            share_of_group("pair_count", "is_friend").alias("share"),
        )
    )


def remove_hubs(graph: SignedGraph, percent: int = 1) -> SignedGraph:
    """Remove the top ``percent`` of listed vertices by total degree, along with their edges.

    The cutoff degree comes from the histogram, so only vertices with exactly that degree need to be
    ranked. Ties are broken by ascending id.
    """
    degrees, hubs = HotKeys.with_table(all_degrees(graph, ["total"]), "total_degree")
    listed = degrees.filter("listed")
    quotas = materialize(
        with_running_counts(count_degrees(listed, ["total"]))
        .withColumn("quota", count_in_top_percent(percent))
        .filter(F.col("quota") > 0)
        .orderBy("degree")
        .limit(1),
        "removal-cut",
    )
    cutoff = quotas.first()
    if cutoff is None:
        return graph

    degree = F.col("total_degree")
    hot_keys = HotKeys.by_load(quotas, "vertex_count", ["degree"])
    tied = with_position(
        listed.filter(degree == cutoff.degree), ["total_degree"], ["id"], hot_keys
    )
    removed = materialize(
        listed.filter(degree > cutoff.degree)
        .select("id")
        .unionByName(tied.filter(F.col("position") <= cutoff.quota).select("id")),
        "removed",
    )
    return SignedGraph(
        listed.select("id").join(removed, "id", "left_anti"),
        hubs.join_ends(graph.edges, removed, "left_anti", copies=True).select(
            graph.edges.columns
        ),
    )

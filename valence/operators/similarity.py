"""Jaccard similarity self-join over adjacency lists.

This is an exact join using prefix filtering (Xiao, Wang, Lin and Yu, 2008). With every list sorted
from its rarest target to its most popular, two similar lists must share an entry in their
prefixes. Popular targets sort last, so they count towards the similarity but do not generate
candidate pairs.

Lists made up mostly of popular targets would still pair with nearly every other such list. They
are joined on two targets at a time, taken from a slightly longer prefix. Identical lists are
deduplicated before the join, and each representative's matches are then copied to its duplicates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.numeric import power_of_two_floor
from valence.operators.degrees import endpoint_degrees
from valence.operators.neighbourhoods import shared_targets
from valence.operators.ordering import with_position
from valence.operators.skew import HotKeys, grid_join
from valence.scratch import ScratchTable, materialize

# A target that appears in more lists than this is too popular to be a signature on its own.
_MOST_LISTS_OF_RARE = 32
_SHARED_PER_GROUP = 2


def _meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` in integers, so pairs exactly at the threshold are kept."""
    return count * ratio.denominator >= total * ratio.numerator


def _ceil_fraction(ratio: Fraction, count: Column) -> Column:
    """Return ``ratio * count``, rounded up."""
    scaled = count * ratio.numerator + ratio.denominator - 1
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _build_signatures(
    entries: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return ``src, signature, size, remaining`` such that similar lists share a signature.

    ``remaining`` is an upper bound on the overlap of two lists if this is their first common
    signature. If their rarest common target is popular, so are all the others. Targets are then
    hashed into fewer groups than the required overlap, so by the pigeonhole principle two of the
    first common targets fall into the same group.
    """

    def min_overlap(shorter: Column) -> Column:
        return F.greatest(
            F.lit(min_shared), _ceil_fraction(2 * threshold / (1 + threshold), shorter)
        )

    def num_groups(shorter: Column) -> Column:
        max_groups = F.floor(min_overlap(shorter) / _SHARED_PER_GROUP)
        return F.greatest(F.lit(1), power_of_two_floor(max_groups))

    size = F.col("size")
    min_match_size = _ceil_fraction(threshold, F.col("size"))
    in_prefix = F.col("remaining") >= F.greatest(F.lit(min_shared), min_match_size)
    is_rare = F.col("popularity") <= _MOST_LISTS_OF_RARE
    singles = entries.filter(in_prefix & (is_rare | (min_overlap(min_match_size) < 2)))
    # The shorter list of a pair determines the number of groups, which is a power of two.
    min_log2, max_log2 = (
        F.length(F.bin(num_groups(n))) - 1 for n in (min_match_size, size)
    )
    pairs = (
        entries.filter(~is_rare)
        .withColumn("doublings", F.explode(F.sequence(min_log2, max_log2)))
        .withColumn("groups", F.expr("shiftleft(1L, doublings)"))
        .withColumn("remaining", F.col("remaining") + F.col("groups"))
        .filter(in_prefix)
        .groupBy("src", "size", "groups", F.pmod(F.xxhash64("dst"), "groups"))
        .agg(F.expr("collect_list(struct(dst, remaining)) AS mates"))
        .withColumn("first", F.explode("mates"))
        .withColumn("second", F.explode("mates"))
        .filter("first.remaining > second.remaining")
        .selectExpr(
            "src", "xxhash64(groups, first.dst, second.dst)", "size", "second.remaining"
        )
    )
    return singles.selectExpr("src", "dst AS signature", "size", "remaining").union(
        pairs
    )


def _find_candidate_pairs(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return ``src, dst, size_sum`` for candidates sharing a signature, shorter list as ``src``."""
    # The overlap of two similar lists is at least this fraction of their combined size.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    # An even shorter prefix suffices when the other list is at least as long.
    in_short_prefix = _meets_ratio(F.col("remaining"), overlap_ratio, 2 * F.col("size"))
    shorter, longer = (
        df.toDF(
            side, "signature", f"{side}_size", f"{side}_remaining", f"{side}_parity"
        )
        for df, side in (
            (signatures.filter(in_short_prefix), "src"),
            (signatures, "dst"),
        )
    )
    size_sum = F.col("src_size") + F.col("dst_size")
    # Each differing parity bit implies a target that appears in only one of the lists.
    parity_bound = F.expr(
        "(src_size + dst_size - bit_count(src_parity ^ dst_parity)) DIV 2"
    )
    max_overlap = F.least("src_remaining", "dst_remaining", parity_bound)
    return (
        grid_join(longer, shorter, "signature", shorter.groupBy("signature").count())
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .filter(_meets_ratio(max_overlap, overlap_ratio, size_sum))
        .select("src", "dst", size_sum.alias("size_sum"))
        .distinct()
    )


def _matches(
    arcs: DataFrame, threshold: Fraction, min_shared: int, min_size: int
) -> DataFrame:
    """Return ``src, dst, shared, jaccard`` once per similar pair, in either order."""
    degrees = materialize(endpoint_degrees(arcs, ["in", "out"]), "degrees")
    hot_src = HotKeys.by_load(degrees, "out_degree")
    hot_dst = HotKeys.by_load(degrees, "in_degree")

    sizes = degrees.selectExpr("id AS src", "out_degree AS size")
    sized = hot_src.join(arcs, sizes.filter(F.col("size") >= min_size), "src")
    entries = hot_dst.join(
        sized, degrees.selectExpr("id AS dst", "in_degree AS popularity"), "dst"
    )
    ordered = with_position(entries, ["src"], ["popularity", "dst"], hot_src)
    ordered = ordered.filter("popularity > 1").withColumn(
        "remaining", F.expr("size - position + 1")
    )
    signatures = _build_signatures(
        materialize(ordered, "entries"), threshold, min_shared
    )
    parities = arcs.groupBy("src").agg(
        F.expr("bit_xor(shiftleft(1L, hash(dst))) AS parity")
    )
    signatures = materialize(hot_src.join(signatures, parities, "src"), "signatures")
    candidates = _find_candidate_pairs(signatures, threshold)

    overlap = F.col("shared")
    union_size = F.col("size_sum") - overlap
    return (
        shared_targets(materialize(candidates, "candidates"), arcs, sizes, hot_dst)
        .groupBy("src", "dst", "size_sum")
        .agg(F.count("*").alias("shared"))
        .filter((overlap >= min_shared) & _meets_ratio(overlap, threshold, union_size))
        .select("src", "dst", overlap, (overlap / union_size).alias("jaccard"))
    )


def _find_duplicate_lists(arcs: DataFrame, min_size: int) -> ScratchTable:
    """Return ``src, model, size`` for duplicate lists, identified by a 128-bit digest.

    ``model`` is the representative: the smallest id with the same digest.
    """
    digests = arcs.groupBy("src").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("dst")).alias("key"),
        F.bit_xor(F.xxhash64("dst", "dst")).alias("check"),
    )
    with ScratchTable(digests.filter(F.col("size") >= min_size), "digests") as lists:
        groups = lists.rows.groupBy("key", F.col("check").alias("model_check"))
        groups = groups.agg(F.min("src").alias("model"), F.count("*").alias("members"))
        lookup, hot_keys = HotKeys.with_table(
            groups.filter("members > 1"), "members", "key"
        )
        dups = hot_keys.join(lists.rows, lookup, "key").filter(
            "check = model_check AND src > model"
        )
        return ScratchTable(dups.select("src", "model", "size"), "twins")


def _expand_duplicate_matches(matches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Copy each representative's matches to its duplicates and pair up identical lists."""
    representatives = duplicates.groupBy("model", "size").count()
    pairs = matches.union(representatives.selectExpr("model", "model", "size", "1D"))
    for side in ("src", "dst"):
        pairs = materialize(pairs, "matches")
        duplicate_ids = duplicates.selectExpr(f"model AS {side}", "src AS twin")
        expanded = grid_join(
            pairs, duplicate_ids, side, representatives.select("model", "count")
        )
        pairs = pairs.unionByName(expanded.drop(side).withColumnRenamed("twin", side))
    return pairs.filter("jaccard < 1 OR src < dst")


def find_similar_lists(
    arcs: DataFrame, min_jaccard: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return ``id_a, id_b, shared, jaccard`` for all source pairs that meet the three thresholds.

    Args:
        arcs: Distinct ``src, dst`` rows; a source's adjacency list is its set of ``dst`` values.
        min_jaccard: Minimum Jaccard similarity (intersection over union), in (0, 1].
        min_shared: Minimum size of the intersection.
        min_size: Minimum size of each list.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    min_size = max(min_size, min_shared)
    arc_table = ScratchTable(arcs, "arcs")
    dups = _find_duplicate_lists(arc_table.rows, min_size)
    if dups.count:
        hot_src = HotKeys.of_table(arc_table, "src")
        deduped_arcs = hot_src.join(
            arc_table.rows, dups.rows.select("src"), "src", "left_anti"
        )
        arc_table = arc_table.replace_with(ScratchTable(deduped_arcs, "arcs"))
    matches = _matches(arc_table.rows, threshold, min_shared, min_size)
    return (
        _expand_duplicate_matches(matches, dups.rows) if dups.count else matches
    ).selectExpr(
        "least(src, dst) AS id_a", "greatest(src, dst) AS id_b", "shared", "jaccard"
    )

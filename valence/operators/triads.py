"""Directed triad analysis: how an edge's sign relates to its endpoints' edges with a third vertex.

Triangles are enumerated once and counted by the signs of their six possible edges. There are at
most 512 such patterns, and all statistics on order and direction are derived from that small table.
"""

from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.numeric import sum_if
from valence.functions.signs import sign_name
from valence.operators.degrees import SIGNED_KINDS, endpoint_degrees
from valence.operators.triangles import TriangleIndex
from valence.operators.views import to_directed_pairs, two_way_links
from valence.scratch import materialize

_SIGNS = {"friend": True, "foe": False}


def _encode_signs(forward: str, reverse: str) -> Column:
    """Encode a link's sign in each direction as a base-3 digit: 0 absent, 1 foe, 2 friend."""
    high, low = (
        F.coalesce(F.col(name).cast("int") + 1, F.lit(0)) for name in (forward, reverse)
    )
    return high * 3 + low


def _decode_sign(src: str, dst: str) -> Column:
    """Decode the sign from ``src`` to ``dst`` in triangle ``a, b, c``; null if there is no edge."""
    digit = f"{src}{dst} DIV 3" if src < dst else f"{dst}{src} % 3"
    return F.expr(f"CASE {digit} WHEN 1 THEN false WHEN 2 THEN true END")


def _ordered_triads(links: DataFrame) -> DataFrame:
    """Count ``triads`` by signs ``xy, yx, xz, ...`` over all orderings ``x, y, z`` of triangles."""
    orderings = [
        F.struct(
            *(
                _decode_sign(vertex[u], vertex[v]).alias(u + v)
                for u, v in permutations("xyz", 2)
            )
        )
        for vertex in (dict(zip("xyz", ordering)) for ordering in permutations("abc"))
    ]
    return (
        TriangleIndex(
            links, _encode_signs("ahead", "back"), _encode_signs("back", "ahead")
        )
        .fans()
        .groupBy("ab", "ac", "bc")
        .agg(F.sum("triangles").alias("triads"))
        .select(F.inline(F.array(*orderings)), "triads")
    )


def _two_step_paths(links: DataFrame) -> DataFrame:
    """Return partial counts ``xy, yz, paths``: in-degree times out-degree, minus round trips."""

    def path_struct(first: Column, second: Column, count: Column) -> Column:
        return F.struct(first.alias("xy"), second.alias("yz"), count.alias("paths"))

    degree_products = [
        path_struct(
            F.lit(_SIGNS[first]),
            F.lit(_SIGNS[second]),
            F.expr(f"{first}_in * {second}_out"),
        )
        for first, second in product(_SIGNS, _SIGNS)
    ]
    round_trip_corrections = [
        path_struct(F.col(first), F.col(second), F.lit(-1))
        for first, second in permutations(("ahead", "back"))
    ]
    return (
        endpoint_degrees(to_directed_pairs(links), SIGNED_KINDS)
        .select(F.inline(F.array(*degree_products)))
        .unionByName(links.dropna().select(F.inline(F.array(*round_trip_corrections))))
    )


def two_step_closure(edges: DataFrame) -> DataFrame:
    """Count directed two-step paths by their signs, and those closed by a friend or a foe edge.

    Paths are never enumerated: totals are products of degrees, and closures come from triangles.
    """
    links = materialize(two_way_links(edges), "links")
    return (
        _two_step_paths(links)
        .unionByName(_ordered_triads(links), allowMissingColumns=True)
        .groupBy(
            sign_name("xy").alias("first_sign"), sign_name("yz").alias("second_sign")
        )
        .agg(
            F.sum("paths").alias("path_count"),
            sum_if(F.col("xz"), "triads").alias("closed_friend"),
            sum_if(~F.col("xz"), "triads").alias("closed_foe"),
        )
        .filter(F.col("path_count") > 0)
    )


def _steps(prefix: str, forward: str, reverse: str) -> Column:
    """Explode a path step into one row per direction: sign, direction and whether status rises."""
    edge_structs = (
        F.struct(
            F.col(sign_col).alias(f"{prefix}_sign"),
            F.lit(direction).alias(f"{prefix}_direction"),
            (F.col(sign_col) == (direction == "along")).alias(f"{prefix}_rises"),
        )
        for sign_col, direction in ((forward, "along"), (reverse, "against"))
    )
    return F.inline(F.array(*edge_structs))


def balance_and_status(edges: DataFrame) -> DataFrame:
    """Return the friend share and balance and status theory predictions for 16 triad contexts.

    A context is a two-step path from an edge's source through a third vertex to its target. Each
    step has a sign and points ``along`` the path or ``against`` it. Balance theory predicts friend
    when the signs agree. Status theory treats a friend edge as pointing to higher status and a foe
    edge to lower, and predicts a sign only if status moves the same way on both steps (Leskovec,
    Huttenlocher and Kleinberg, 2010).
    """
    contexts = (
        _ordered_triads(materialize(two_way_links(edges), "links"))
        .select("*", _steps("first", "xy", "yx"))
        .select("*", _steps("second", "yz", "zy"))
        .dropna(subset=["xz", "first_sign", "second_sign"])
        .withColumn("balance", F.expr("first_sign = second_sign"))
        .withColumn(
            "status", F.expr("IF(first_rises = second_rises, first_rises, NULL)")
        )
    )
    return contexts.groupBy(
        sign_name("first_sign").alias("first_sign"),
        "first_direction",
        sign_name("second_sign").alias("second_sign"),
        "second_direction",
        sign_name("balance").alias("balance_expects"),
        sign_name("status").alias("status_expects"),
    ).agg(
        F.sum("triads").alias("triad_count"),
        (sum_if(F.col("xz"), "triads") / F.sum("triads")).alias("friend_share"),
    )

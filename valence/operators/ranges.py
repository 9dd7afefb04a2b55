"""Batched range min/max queries over ranges that may be long and may overlap.

Points are pre-aggregated into cells of 1, 32, 1024, ... positions, and 32 cells form a block. At
each level, the part of a range between its two boundary blocks is covered by cells of the next
level. A range therefore reads two blocks per level, and one equi-join answers all queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.operators.skew import HotKeys

_BLOCK_BITS = 5
_BLOCK_KEY = ["line", "shift", "block"]


def query_range_min_max(
    points: DataFrame, ranges: DataFrame, max_position: int
) -> DataFrame:
    """Return ``id, low, high``: the minimum ``low`` and maximum ``high`` of each range's points.

    Args:
        points: ``line, place, low, high``, with ``place`` from 0 to ``max_position``.
        ranges: ``id, line, first, last``, with inclusive bounds. Ranges without points are omitted.
    """
    shifts = range(0, max_position.bit_length() + 1, _BLOCK_BITS)
    shift = F.explode(F.lit(list(shifts)))
    min_max_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    blocks = (
        points.withColumn("shift", shift)
        .groupBy("line", "shift", F.expr("place >> shift AS cell"))
        .agg(*min_max_aggs)
        .groupBy("line", "shift", F.shiftright("cell", _BLOCK_BITS).alias("block"))
        .agg(F.collect_list(F.struct("cell", "low", "high")).alias("cells"))
    )
    boundary_blocks = F.array(
        *(F.shiftright(bound, _BLOCK_BITS) for bound in ("first", "last"))
    )
    probes = (
        ranges.withColumn("shift", shift)
        .withColumn("first", F.expr("((first - 1) >> shift) + 1"))
        .withColumn("last", F.expr("((last + 1) >> shift) - 1"))
        .filter("first <= last")
        .withColumn("block", F.explode(F.array_distinct(boundary_blocks)))
    )
    return (
        HotKeys.of_groups(probes, *_BLOCK_KEY)
        .join(probes, blocks, _BLOCK_KEY)
        .select("id", "first", "last", F.inline("cells"))
        .filter("cell BETWEEN first AND last")
        .groupBy("id")
        .agg(*min_max_aggs)
    )

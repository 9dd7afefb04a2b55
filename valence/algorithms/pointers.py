"""Resolve pointer chains to their roots in a logarithmic number of steps.

Pointer jumping replaces each pointer with that of its target, doubling its stride (Wyllie, 1979).
On a large table, pointers stop at *rulers*, a small random sample of ids reached within a few
jumps. Only the rulers are then resolved recursively, as a much smaller instance of the same
problem, so the total work stays nearly linear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.operators.lookup import can_broadcast, prefilter_by_keys
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable

_IDS_PER_RULER = 64
_HOPS_PER_BROADCAST = 7


def _as_jump_targets(pointers: DataFrame) -> DataFrame:
    next_columns = [f"{name} AS next_{name}" for name in ("top", "distance", "open")]
    return pointers.selectExpr("id AS top", *next_columns)


def _advance_to_targets(joined: DataFrame, columns: list[str]) -> DataFrame:
    can_advance = "open AND next_top IS NOT NULL"
    update_exprs = {
        "top": f"IF({can_advance}, next_top, top) AS top",
        "distance": f"distance + IF({can_advance}, next_distance, 0) AS distance",
        "open": f"{can_advance} AND next_open AS open",
    }
    return joined.selectExpr(*(update_exprs.get(name, name) for name in columns))


def _jump_pointers(pointers: DataFrame, count: int, active_count: int) -> DataFrame:
    targets = _as_jump_targets(pointers)
    if can_broadcast(pointers.sparkSession, count):
        for _ in range(_HOPS_PER_BROADCAST):
            joined = pointers.join(F.broadcast(targets), "top", "left")
            pointers = _advance_to_targets(joined, pointers.columns)
        return pointers
    active = pointers.filter("open")
    if 2 * active_count < count:
        targets = prefilter_by_keys(targets, active.select("top"), active_count)
    joined = HotKeys.of_groups(active, "top").join(active, targets, "top", "left")
    return _advance_to_targets(joined, pointers.columns).union(
        pointers.filter("NOT open")
    )


def follow_pointers(pointers: DataFrame, seed: int = 0) -> ScratchTable:
    """Return the ``id, top, distance`` rows with each ``top`` resolved to the root of its chain.

    The input must have one row per ``id`` and no cycles. A chain ends at a ``top`` with no row of
    its own. Distances are summed along each chain, and other columns are unchanged.
    """

    def is_ruler(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column) % _IDS_PER_RULER == 0

    state = ScratchTable(
        pointers.withColumn("open", F.lit(True)), "pointers", open=F.count("*")
    )
    use_rulers = not can_broadcast(pointers.sparkSession, state.count)
    rows = state.rows.withColumn("open", ~is_ruler("top")) if use_rulers else state.rows
    while state.metrics["open"]:
        jumped = _jump_pointers(rows, state.count, state.metrics["open"])
        state = state.replace_with(
            ScratchTable(jumped, "pointers", open=F.count_if("open"))
        )
        rows = state.rows
    if not use_rulers:
        return state
    rulers = rows.filter(is_ruler("id")).select("id", "top", "distance")
    with state, follow_pointers(rulers, seed + 1) as resolved_rulers:
        pending = rows.filter(is_ruler("top")).withColumn("open", F.lit(True))
        hot_keys = HotKeys.of_groups(pending, "top", at_most=state.count)
        joined = hot_keys.join(
            pending, _as_jump_targets(resolved_rulers.rows), "top", "left"
        )
        resolved = rows.filter(~is_ruler("top"))
        return ScratchTable(
            _advance_to_targets(joined, rows.columns).union(resolved), "pointers"
        )

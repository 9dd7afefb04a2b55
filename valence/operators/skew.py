"""Salted joins for data that is skewed towards a few hot keys.

The rows of a hot key are hashed into slices (salt buckets), and the matching rows on the other side
are replicated to each slice. Results equal those of an unsalted join. Salts depend only on the
data, so task retries are deterministic. Adaptive skew join handling still applies, but it does not
take effect when a join side is cached or aggregated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, inf, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from valence.scratch import ScratchTable

SLICE_ROWS_SETTING = "spark.valence.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000
_SAMPLES_PER_SLICE = 200

# A key with less than this fraction of all hot rows cannot skew a shuffle of even 100,000
# partitions. At most two million keys can exceed it, so the hot key table is safe to broadcast.
_NEGLIGIBLE_FRACTION = 1 / 2_000_000
# Bounds the replication factor of the other join side.
_SLICES_PER_PARTITION = 8
# Producing a match costs far less than shuffling a row, so a slice may yield this many per row.
MATCHES_PER_ROW = 100

SALT_COLUMN = "_slice"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to detect hot keys."""
    return min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(spark))


def _get_max_slices(spark: SparkSession) -> int:
    """Return the slice count that fills all shuffle partitions evenly; more would not help."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return _SLICES_PER_PARTITION * int(
        initial or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _max_slices_per_key(slice_counts: DataFrame) -> DataFrame:
    return slice_counts.groupBy("key").agg(F.max("slices").alias("slices"))


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The hot values of an integer key; ``table`` holds ``key, slices``, or is ``None`` if empty.

    A composite key is hot if all its components are, since a pair of vertices cannot occur
    more often than either vertex. ``slice_total`` is the approximate total number of slices.
    """

    table: DataFrame | None = None
    slice_total: int = 0

    @classmethod
    def by_load(
        cls,
        loads: DataFrame,
        load: Column | str,
        keys: Sequence[str] = ("id",),
        *,
        at_most: float = inf,
    ) -> "HotKeys":
        """Detect hot keys from precomputed per-key row counts, such as degrees.

        Skips the scan if ``at_most``, a known upper bound on the load, rules out any hot key.
        """
        threshold = get_slice_rows(loads.sparkSession)
        if at_most <= threshold:
            return cls()
        hot_loads = (
            loads.select(load, *keys)
            .toDF("load", *keys)
            .filter(F.col("load") > threshold)
        )
        hot = ScratchTable(
            hot_loads, "hot-keys", total=F.sum(F.col("load").cast("double"))
        )
        if not hot.count:
            hot.discard()
            return cls()
        total = hot.metrics["total"]
        slice_size = max(threshold, total / _get_max_slices(loads.sparkSession))
        table = hot.rows.filter(F.col("load") > total * _NEGLIGIBLE_FRACTION).select(
            F.explode(F.array(*keys)).alias("key"),
            F.greatest(F.ceil(F.col("load") / slice_size), F.lit(2)).alias("slices"),
        )
        return cls(
            _max_slices_per_key(table) if len(keys) > 1 else table,
            ceil(total / slice_size),
        )

    @classmethod
    def with_table(
        cls, loads: DataFrame, load: Column | str, key: str = "id"
    ) -> tuple[DataFrame, "HotKeys"]:
        """Materialize ``loads`` and return it with its hot keys, rescanning only if it has any."""
        table = ScratchTable(loads, "loads", peak=F.max(load))
        return table.rows, cls.by_load(
            table.rows, load, [key], at_most=table.metrics["peak"] or 0
        )

    @classmethod
    def of_groups(cls, df: DataFrame, *keys: str, at_most: float = inf) -> "HotKeys":
        """Detect hot keys by estimating the row count of each combination of ``keys``.

        A small sample is enough to detect hot keys and avoids a full shuffle. The estimate affects
        only how rows are distributed across tasks, never which rows are processed.
        """
        fraction = get_sample_fraction(df.sparkSession)
        sample_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
        return cls.by_load(
            sample_counts, F.col("count") / fraction, keys, at_most=at_most
        )

    @classmethod
    def of_table(cls, table: ScratchTable, *keys: str) -> "HotKeys":
        """Like :meth:`of_groups`, but skip the scan if the table is too small to have a hot key."""
        return cls.of_groups(table.rows, *keys, at_most=table.count)

    @classmethod
    def of_ends(cls, pairs: DataFrame) -> "HotKeys":
        """Detect hot vertices by estimating how often each appears as ``src`` or ``dst``."""
        return cls.of_groups(
            pairs.select(F.explode(F.array("src", "dst")).alias("id")), "id"
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def __or__(self, other: "HotKeys") -> "HotKeys":
        if not (self and other):
            return self or other
        merged = _max_slices_per_key(self.table.union(other.table))
        return HotKeys(merged, self.slice_total + other.slice_total)

    def _with_slice_count(
        self, df: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        """Add column ``name`` with the slice count of each row's key (1 unless the key is hot)."""
        if not self:
            return df.withColumn(name, F.lit(1).cast("long"))
        tmp_cols, counts = [], []
        for index, key in enumerate(keys):
            tmp_cols += [f"_hot_key{index}", f"_hot_slices{index}"]
            hot = F.broadcast(self.table.toDF(*tmp_cols[-2:]))
            df = df.join(hot, F.col(key) == F.col(tmp_cols[-2]), "left")
            counts.append(F.coalesce(tmp_cols[-1], F.lit(1)))
        return df.withColumn(
            name, F.least(*counts) if len(keys) > 1 else counts[0]
        ).drop(*tmp_cols)

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys (one slice) and rows with hot keys."""
        counted = self._with_slice_count(df, keys, SALT_COLUMN)
        is_hot = F.col(SALT_COLUMN) > 1
        return counted.filter(~is_hot).drop(SALT_COLUMN), counted.filter(is_hot).drop(
            SALT_COLUMN
        )

    def gather(
        self, df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by ``key`` so that aggregations that all group by it share one shuffle.

        Rows with hot keys are aggregated without this repartitioning, so ``df`` may be read twice.
        """
        if not self:
            return aggregate(df.repartition(key))
        non_hot, hot = self.split(df, [key])
        return aggregate(non_hot.repartition(key)).union(aggregate(hot))

    def deal(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_col: str = SALT_COLUMN,
        copies: bool = False,
    ) -> DataFrame:
        """Salt each row, assigning it to one slice of its key by hashing its integer columns.

        With ``copies``, the input partition id is also hashed, to spread out duplicate rows.
        """
        hash_cols = [
            F.col(f.name) for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        if copies:
            hash_cols.append(F.spark_partition_id())
        counted = self._with_slice_count(df, keys, salt_col)
        return counted.withColumn(
            salt_col, F.pmod(F.xxhash64(*hash_cols), F.col(salt_col))
        )

    def copy(
        self, df: DataFrame, keys: Sequence[str], salt_col: str = SALT_COLUMN
    ) -> DataFrame:
        """Replicate each row once for each slice of its key."""
        counted = self._with_slice_count(df, keys, salt_col)
        return counted.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        *,
        copies: bool = False,
    ) -> DataFrame:
        """Join a skewed ``df`` to a ``lookup`` with few rows per key (inner or any left join)."""
        keys = [on] if isinstance(on, str) else list(on)
        if not self:
            return df.join(lookup, keys, how)
        salted = self.deal(df, keys, copies=copies)
        return salted.join(self.copy(lookup, keys), [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def join_ends(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        how: str = "inner",
        *,
        copies: bool = False,
    ) -> DataFrame:
        """Join a per-vertex table to both edge endpoints, as columns ``src_*`` and ``dst_*``."""
        for side in ("src", "dst"):
            columns = [
                side if name == "id" else f"{side}_{name}" for name in vertices.columns
            ]
            edges = self.join(edges, vertices.toDF(*columns), side, how, copies=copies)
        return edges


def _plan_join_grid(sizes: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Compute slice counts for both join sides from each ``key``'s ``left`` and ``right`` counts.

    Each grid cell is bounded in both input rows and matches. Square cells minimize replication.
    """
    row_limit = get_slice_rows(sizes.sparkSession)
    max_slices = _get_max_slices(sizes.sparkSession)
    square_side = isqrt(row_limit * MATCHES_PER_ROW)

    def num_slices(side: str, other: str) -> Column:
        row_cost = F.greatest(
            F.least(other, F.lit(square_side)) / MATCHES_PER_ROW, F.lit(1)
        )
        return F.least(
            F.ceil(F.col(side) * row_cost / row_limit), F.lit(max_slices)
        ).alias(side)

    num_cells = F.col("left") * F.col("right")
    slice_counts = sizes.select(
        "key", num_slices("left", "right"), num_slices("right", "left")
    )
    hot = ScratchTable(
        slice_counts.filter(num_cells > 1), "hot-keys", cells=F.sum(num_cells)
    )
    if not hot.count:
        hot.discard()
        return HotKeys(), HotKeys()
    skewed = hot.rows.filter(num_cells > hot.metrics["cells"] * _NEGLIGIBLE_FRACTION)
    left, right = (
        skewed.select("key", F.col(side).alias("slices")) for side in ("left", "right")
    )
    return HotKeys(left), HotKeys(right)


def grid_join(
    left: DataFrame, right: DataFrame, on: str, right_sizes: DataFrame
) -> DataFrame:
    """Inner join on a key that may be skewed on either or both sides. Reads ``left`` twice.

    Each side is salted and then replicated across the other side's slices, so the matches of one
    key are spread over a grid of cells. ``right_sizes`` holds each key's row count in ``right``.
    """
    left_sizes = left.groupBy(on).count().toDF("key", "left")
    left_hot, right_hot = _plan_join_grid(
        left_sizes.join(right_sizes.toDF("key", "right"), "key")
    )
    if not left_hot and not right_hot:
        return left.join(right, on)
    salt_cols = left_salt, right_salt = "_grid_row", "_grid_column"
    left = right_hot.copy(left_hot.deal(left, [on], left_salt), [on], right_salt)
    right = left_hot.copy(right_hot.deal(right, [on], right_salt), [on], left_salt)
    # Spark's size estimates ignore the replication, so hint a merge join to prevent a broadcast.
    return left.join(right.hint("merge"), [on, *salt_cols]).drop(*salt_cols)

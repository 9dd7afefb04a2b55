"""Running totals over groups of any size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.scratch import ScratchTable


@contextmanager
def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> Iterator[DataFrame]:
    """Yield ``rows`` with the inclusive cumulative sum of ``value`` per group in column ``name``.

    The rows are range-partitioned so that a large group is spread over many tasks. Each partition
    is then summed independently, starting from an extra offset row that holds the group's total
    over preceding partitions. The result is backed by a scratch table that is deleted when the
    ``with`` block exits.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the rows to keep partition assignments stable.
    with ScratchTable(partitioned_df, "ranges") as ranges:
        preceding_window = Window.partitionBy(*keys).orderBy("_range")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = (
            ranges.rows.groupBy(*keys, "_range")
            .agg(F.sum(value).alias(value))
            .withColumns(
                {value: F.sum(value).over(preceding_window), "_is_row": F.lit(False)}
            )
        )
        cumulative_window = Window.partitionBy(*keys, "_range").orderBy(
            "_is_row", *order
        )
        cumulative_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        yield (
            ranges.rows.withColumn("_is_row", F.lit(True))
            .unionByName(offsets_df, allowMissingColumns=True)
            .withColumn(name, F.sum(value).over(cumulative_window))
            .filter("_is_row")
            .drop("_is_row", "_range")
        )

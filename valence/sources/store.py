"""Parquet tables that are updated in numbered batches, each applied exactly once.

Each batch is a folder and is committed only once Spark writes its ``_SUCCESS`` marker. Interrupted
writes are therefore invisible to readers and redone on retry, while committed batches are never
rewritten. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valence.folders import Folder
from valence.operators.lookup import semi_join
from valence.operators.skew import get_slice_rows
from valence.scratch import ScratchTable

# Batch ID of a table's initial load.
INITIAL_BATCH = -1

# One task sorts a whole bucket: two million rows with the default slice size.
_SLICES_PER_BUCKET = 40

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchFolders:
    """A directory of numbered batch folders with idempotent writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self.path = path

    def folder(self, batch_id: int) -> str:
        """Return the folder path for ``batch_id``."""
        return f"{self.path}/batch={batch_id}"

    def is_complete(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._root.holds(f"batch={batch_id}/_SUCCESS")

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below ``before``."""
        names = [name for name in self._root.entries() if name.startswith("batch=")]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [
            n
            for n in batch_ids
            if (before is None or n < before) and self.is_complete(n)
        ]

    def write(self, batch_id: int, writer: DataFrameWriter) -> None:
        """Save a batch using ``writer``, unless that batch is already committed."""
        if not self.is_complete(batch_id):
            batch_writer = writer.options(**_SUCCESS_MARKER_OPTIONS)
            batch_writer.save(
                self.folder(batch_id), mode="overwrite", partitionOverwriteMode="static"
            )


class BatchLog(BatchFolders):
    """An append-only table. Other tools can read its folder as Parquet partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._spark = spark
        self.schema = StructType.fromDDL(schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as ``batch_id``, unless that batch is already committed."""
        self.write(batch_id, df.to(self.schema).write.format("parquet"))

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(null_cols).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        df = self.read_numbered(self.batches() if batch_ids is None else batch_ids)
        return df.select(self.schema.names)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch."""
        return self.read(self.batches(before)[-1:])


class BucketedLog(BatchLog):
    """A log of large batches, each stored as a Spark table bucketed and sorted by ``keys``.

    A join on those keys shuffles only the other side. A batch is registered in the catalog only
    while a read or write is planned, so no catalog entries are left behind.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def _buckets(self, batch_id: int) -> int | None:
        """Return a committed batch's bucket count, parsed from its data folder name."""
        folder = Folder(self._spark, self.folder(batch_id))
        committed = (
            name for name in folder.entries() if folder.holds(f"{name}/_SUCCESS")
        )
        return next((int(name.removeprefix("buckets=")) for name in committed), None)

    def _location(self, batch_id: int, count: int) -> str:
        return Folder(self._spark, f"{self.folder(batch_id)}/buckets={count}").uri()

    def _bucket(self, count: int) -> Column:
        key_cols = (F.col(key).cast(self.schema[key].dataType) for key in self._keys)
        return F.pmod(F.hash(*key_cols), F.lit(count))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        name = f"valence_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete its files.
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def is_complete(self, batch_id: int) -> bool:
        return self._buckets(batch_id) is not None

    def append(self, batch_id: int, df: DataFrame, row_count: int = 0) -> None:
        """Write ``df`` with one bucket per shuffle partition, or more for a large ``row_count``."""
        if self.is_complete(batch_id):
            return
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            num_partitions,
            ceil(row_count / (_SLICES_PER_BUCKET * get_slice_rows(self._spark))),
        )
        partitioned_df = df.to(self.schema).repartition(num_buckets, *self._keys)
        writer = partitioned_df.withColumn(
            "bucket", self._bucket(num_buckets)
        ).write.options(**_SUCCESS_MARKER_OPTIONS)
        with self._table_name() as name:
            bucketed_writer = writer.bucketBy(num_buckets, self._keys).sortBy(
                self._keys
            )
            bucketed_writer.saveAsTable(
                name, "parquet", "overwrite", path=self._location(batch_id, num_buckets)
            )

    def read_numbered(
        self, batch_ids: Sequence[int], near: DataFrame | None = None
    ) -> DataFrame:
        """Read at most one batch, optionally pruned to the buckets of the keys in ``near``."""
        if not batch_ids:
            return super().read_numbered(batch_ids)
        (batch_id,) = batch_ids
        num_buckets = self._buckets(batch_id)
        keys_sql = ", ".join(self._keys)
        escaped_path = (
            self._location(batch_id, num_buckets)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}, bucket INT) USING parquet "
                f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            df = self._spark.table(name)
        if near is not None:
            bucket_ids = near.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
            df = df.filter(F.col("bucket").isin(bucket_ids))
        return df.select(
            *self.schema.names, F.lit(batch_id).cast("long").alias("batch")
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each batch writes only the changed rows, and reads return the latest version of each key.
    After ``compact_after`` batches, updates are compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._snapshots = BucketedLog(spark, f"{path}/snapshots", schema, keys)
        self._updates = BatchLog(spark, f"{path}/updates", f"{schema}, deleted boolean")
        self._keys = list(keys)
        self._compact_after = compact_after

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if it does not exist. A table may also start empty."""
        self._snapshots.append(INITIAL_BATCH, df)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has been applied to the table."""
        return self._updates.is_complete(batch_id)

    def batches(self) -> list[int]:
        """Return the applied batch IDs in ascending order."""
        return self._updates.batches()

    def upsert(
        self, batch_id: int, df: DataFrame, delete: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), deleting keys whose row matches ``delete``.

        Batch IDs must be increasing. Replaying a committed batch is a no-op.
        """
        applied_ids = self._updates.batches()
        if batch_id in applied_ids:
            return
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(f"Batch {batch_id} cannot follow batch {applied_ids[-1]}")
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        self._updates.append(batch_id, df.withColumn("deleted", is_deleted))
        if len(self._layers(None)[1]) >= self._compact_after:
            self._snapshots.append(batch_id, self.read())

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Add ``increments_df`` (one row per key) to the non-key columns, which start at 0."""
        if self.has_applied(batch_id):
            return
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self._keys
        ]
        with ScratchTable(increments_df, "increments") as increments:
            combined_df = self.look_up(increments, *self._keys).unionByName(
                increments.rows
            )
            self.upsert(batch_id, combined_df.groupBy(*self._keys).agg(*sum_exprs))

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        update_ids = self._updates.batches(before)
        return snapshot_ids, [
            n for n in update_ids if not snapshot_ids or n > snapshot_ids[0]
        ]

    def _read_layers(
        self, before: int | None, near: DataFrame | None
    ) -> list[DataFrame]:
        snapshot_ids, update_ids = self._layers(before)
        snapshot_df = self._snapshots.read_numbered(snapshot_ids, near).withColumn(
            "deleted", F.lit(False)
        )
        return [snapshot_df, self._updates.read_numbered(update_ids)]

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally bucket-pruned by ``near``, and all later updates."""
        return DataFrame.unionByName(*self._read_layers(before, near))

    def _latest(self, versions_df: DataFrame, before: int | None) -> DataFrame:
        columns = self._snapshots.schema.names
        if not self._layers(before)[1]:
            return versions_df.select(columns)
        value_cols = [name for name in (*columns, "deleted") if name not in self._keys]
        return (
            versions_df.groupBy(*self._keys)
            .agg(
                *(F.expr(f"max_by(`{name}`, batch) AS `{name}`") for name in value_cols)
            )
            .filter("NOT deleted")
            .select(columns)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state just prior to batch ``before``."""
        return self._latest(self.versions(before), before)

    def look_up(
        self, lookup_keys: ScratchTable, *on: str, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return only rows matching ``lookup_keys`` on key columns ``on``.

        The snapshot is never shuffled. If there are too few lookup keys to cover all its buckets,
        the unneeded buckets are pruned.
        """
        keys_df = lookup_keys.rows.select(*on)
        should_prune = lookup_keys.count < int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        layers = self._read_layers(before, keys_df if should_prune else None)
        snapshot_df, updates_df = (
            semi_join(layer, keys_df, lookup_keys.count) for layer in layers
        )
        return self._latest(snapshot_df.unionByName(updates_df), before)

    def upserted_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return self._updates.read([batch_id]).filter("NOT deleted").drop("deleted")

"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike a checkpointed RDD it also tells the
optimizer its true size, supports column pruning and can be removed once a loop has moved on.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from valence.folders import Folder
from valence.session import derive_session

# Set by scratch_session so that all of the session's scratch data shares one root directory.
_SCRATCH_ROOT_CONF_KEY = "spark.valence.scratchFolder"


def get_application_folder(spark: SparkSession) -> str:
    """Return the application's scratch root under the checkpoint dir, or the warehouse if unset."""
    sc = spark.sparkContext
    app_dir_name = f"valence-{sc.applicationId}"
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/{app_dir_name}"
    warehouse_path = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch/{app_dir_name}"
    )
    # In local mode the warehouse defaults to the working directory, which may be read-only.
    if (
        sc.master.partition("[")[0] == "local"
        and not Folder(spark, warehouse_path).create()
    ):
        return f"file://{tempfile.gettempdir()}/{app_dir_name}"
    return warehouse_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root of the session or application."""
    scratch_root = spark.conf.get(
        _SCRATCH_ROOT_CONF_KEY, None
    ) or get_application_folder(spark)
    return f"{scratch_root}/{label}-{uuid.uuid4().hex}"


class _ManagedFolder(Folder):
    """A new scratch directory. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))

    def remove(self) -> None:
        self._files.delete(self._location, True)


@contextmanager
def scratch_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session whose scratch data is deleted when the ``with`` block exits.

    Results are lazy and may depend on scratch tables, so write them out inside the block.
    """
    folder = _ManagedFolder(spark, "run")
    try:
        yield derive_session(spark, {_SCRATCH_ROOT_CONF_KEY: folder.path})
    finally:
        folder.remove()


class ScratchTable:
    """A DataFrame materialized as Parquet in its own scratch directory.

    ``count`` and the aggregates passed as keyword arguments (exposed as ``metrics``) are observed
    during the write, so an iterative job can check for convergence without a second pass. When used
    as a context manager, the table is deleted on exit.
    """

    def __init__(self, df: DataFrame, label: str, **metrics: Column):
        self._folder = _ManagedFolder(df.sparkSession, label)
        self._schema = df.schema
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = df.observe(
            observation, F.expr("count(*) AS _count"), *metric_cols
        )
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self._folder.path)
        self.metrics = observation.get
        self.count: int = self.metrics.pop("_count")
        self.rows = self.read_in(df.sparkSession)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in the given session, so that queries use that session's settings."""
        return ScratchTable.read_all(spark, [self])

    def discard(self) -> None:
        """Delete the table's directory. ``rows`` must not be used afterwards."""
        self._folder.remove()

    def replace_with(self, new_table: "ScratchTable") -> "ScratchTable":
        """Delete this table and return ``new_table``, which was computed from it."""
        self.discard()
        return new_table

    @staticmethod
    def read_all(spark: SparkSession, tables: Sequence["ScratchTable"]) -> DataFrame:
        """Read multiple tables with the same schema in a single scan."""
        paths = [table._folder.path for table in tables]
        return spark.read.schema(tables[0]._schema).parquet(*paths)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so later steps do not recompute it."""
    return ScratchTable(df, label).rows

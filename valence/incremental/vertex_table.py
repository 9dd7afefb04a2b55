"""A persisted, append-only vertex table that supports inserting missing ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.scratch import ScratchTable
from valence.sources.store import INITIAL_BATCH, BatchLog


class VertexTable:
    """A table with one row per ``id``; ``added`` flags ids inserted after the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, "id long, added boolean")

    def create(self, vertices: DataFrame) -> None:
        """Write the distinct vertex ids, unless the table already exists."""
        if not self._log.batches():
            self._log.append(
                INITIAL_BATCH, vertices.distinct().withColumn("added", F.lit(False))
            )

    def insert_missing(self, ids: DataFrame) -> int:
        """Append the ids not already in the table and return the number inserted."""
        new_ids = ids.distinct().join(self.read(), "id", "left_anti")
        with ScratchTable(new_ids, "missing-ids") as missing:
            if missing.count:
                batch_id = max(self._log.batches(), default=INITIAL_BATCH) + 1
                self._log.append(
                    batch_id, missing.rows.withColumn("added", F.lit(True))
                )
        return missing.count

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._log.read()

"""Base classes for streaming jobs with a job folder, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valence.session import session_settings

# State grows with the feed, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes to
    :mod:`valence.sources.store` tables are idempotent per batch, so no data is lost or duplicated.
    """

    output_mode = "append"
    # Whether to fully materialize and cache each micro-batch before calling write_batch.
    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the output of one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def _write_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("overwrite").save()
            self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Args:
            stream_df: A streaming DataFrame from any replayable source.
            every: A trigger interval such as ``"1 minute"``. If omitted, the query processes all
                available data and then stops.
            state_partitions: Number of state store partitions, fixed at the first start. Defaults
                to the shuffle partition count.
        """
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        settings["spark.sql.session.timeZone"] = "UTC"
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, settings):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(
                    self._write_cached if self.caches_batches else self.write_batch
                )
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


class EventTimeJob(StreamJob):
    """A stateful job that tracks previously seen changes in Spark's state store.

    By default, all late changes are accepted and state is never evicted. ``max_lateness`` sets a
    watermark delay such as ``"60 days"``: state expires, and changes that lag the latest event
    time by more than the delay are ignored.
    """

    output_mode = "update"
    # A batch must be computed to commit its state, even if its output has already been written.
    caches_batches = True

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness

    def watermarked(self, changes_df: DataFrame) -> DataFrame:
        """Apply a watermark on ``changed_at`` if ``max_lateness`` is set."""
        if self._max_lateness is None:
            return changes_df
        return changes_df.withWatermark("changed_at", self._max_lateness)

    def delivered_once(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate changes. Duplicates share an event time; keying on it lets state expire."""
        return deduplicate_stream(self.watermarked(changes_df))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle, so a
    heavily duplicated row does not skew a single task. Requires the ``update`` output mode.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

"""Jobs that aggregate the change feed by event time. Late changes update published rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valence.functions.dates import period_number, seconds_between, utc_date
from valence.operators.changes import FOE, FRIEND, REMOVE, filter_valid_changes
from valence.operators.rankings import leaders
from valence.scratch import ScratchTable
from valence.sources.store import KeyedTable
from valence.streaming.job import EventTimeJob, deduplicate_stream

_LATE_AFTER_SECONDS = 3_600


class HourlyActivity(EventTimeJob):
    """Counts friend marks, foe marks, removals and late arrivals per UTC hour."""

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder, max_lateness)
        counts_ddl = (
            "friend_marks long, foe_marks long, removals long, late_changes long"
        )
        self._hours = KeyedTable(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp, {counts_ddl}",
            ["hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.delivered_once(filter_valid_changes(stream_df).drop("src", "dst"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = seconds_between("changed_at", "received_at") > _LATE_AFTER_SECONDS
        counts_df = batch_df.groupBy(
            F.date_trunc("hour", "changed_at").alias("hour_start")
        ).agg(
            F.count_if(F.col("mark") == FRIEND).alias("friend_marks"),
            F.count_if(F.col("mark") == FOE).alias("foe_marks"),
            F.count_if(F.col("mark") == REMOVE).alias("removals"),
            F.count_if(is_late).alias("late_changes"),
        )
        self._hours.add(batch_id, counts_df)

    def result(self) -> DataFrame:
        return self._hours.read()


class DailyLeaders(EventTimeJob):
    """Tracks the source with the most distinct targets per UTC day and mark."""

    _KEYS = ("change_date", "mark")

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder, max_lateness)
        schema = "change_date date, mark string, id long, target_count long"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["id", *self._KEYS]
        )
        self._leaders = KeyedTable(spark, f"{folder}/leaders", schema, self._KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        marks_df = self.watermarked(filter_valid_changes(stream_df, (FRIEND, FOE)))
        return deduplicate_stream(
            marks_df.select(F.window("changed_at", "1 day"), "mark", "src", "dst")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(
            utc_date("window.start"), "mark", "src"
        ).count()
        self._counts.add(
            batch_id, increments_df.toDF(*self._KEYS, "id", "target_count")
        )
        # Counts only increase, so the leader is the previous one or a source updated in this batch.
        updated_df = self._counts.upserted_in(batch_id)
        updated_keys_df = updated_df.select(*self._KEYS).distinct()
        prev_leaders_df = self._leaders.read(before=batch_id).join(
            updated_keys_df, list(self._KEYS), "left_semi"
        )
        self._leaders.upsert(
            batch_id,
            leaders(
                prev_leaders_df.unionByName(updated_df), self._KEYS, "target_count"
            ),
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class UserSessions(EventTimeJob):
    """Sessionizes each source's changes, splitting on inactivity longer than ``gap_seconds``.

    Spark's session windows emit a session only after the watermark closes it. This job also emits
    open sessions, and a late change may merge two of them. To limit skew from high-volume sources,
    each batch is pre-aggregated to one interval per source and ``gap_seconds`` period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 1_800,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder, max_lateness)
        self._gap_seconds = gap_seconds
        counts_ddl = "change_count long, foe_marks long"
        schema = f"src long, first_at timestamp, last_at timestamp, {counts_ddl}"
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", schema, ["src", "first_at"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.delivered_once(filter_valid_changes(stream_df)).select(
            "src", "changed_at", "mark"
        )

    def _spans(self, changes_df: DataFrame) -> DataFrame:
        period = period_number("changed_at", self._gap_seconds).alias("period")
        return (
            changes_df.groupBy("src", period)
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
                F.count("*").alias("change_count"),
                F.count_if(F.col("mark") == FOE).alias("foe_marks"),
            )
            .drop("period")
        )

    def _with_session_start(self, spans_df: DataFrame) -> DataFrame:
        src_window = Window.partitionBy("src").orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            src_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = seconds_between(prev_max_end, "first_at") <= self._gap_seconds
        boundaries_df = spans_df.withColumn(
            "opened", F.when(is_within_gap, None).otherwise(F.col("first_at"))
        )
        return boundaries_df.withColumn(
            "session_start", F.max("opened").over(src_window)
        )

    def _revisions(self, existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        """Return new or extended sessions (``is_new``) and the existing ones merged into them."""
        sessionized_df = self._with_session_start(
            existing_df.withColumn("is_new", F.lit(False)).unionByName(
                spans_df.withColumn("is_new", F.lit(True))
            )
        )
        upserts_df = (
            sessionized_df.groupBy("src", F.col("session_start").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("change_count").alias("change_count"),
                F.sum("foe_marks").alias("foe_marks"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        deletes_df = sessionized_df.filter(
            "NOT is_new AND first_at > session_start"
        ).select(upserts_df.columns)
        return upserts_df.union(deletes_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(self._spans(batch_df), "spans") as spans:
            existing_df = self._sessions.look_up(spans, "src", before=batch_id)
            updates_df = self._revisions(existing_df, spans.rows)
            self._sessions.upsert(batch_id, updates_df, delete=~F.col("is_new"))

    def result(self) -> DataFrame:
        return self._sessions.read()

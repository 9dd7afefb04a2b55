"""Jobs that detect bursts of foe marks and retaliation in the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.dates import SECONDS_PER_DAY, period_number, seconds_between
from valence.operators.changes import FOE, filter_valid_changes
from valence.operators.skew import grid_join
from valence.operators.views import drop_self_loops
from valence.scratch import ScratchTable
from valence.sources.store import BatchLog, KeyedTable
from valence.streaming.job import EventTimeJob, deduplicate_stream


def _filter_foe_marks(changes_df: DataFrame) -> DataFrame:
    return drop_self_loops(filter_valid_changes(changes_df, (FOE,)))


class FoeBursts(EventTimeJob):
    """Emits one alert per target and sliding window with at least ``min_sources`` foe sources."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_sources: int = 5,
        window: str = "60 minutes",
        slide: str = "15 minutes",
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder, max_lateness)
        self._min_sources = min_sources
        self._window = F.window("changed_at", window, slide)
        schema = "dst long, window_start timestamp, source_count long"
        keys = ["dst", "window_start"]
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, keys)
        self._alerts = KeyedTable(spark, f"{folder}/alerts", schema, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # State is one small row per source and window, not a set of sources per target.
        marks_df = self.watermarked(_filter_foe_marks(stream_df))
        return deduplicate_stream(marks_df.select(self._window, "dst", "src"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("dst", "window.start").count()
        self._counts.add(
            batch_id, increments_df.toDF("dst", "window_start", "source_count")
        )
        updated_df = self._counts.upserted_in(batch_id)
        self._alerts.upsert(
            batch_id, updated_df.filter(F.col("source_count") >= self._min_sources)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class FoeRetaliation(EventTimeJob):
    """Matches each foe mark with every reciprocal foe mark that follows within ``within_seconds``.

    Marks are keyed by ``feud``, a hash of the directed vertex pair and time period. Each batch
    joins only the affected keys, spreading hot keys across tasks with a grid join, and emits the
    matches in which at least one side is new.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_seconds: int = SECONDS_PER_DAY,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder, max_lateness)
        self._within_seconds = within_seconds
        schema = (
            "change_id long, answer_id long, src long, dst long, delay_seconds long"
        )
        self._matches = BatchLog(spark, f"{folder}/matches", schema)
        keys_ddl = "feud long, change_id long, answers boolean"
        self._marks = KeyedTable(
            spark,
            f"{folder}/marks",
            f"{keys_ddl}, src long, dst long, changed_at timestamp, arrived_in long",
            ["feud", "change_id", "answers"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.delivered_once(
            _filter_foe_marks(stream_df).drop("mark", "received_at")
        )

    def _in_feuds(self, marks_df: DataFrame) -> DataFrame:
        """Explode each mark into one row per join key.

        A mark is keyed as an initial mark in its own period, and as a response, with the direction
        reversed, in both that period and the previous one.
        """
        period = period_number("changed_at", self._within_seconds)
        key_structs = [
            F.struct(
                F.xxhash64(*key).alias("feud"), F.lit(key[0] == "dst").alias("answers")
            )
            for key in (
                ("src", "dst", period),
                ("dst", "src", period),
                ("dst", "src", period - 1),
            )
        ]
        return marks_df.select("*", F.inline(F.array(*key_structs)))

    def _new_matches(self, marks_df: DataFrame, batch_id: int) -> DataFrame:
        # New and old initial marks get separate join keys. New responses join with both, while
        # old responses join only with new initial marks.
        is_new = f"arrived_in = {batch_id}"
        initial_df = marks_df.filter("NOT answers").selectExpr(
            "*", f"xxhash64(feud, {is_new}) AS cell"
        )
        join_keys = "array(xxhash64(feud, true), xxhash64(feud, false))"
        responses_df = marks_df.filter("answers").selectExpr(
            f"explode(slice({join_keys}, 1, IF({is_new}, 2, 1))) AS cell",
            "dst AS offender",
            "src AS target",
            "change_id AS answer_id",
            "changed_at AS answered_at",
        )
        delay = seconds_between("changed_at", "answered_at")
        return (
            grid_join(
                initial_df, responses_df, "cell", responses_df.groupBy("cell").count()
            )
            .filter("src = offender AND dst = target")
            .filter((delay > 0) & (delay <= self._within_seconds))
            .select(
                "change_id",
                "answer_id",
                "src",
                "dst",
                F.floor(delay).alias("delay_seconds"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = self._in_feuds(batch_df).withColumn("arrived_in", F.lit(batch_id))
        with ScratchTable(keyed_df, "marks") as new_marks:
            self._marks.upsert(batch_id, new_marks.rows)
            with ScratchTable(
                self._marks.look_up(new_marks, "feud"), "feuds"
            ) as candidates:
                self._matches.append(
                    batch_id, self._new_matches(candidates.rows, batch_id)
                )

    def result(self) -> DataFrame:
        return self._matches.read()

"""Jobs that validate incoming data and route it to an output or quarantine table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators.changes import MARKS
from valence.operators.degrees import link_degrees
from valence.operators.lookup import semi_join
from valence.operators.skew import HotKeys
from valence.scratch import ScratchTable
from valence.session import run_concurrently
from valence.sources import text
from valence.sources.store import BatchLog
from valence.sources.tables import CHANGE_SCHEMA, EDGE_SCHEMA
from valence.streaming.job import EventTimeJob, StreamJob

ACCEPTED = "accepted"
_LINE_COUNT_COLUMNS = ("comment_lines", "friend_edges", "foe_edges", "rejected_lines")


class EdgeFileIngest(StreamJob):
    """Ingests a ``path, line`` stream into ``edges`` and records audit counts for all lines."""

    caches_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = BatchLog(spark, f"{folder}/edges", EDGE_SCHEMA)
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            "file_name string, line string, reason string",
        )
        counts_ddl = ", ".join(f"{name} long" for name in _LINE_COUNT_COLUMNS)
        self._ledger = BatchLog(
            spark, f"{folder}/ledger", f"file_name string, {counts_ddl}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = text.parse_edge_lines(stream_df).drop("sign_token")
        return parsed_df.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        category = (
            F.when(F.col("is_comment"), "comment_lines")
            .when(F.isnotnull("reason"), "rejected_lines")
            .when(F.col("is_friend"), "friend_edges")
            .otherwise("foe_edges")
        )
        count_exprs = [
            F.count_if(category == name).alias(name) for name in _LINE_COUNT_COLUMNS
        ]
        audit_df = text.with_file_name(batch_df.groupBy("path").agg(*count_exprs))
        run_concurrently(
            self.spark,
            lambda: self.edges.append(batch_id, text.filter_valid_edges(batch_df)),
            lambda: self.quarantine.append(
                batch_id, text.with_file_name(text.filter_rejected_lines(batch_df))
            ),
            lambda: self._ledger.append(batch_id, audit_df),
        )

    def result(self) -> DataFrame:
        """Return comment, friend edge, foe edge and rejected line counts per ``file_name``."""
        sum_exprs = [F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]
        return self._ledger.read().groupBy("file_name").agg(*sum_exprs)


def _field_error_reason() -> Column:
    is_valid_mark = F.col("mark").isin(*MARKS).eqNullSafe(True)
    return F.when(F.isnull("dst"), "no_target").when(~is_valid_mark, "bad_mark")


def validate_changes(changes_df: DataFrame, vertices_df: DataFrame) -> ScratchTable:
    """Add ``verdict``: the first failed check, or ``accepted``. Scans the changes three times."""
    malformed_df = changes_df.withColumn("verdict", _field_error_reason()).filter(
        F.isnotnull("verdict")
    )
    well_formed_df = changes_df.filter(_field_error_reason().isNull())
    verdict_expr = (
        f"IF(src_listed AND dst_listed, '{ACCEPTED}', 'unlisted_vertex') AS verdict"
    )
    with ScratchTable(
        link_degrees(well_formed_df), "mentions", peak=F.max("degree")
    ) as degrees:
        known_ids_df = semi_join(
            vertices_df.distinct(), degrees.rows.select("id"), degrees.count
        )
        hot_keys = HotKeys.by_load(
            degrees.rows, "degree", at_most=degrees.metrics["peak"] or 0
        )
        joined_df = hot_keys.join_ends(
            well_formed_df, known_ids_df.withColumn("listed", F.lit(True)), "left"
        )
        return ScratchTable(
            joined_df.selectExpr(*changes_df.columns, verdict_expr).union(malformed_df),
            "screened",
        )


class ChangeValidator(EventTimeJob):
    """Deduplicates changes and routes them to ``accepted`` or, with a verdict, ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vertices_df: DataFrame,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder, max_lateness)
        self._listing = vertices_df
        self.accepted = BatchLog(spark, f"{folder}/accepted", CHANGE_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{CHANGE_SCHEMA}, verdict string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.delivered_once(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with validate_changes(batch_df, self._listing) as validated:
            self.accepted.append(
                batch_id, validated.rows.filter(F.col("verdict") == ACCEPTED)
            )
            self.quarantine.append(
                batch_id, validated.rows.filter(F.col("verdict") != ACCEPTED)
            )

    def result(self) -> DataFrame:
        """Return ``change_id, verdict`` for both accepted and quarantined changes."""
        accepted_df = self.accepted.read().withColumn("verdict", F.lit(ACCEPTED))
        return accepted_df.unionByName(self.quarantine.read()).select(
            "change_id", "verdict"
        )

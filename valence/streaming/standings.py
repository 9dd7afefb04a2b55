"""Streaming jobs that incrementally update report results as the graph changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.signs import friend_foe_ratio
from valence.graph import SignedGraph, as_edges
from valence.incremental.degree_table import DegreeTable
from valence.incremental.edge_table import EdgeTable
from valence.operators.degrees import REPORT_KINDS, endpoint_degrees
from valence.operators.distributions import count_degrees, with_probability
from valence.scratch import ScratchTable
from valence.sources.store import INITIAL_BATCH, BatchLog, KeyedTable
from valence.streaming.job import StreamJob


class LiveDistributions(StreamJob):
    """Publishes the five degree distributions of ``vertices`` after each batch of edges.

    The histogram is updated incrementally, using only the vertices affected by the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, vertices: DataFrame):
        super().__init__(spark, folder)
        self._degrees = DegreeTable(spark, f"{folder}/degrees")
        self.published = BatchLog(
            spark,
            f"{folder}/distributions",
            "kind string, degree long, vertex_count long, probability double",
        )
        empty_edges = vertices.selectExpr(
            "id AS src", "id AS dst", "true AS is_friend"
        ).limit(0)
        self._degrees.create(SignedGraph(vertices, empty_edges))
        initial_histogram = count_degrees(self._degrees.read(before=0), REPORT_KINDS)
        self.published.append(INITIAL_BATCH, with_probability(initial_histogram))

    def transform(self, stream: DataFrame) -> DataFrame:
        return as_edges(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._degrees.adjust(batch_id, batch_df.withColumn("weight", F.lit(1)))
        histogram = (
            count_degrees(
                self._degrees.turnover(batch_id), REPORT_KINDS, F.col("weight")
            )
            .union(self.published.read_latest(before=batch_id).drop("probability"))
            .groupBy("kind", "degree")
            .agg(F.sum("vertex_count").alias("vertex_count"))
            .filter(F.col("vertex_count") > 0)
        )
        self.published.append(batch_id, with_probability(histogram))

    def result(self) -> DataFrame:
        """Return ``kind, degree, probability`` as of the latest batch."""
        return self.published.read_latest().drop("vertex_count")


class LiveRatios(StreamJob):
    """Maintains ``id, friends, foes, ratio`` for each source vertex with an active edge in the feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = EdgeTable(spark, f"{folder}/edges")
        self._ratios = KeyedTable(
            spark,
            f"{folder}/ratios",
            "id long, friends long, foes long, ratio double",
            ["id"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edges.merge(batch_id, batch_df)
        degree_deltas = endpoint_degrees(
            self.edges.deltas(batch_id), ["friend_out", "foe_out"], "weight"
        )
        with ScratchTable(
            degree_deltas.toDF("id", "friends", "foes"), "shifts"
        ) as staged_deltas:
            updated_ratios = (
                self._ratios.look_up(staged_deltas, "id", before=batch_id)
                .drop("ratio")
                .union(staged_deltas.rows)
                .groupBy("id")
                .agg(F.sum("friends").alias("friends"), F.sum("foes").alias("foes"))
                .withColumn("ratio", friend_foe_ratio("friends", "foes"))
            )
            self._ratios.upsert(
                batch_id, updated_ratios, delete=F.col("friends") + F.col("foes") == 0
            )

    def result(self) -> DataFrame:
        return self._ratios.read()

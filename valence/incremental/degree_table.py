"""A persisted degree table that is updated incrementally instead of recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.graph import SignedGraph
from valence.operators.degrees import degree_columns, endpoint_degrees, vertex_degrees
from valence.scratch import ScratchTable
from valence.sources.store import KeyedTable

# Each degree is stored with its latest delta so the previous row version can be reconstructed.
_STORED_DEGREE_KINDS = ("in", "friend_out", "foe_out")
_DELTA_COLUMNS = {
    name: f"{name}_shift" for name in degree_columns(_STORED_DEGREE_KINDS)
}


def _select_degree_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "id",
        "in_degree",
        "friend_out + foe_out AS out_degree",
        "in_degree + friend_out + foe_out AS total_degree",
        "friend_out",
        "foe_out",
        *extra_cols,
    )


class DegreeTable:
    """A table with ``id`` and five degree columns for every listed vertex."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} long" for name in ("id", *_DELTA_COLUMNS, *_DELTA_COLUMNS.values())
        )
        self._table = KeyedTable(spark, path, schema, ["id"])

    def create(self, graph: SignedGraph) -> None:
        """Write the degrees of the initial graph, unless the table is already initialized."""
        zero_deltas = dict.fromkeys(_DELTA_COLUMNS.values(), F.lit(0))
        self._table.create(
            vertex_degrees(graph, _STORED_DEGREE_KINDS).withColumns(zero_deltas)
        )

    def adjust(self, batch_id: int, deltas: DataFrame) -> None:
        """Apply edge deltas (``src, dst, is_friend, weight``), upserting only affected vertices."""
        if self._table.has_applied(batch_id):
            return
        degree_deltas = endpoint_degrees(
            deltas, _STORED_DEGREE_KINDS, "weight"
        ).withColumnsRenamed(_DELTA_COLUMNS)
        updates = {
            name: F.expr(f"{name} + {delta}") for name, delta in _DELTA_COLUMNS.items()
        }
        with ScratchTable(degree_deltas, "shifts") as staged:
            current = self._table.look_up(staged, "id").select("id", *_DELTA_COLUMNS)
            self._table.upsert(
                batch_id, current.join(staged.rows, "id").withColumns(updates)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current degrees, or the snapshot preceding batch ``before`` if given."""
        return _select_degree_columns(self._table.read(before))

    def turnover(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: new rows with ``weight`` 1 and replaced rows with -1."""
        changelog = self._table.upserted_in(batch_id).withColumn(
            "weight", F.expr("explode(array(1, -1))")
        )
        degree_exprs = {
            name: F.expr(f"IF(weight < 0, {name} - {delta}, {name})")
            for name, delta in _DELTA_COLUMNS.items()
        }
        return _select_degree_columns(changelog.withColumns(degree_exprs), "weight")

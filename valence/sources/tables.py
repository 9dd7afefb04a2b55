"""Read and write the Parquet tables in a data folder, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from valence.graph import SignedGraph, nulls_as_foe
from valence.session import run_concurrently

VERTEX_SCHEMA = "id long"
EDGE_SCHEMA = "src long, dst long, is_friend boolean"
CHANGE_SCHEMA = "change_id long, src long, dst long, mark string, changed_at timestamp, received_at timestamp"

SCHEMAS = {
    "vertex_list": VERTEX_SCHEMA,
    "signed_edges": EDGE_SCHEMA,
    "edge_changes": CHANGE_SCHEMA,
    "vertex_lines": "line_id long, line string",
    "edge_lines": "line_id long, file_name string, line string",
    "vertex_labels": "id long, is_troll boolean",
    "candidate_pairs": "pair_id long, src long, dst long",
    "watched_vertices": VERTEX_SCHEMA,
    "orders": "o_orderkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_returnflag string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data or output folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and read it back."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges, treating null signs as foe. Stored endpoints are never null."""
    return nulls_as_foe(read_table(spark, data_dir, "signed_edges"))


def read_graph(spark: SparkSession, data_dir: str) -> SignedGraph:
    """Read a graph from the ``vertex_list`` and ``signed_edges`` tables."""
    return SignedGraph(
        read_table(spark, data_dir, "vertex_list"), read_edges(spark, data_dir)
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change feed."""
    return read_table(spark, data_dir, "edge_changes")


def write_graph(graph: SignedGraph, folder: str, by_sign: bool = False) -> SignedGraph:
    """Write a graph so that ``folder`` can be used as a data folder, and return the stored graph.

    ``by_sign`` partitions the edges by sign, enabling partition pruning for single-sign subgraphs.
    """
    partition_by = ["is_friend"] if by_sign else []
    vertices_df, edges_df = run_concurrently(
        graph.edges.sparkSession,
        lambda: write_table(graph.vertices, folder, "vertex_list"),
        lambda: write_table(graph.edges, folder, "signed_edges", *partition_by),
    )
    return SignedGraph(vertices_df, edges_df)

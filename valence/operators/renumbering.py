"""Compressed sparse row (CSR) representation of a graph, for use by matrix and graph tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from valence.graph import SignedGraph
from valence.operators.degrees import all_degrees
from valence.operators.numbering import numbered
from valence.operators.skew import HotKeys
from valence.sources.tables import table_path, write_table

VERTEX_TABLE = "numbered_vertices"
EDGE_TABLE = "numbered_edges"

_EDGE_ORDER = ["src_index", "dst_index", "is_friend"]


@dataclass(frozen=True)
class NumberedGraph:
    """A stored graph whose vertices and edges have contiguous zero-based indexes.

    Attributes:
        vertices: ``id, index, offset``. Indexes follow id order. A vertex's outgoing edges occupy
            the positions from its offset up to the next vertex's offset.
        edges: ``position, src_index, dst_index, is_friend``, ordered by source, then by target,
            then foe before friend. Duplicate edges and self-loops are preserved.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def write(cls, graph: SignedGraph, directory: str) -> "NumberedGraph":
        """Index all listed vertices and endpoints, overwriting both tables in ``directory``.

        No single task holds all edges of a hub or all duplicates of an edge.
        """
        degrees = all_degrees(graph, ["out", "total"])
        with numbered(
            degrees, ["id"], "index", offset="out_degree"
        ) as indexed_vertices:
            ordered = indexed_vertices.select(
                "id", "index", "offset"
            ).sortWithinPartitions("index")
            vertices = write_table(ordered, directory, VERTEX_TABLE)
            hubs = HotKeys.by_load(indexed_vertices, "total_degree")
        edges = hubs.join_ends(graph.edges, vertices.select("id", "index"), copies=True)
        with numbered(
            edges.select(_EDGE_ORDER), _EDGE_ORDER, "position"
        ) as indexed_edges:
            ordered = indexed_edges.select(
                "position", *_EDGE_ORDER
            ).sortWithinPartitions("position")
            return cls(vertices, write_table(ordered, directory, EDGE_TABLE))

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> "NumberedGraph":
        """Load the graph that :meth:`write` stored in ``directory``."""
        paths = (table_path(directory, name) for name in (VERTEX_TABLE, EDGE_TABLE))
        return cls(*(spark.read.parquet(path) for path in paths))

    def original(self) -> SignedGraph:
        """Return the graph with its original vertex ids restored."""
        edges = self.edges.select(_EDGE_ORDER).toDF("src", "dst", "is_friend")
        id_lookup = self.vertices.selectExpr("index AS id", "id AS name")
        restored = HotKeys.of_ends(edges).join_ends(edges, id_lookup, copies=True)
        return SignedGraph.from_tables(
            self.vertices, restored, src="src_name", dst="dst_name"
        )

"""Data model for a directed multigraph with signed edges."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vertices(df: DataFrame, vertex: Column | str = "id") -> DataFrame:
    """Convert a DataFrame to the vertex schema (``id``), dropping null ids."""
    return (
        df.select(vertex)
        .toDF("id")
        .select(F.col("id").cast("long"))
        .filter("id IS NOT NULL")
    )


def nulls_as_foe(edges: DataFrame) -> DataFrame:
    """Replace null signs with foe. Unlike ``coalesce``, this allows predicate pushdown on sign."""
    return edges.withColumn("is_friend", F.col("is_friend").eqNullSafe(True))


def as_edges(
    df: DataFrame,
    src: Column | str = "src",
    dst: Column | str = "dst",
    is_friend: Column | str = "is_friend",
) -> DataFrame:
    """Convert a DataFrame to the edge schema (``src, dst, is_friend``).

    Null signs default to foe, and rows with a null endpoint are dropped.
    """
    renamed = df.select(src, dst, is_friend).toDF("src", "dst", "is_friend")
    typed = renamed.withColumns(
        {name: F.col(name).cast("long") for name in ("src", "dst")}
    )
    return nulls_as_foe(typed).filter("src IS NOT NULL AND dst IS NOT NULL")


def friend_edges(edges: DataFrame) -> DataFrame:
    """Return only the friend edges."""
    return edges.filter(F.col("is_friend"))


def foe_edges(edges: DataFrame) -> DataFrame:
    """Return only the foe edges."""
    return edges.filter(~F.col("is_friend"))


def endpoints(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge as ``id``, including duplicates."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


@dataclass(frozen=True)
class SignedGraph:
    """A vertex list and a multiset of edges.

    The vertex list is independent of the edges: a listed vertex may be isolated, and an edge may
    reference an unlisted vertex. Parallel edges and self-loops are preserved.

    Attributes:
        listing: ``id``. May contain duplicates; operators deduplicate during a shuffle they
            already need.
        edges: ``src, dst, is_friend``, all non-null.
    """

    listing: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        *,
        vertex: Column | str = "id",
        src: Column | str = "src",
        dst: Column | str = "dst",
        is_friend: Column | str = "is_friend",
    ) -> "SignedGraph":
        """Build a graph from vertex and edge tables using the given columns or expressions."""
        return cls(as_vertices(vertices, vertex), as_edges(edges, src, dst, is_friend))

    @property
    def vertices(self) -> DataFrame:
        """The distinct ids in the vertex list."""
        return self.listing.distinct()

    def vertex_count(self) -> int:
        """Return the number of distinct listed vertices."""
        return self.vertices.count()

    def friend_subgraph(self) -> "SignedGraph":
        """Return the subgraph with all vertices and only the friend edges."""
        return SignedGraph(self.listing, friend_edges(self.edges))

    def foe_subgraph(self) -> "SignedGraph":
        """Return the subgraph with all vertices and only the foe edges."""
        return SignedGraph(self.listing, foe_edges(self.edges))

    def with_endpoints_listed(self) -> "SignedGraph":
        """Return a graph with the same edges and all endpoints added to the vertex list."""
        return SignedGraph(self.listing.unionByName(endpoints(self.edges)), self.edges)

"""Read and write vertex and edge lists as text files.

A vertex line is one integer. An edge line is source, target and sign, separated by single spaces,
tabs or commas. Extra tokens are ignored, and lines that start with ``%`` are comments.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valence.functions import parsing
from valence.graph import SignedGraph
from valence.scratch import ScratchTable
from valence.session import run_concurrently
from valence.sources.tables import write_table

BAD_ID = "bad_id"
TOO_FEW_TOKENS = "too_few_tokens"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed."""


def _select_path_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS path", "value AS line")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``path, line`` rows, searching folders recursively."""
    return _select_path_and_line(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of :func:`read_lines`; ``options`` are passed to Spark's file source."""
    return _select_path_and_line(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Replace ``path`` with ``file_name``. This is expensive per row, so filter or aggregate first.

    A file too large for one writer may be supplied as a ``file_name=<name>`` folder of part files.
    """

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Both names are URI-encoded, and the partition value was also escaped when it was written.
    partition_value = F.regexp_extract("path", r"/file_name=([^/]+)/[^/]+\z", 1)
    base_name = unescape(F.substring_index("path", "/", -1))
    file_name = F.when(
        partition_value != "", unescape(unescape(partition_value))
    ).otherwise(base_name)
    return df.withColumn("path", file_name).withColumnRenamed("path", "file_name")


def parse_vertex_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``id`` and a rejection ``reason``, which is null unless the line is malformed."""
    parsed_df = lines_df.withColumn("id", parsing.parse_id(F.col("line")))
    return parsed_df.withColumn("reason", F.when(F.isnull("id"), BAD_ID))


def parse_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_comment``, a rejection ``reason`` for malformed lines, and the parsed edge columns.

    ``src, dst, sign_token, is_friend`` are meaningful only for rows that pass
    :func:`filter_valid_edges`.
    """
    line = F.col("line")
    source, target, sign = parsing.leading_tokens(line, 3)
    reason = (
        F.when(parsing.is_plain_edge(line) | parsing.is_comment(line), None)
        .when(~parsing.has_sign_field(line), TOO_FEW_TOKENS)
        .when(
            parsing.parse_id(source).isNull() | parsing.parse_id(target).isNull(),
            BAD_ID,
        )
    )
    return lines_df.withColumns(
        {
            "is_comment": parsing.is_comment(line),
            "reason": reason,
            "src": source.try_cast("long"),
            "dst": target.try_cast("long"),
            "sign_token": sign,
            "is_friend": parsing.decode_sign(sign),
        }
    )


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed vertex or edge lines that are malformed."""
    return parsed_df.filter(F.isnotnull("reason"))


def filter_valid_edges(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed edge lines that are neither comments nor malformed."""
    return parsed_df.filter(~F.col("is_comment") & F.isnull("reason"))


def audit_sign_tokens(lines_df: DataFrame) -> DataFrame:
    """Count each sign token per file. Non-standard tokens silently load as foe."""
    return (
        filter_valid_edges(parse_edge_lines(lines_df))
        .groupBy("file_name", "sign_token")
        .agg(F.count("*").alias("line_count"))
        .withColumn("is_friend", parsing.decode_sign(F.col("sign_token")))
        .withColumn(
            "is_standard",
            F.col("sign_token").isin(parsing.FRIEND_TOKEN, parsing.FOE_TOKEN),
        )
    )


def audit_file_overlap(lines_df: DataFrame) -> DataFrame:
    """Count each file's total edges, distinct edges, and distinct edges shared with other files."""
    edge_cols = ("src", "dst", "is_friend")
    return (
        filter_valid_edges(parse_edge_lines(lines_df))
        .groupBy("file_name", *edge_cols)
        .agg(F.count("*").alias("copies"))
        .withColumn("files", F.count("*").over(Window.partitionBy(*edge_cols)))
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("edge_count"),
            F.count("*").alias("distinct_edges"),
            F.count_if(F.col("files") > 1).alias("shared_edges"),
        )
    )


def _validate_lines(
    parsed_df: DataFrame,
    columns: list[str],
    quarantine_dir: str | None,
    quarantine_table: str,
) -> DataFrame:
    """Return ``columns`` of the valid lines. The text is parsed once for valid and invalid rows."""
    error_col = F.when(F.isnotnull("reason"), F.struct("path", "line", "reason")).alias(
        "fault"
    )
    staged_df = ScratchTable(parsed_df.select(*columns, error_col), "parsed").rows
    malformed_df = with_file_name(filter_rejected_lines(staged_df.select("fault.*")))
    if quarantine_dir is not None:
        write_table(malformed_df, quarantine_dir, quarantine_table)
    elif bad_row := malformed_df.first():
        raise MalformedLineError(
            f"{bad_row.reason} in {bad_row.file_name}: {bad_row.line!r}"
        )
    return staged_df.filter("fault.reason IS NULL").select(columns)


def load_vertices(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Load the IDs from a vertex list, keeping duplicates.

    Malformed lines are written to the ``rejected_vertex_lines`` table in ``quarantine_dir``. If
    it is None, the load is strict and malformed lines raise :class:`MalformedLineError`.
    """
    parsed_df = parse_vertex_lines(read_lines(spark, path))
    return _validate_lines(parsed_df, ["id"], quarantine_dir, "rejected_vertex_lines")


def load_edges(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Load the edges from an edge list or a folder of edge lists.

    Malformed lines are written to the ``rejected_edge_lines`` table in ``quarantine_dir``. If
    it is None, the load is strict and malformed lines raise :class:`MalformedLineError`.
    """
    parsed_df = parse_edge_lines(read_lines(spark, path)).filter("NOT is_comment")
    return _validate_lines(
        parsed_df, ["src", "dst", "is_friend"], quarantine_dir, "rejected_edge_lines"
    )


def load_graph(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    quarantine_dir: str | None = None,
) -> SignedGraph:
    """Load a graph; see :func:`load_vertices` and :func:`load_edges` for error handling."""
    vertices_df, edges_df = run_concurrently(
        spark,
        lambda: load_vertices(spark, vertex_path, quarantine_dir),
        lambda: load_edges(spark, edge_path, quarantine_dir),
    )
    return SignedGraph(vertices_df, edges_df)


def export_graph(graph: SignedGraph, folder: str) -> dict[str, str]:
    """Write vertex and edge lists for :func:`load_graph`, and return their paths by name."""
    edge_line = F.concat_ws(" ", "src", "dst", parsing.encode_sign(F.col("is_friend")))
    outputs = {
        "vertices": graph.vertices.select(F.col("id").cast("string")),
        "edges": graph.edges.select(edge_line),
    }
    paths = {name: f"{folder}/{name}" for name in outputs}
    write_tasks = [
        partial(outputs[name].write.mode("overwrite").text, paths[name])
        for name in outputs
    ]
    run_concurrently(graph.edges.sparkSession, *write_tasks)
    return paths

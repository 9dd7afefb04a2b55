"""Batch jobs over the change feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from valence.incremental.degree_table import DegreeTable
from valence.incremental.edge_table import EdgeTable
from valence.operators import changes, evolution
from valence.scratch import new_scratch_path
from valence.sources.ledger import FileManifest
from valence.sources.store import INITIAL_BATCH
from valence.sources.tables import read_changes, read_edges, read_graph


def _iter_new_batches(
    edges: EdgeTable, change_feed: DataFrame, base_dir: str, count: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield batches from unprocessed feed files, with ids following the last batch in ``edges``.

    The table tracks the latest change per pair and ignores any that are not newer, so rewritten or
    partially merged files are safe to reprocess, regardless of how an earlier run batched them.
    """
    manifest = FileManifest(change_feed, f"{base_dir}/feed_files")
    yield from enumerate(
        changes.arrival_batches(manifest.new_rows(), count), edges.last_batch() + 1
    )
    manifest.record(edges.last_batch())


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into a stored edge table in arrival order. Reruns are incremental.

    Returns the table: ``src, dst, is_friend`` and the ``changed_at`` of the latest change (null
    for an unchanged edge). The result does not depend on the number of ``batches``.
    """
    base_dir = output_dir or new_scratch_path(spark, "merged")
    edge_table = EdgeTable(spark, f"{base_dir}/edges")
    edge_table.create(read_edges(spark, data_dir))
    for batch_id, batch in _iter_new_batches(
        edge_table, read_changes(spark, data_dir), base_dir, batches
    ):
        edge_table.merge(batch_id, batch)
    return edge_table.read()


def incremental_degree_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update a stored degree table one batch at a time. Reruns are incremental.

    Only the vertices affected by a batch are written. Returns
    ``id, in_degree, friend_out, foe_out, total_degree``, matching a full recomputation on the
    final graph.
    """
    base_dir = output_dir or new_scratch_path(spark, "refreshed")
    graph = read_graph(spark, data_dir)
    edge_table = EdgeTable(spark, f"{base_dir}/edges")
    degree_table = DegreeTable(spark, f"{base_dir}/degrees")
    edge_table.create(graph.edges)
    degree_table.create(graph)
    # An earlier run may have stopped after merging the edges but before updating the degrees.
    if (last_batch_id := edge_table.last_batch()) != INITIAL_BATCH:
        degree_table.adjust(last_batch_id, edge_table.deltas(last_batch_id))
    for batch_id, batch in _iter_new_batches(
        edge_table, read_changes(spark, data_dir), base_dir, batches
    ):
        edge_table.merge(batch_id, batch)
        degree_table.adjust(batch_id, edge_table.deltas(batch_id))
    return degree_table.read().select(
        "id", "in_degree", "friend_out", "foe_out", "total_degree"
    )


def relation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity intervals (SCD Type 2 history) of friend and foe relations.

    Returns the ``change_id`` that opened each interval, ``src, dst, is_friend``, ``valid_from`` and
    ``valid_to`` (null while current). A repeated mark does not open a new interval.
    """
    return changes.relation_periods(read_changes(spark, data_dir))


def mark_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of transitions between friend, foe and remove marks.

    Returns, per ``mark`` and the pair's ``next_mark`` (``none`` if the mark is still current), the
    ``change_count``, the ``mean_seconds`` between the two, and the ``share`` within that mark.
    """
    return changes.transition_counts(read_changes(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays to show how much late data a streaming watermark could drop.

    Delays are bucketed by powers of two, with lower bound ``delay_low`` in seconds; bucket 0
    includes negative delays from clock skew. Returns ``change_count, redeliveries`` and
    ``tail_share``, the share of changes that are at least this late.
    """
    return changes.lateness_profile(read_changes(spark, data_dir))


def monthly_network_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's summary metrics at the end of each month.

    Returns, for each UTC month with a change, its ``month_start`` and the graph's
    ``friend_edges, foe_edges, avg_degree, max_degree, avg_ratio`` as of month end.
    """
    return evolution.compute_monthly_metrics(
        read_graph(spark, data_dir), read_changes(spark, data_dir)
    )


def degree_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each degree distribution after applying the change feed.

    Returns per ``kind`` the ``mean_before`` and ``mean_after``, the number of ``changed_vertices``,
    and the Kolmogorov-Smirnov ``ks_distance`` between the two cumulative distributions.
    """
    return evolution.degree_drift(
        read_graph(spark, data_dir), read_changes(spark, data_dir)
    )


def preferential_attachment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether vertices with a higher in-degree gain more new incoming edges.

    Vertices are bucketed by stored in-degree in powers of two, with lower bound ``band_low``. A
    gain is a pair marked in the feed but absent from the stored graph. Returns ``vertex_count``,
    ``friend_gains`` and ``foe_gains`` (classified by first mark), and ``gains_per_vertex``.
    """
    return evolution.attachment_curve(
        read_graph(spark, data_dir), read_changes(spark, data_dir)
    )

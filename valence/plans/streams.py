"""Streaming jobs, backfilled from stored history. Each returns its latest published output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from valence.operators.changes import arrival_batches
from valence.scratch import new_scratch_path
from valence.sources.tables import read_changes, read_graph, read_table
from valence.streaming.activity import DailyLeaders, HourlyActivity, UserSessions
from valence.streaming.conflicts import FoeBursts, FoeRetaliation
from valence.streaming.intake import ChangeValidator, EdgeFileIngest
from valence.streaming.job import StreamJob
from valence.streaming.replay import replay_files, replay_rows, split_evenly
from valence.streaming.standings import LiveDistributions, LiveRatios

_DELIVERIES = 3


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    changes_df = read_changes(job.spark, data_dir)
    return replay_rows(job, changes_df, partial(arrival_batches, count=_DELIVERIES))


def stream_edge_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest edge files as they arrive in a directory and count each file's lines by outcome.

    Edges and malformed lines are appended to separate tables. Returns
    ``comment_lines, friend_edges, foe_edges, rejected_lines`` per ``file_name``.
    """
    job = EdgeFileIngest(spark, output_dir or new_scratch_path(spark, "ingest"))
    lines_df = read_table(spark, data_dir, "edge_lines")
    return replay_files(
        job, lines_df, partial(split_evenly, count=_DELIVERIES, keys=["file_name"])
    )


def stream_degree_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the five degree distributions from a stream of edges.

    Returns ``kind, degree, probability``. Snapshots from earlier batches are retained.
    """
    graph = read_graph(spark, data_dir)
    job = LiveDistributions(
        spark, output_dir or new_scratch_path(spark, "distributions"), graph.listing
    )
    split_by_pair = partial(split_evenly, count=_DELIVERIES, keys=["src", "dst"])
    return replay_rows(job, graph.edges, split_by_pair)


def stream_friend_foe_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's friend count, foe count and ratio, handling sign changes and removals.

    Starts from an empty graph. Returns ``id, friends, foes`` and ``ratio``, which is null unless
    both counts are positive. Users with no remaining outgoing edges are dropped.
    """
    return _replay_feed(
        LiveRatios(spark, output_dir or new_scratch_path(spark, "ratios")), data_dir
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count friend, foe and removal events per hour, handling duplicates and late arrivals.

    Returns ``friend_marks, foe_marks, removals`` per UTC ``hour_start``, plus ``late_changes``,
    the number of those events that arrived more than an hour late.
    """
    return _replay_feed(
        HourlyActivity(spark, output_dir or new_scratch_path(spark, "hours")), data_dir
    )


def stream_daily_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the users who mark the most friends and the most foes each day.

    Returns the ``id`` with the most distinct targets and its ``target_count`` per UTC
    ``change_date`` and ``mark``. Ties are broken by the smallest id.
    """
    return _replay_feed(
        DailyLeaders(spark, output_dir or new_scratch_path(spark, "leaders")), data_dir
    )


def stream_foe_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when five or more users mark the same target as a foe within an hour.

    Uses one-hour windows that slide every 15 minutes. Returns ``dst, window_start`` and
    ``source_count``, the number of distinct users who marked the target as a foe in that window.
    """
    return _replay_feed(
        FoeBursts(spark, output_dir or new_scratch_path(spark, "bursts")), data_dir
    )


def stream_marking_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's change events to detect bulk activity.

    A session ends after more than 30 minutes of inactivity. Returns
    ``src, first_at, last_at, change_count, foe_marks``, including sessions that are still open.
    """
    job = UserSessions(spark, output_dir or new_scratch_path(spark, "sessions"))
    return _replay_feed(job, data_dir)


def stream_foe_retaliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find foe events that the target reciprocates within 24 hours.

    Returns one row per matched pair: the original event's ``change_id, src, dst``, the response's
    ``answer_id``, and ``delay_seconds``, the time between them in whole seconds.
    """
    job = FoeRetaliation(spark, output_dir or new_scratch_path(spark, "retaliation"))
    return _replay_feed(job, data_dir)


def stream_change_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate change events, quarantining those with an invalid field or an unlisted vertex.

    Returns one row per ``change_id`` with its ``verdict``: the first match among ``no_target``,
    ``bad_mark``, ``unlisted_vertex`` and ``accepted``.
    """
    vertex_list_df = read_graph(spark, data_dir).listing
    job = ChangeValidator(
        spark, output_dir or new_scratch_path(spark, "screening"), vertex_list_df
    )
    return _replay_feed(job, data_dir)

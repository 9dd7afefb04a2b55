"""Tests for crash recovery, out-of-order events and watermarks in streaming jobs."""

import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.networks import (
    START_TIME,
    arrow_table,
    edge_case_tables,
    make_change,
    write_tables,
)
from tests.support import assert_rows_equal, run_query
from valence.plans import streams, streams_sql
from valence.sources import text
from valence.sources.store import BatchFolders
from valence.sources.tables import CHANGE_SCHEMA, SCHEMAS, read_graph
from valence.streaming.activity import DailyLeaders, HourlyActivity, UserSessions
from valence.streaming.conflicts import FoeBursts, FoeRetaliation
from valence.streaming.intake import ChangeValidator, EdgeFileIngest
from valence.streaming.standings import LiveDistributions, LiveRatios

DAY = 86_400


class StreamingInputDir:
    """Source directory where tests write Parquet files for a streaming job to read."""

    def __init__(self, base_dir, schema=CHANGE_SCHEMA):
        self._folder = base_dir / "inbox"
        self._schema = schema
        self._folder.mkdir()

    def run(self, job, rows=()):
        if rows:
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                arrow_table(rows, self._schema), self._folder / f"{file_index}.parquet"
            )
        stream_df = job.spark.readStream.schema(self._schema).parquet(str(self._folder))
        query = job.start(stream_df, state_partitions=2)
        query.awaitTermination()
        return query


def crash_before_commit(job):
    """Patch a job to fail after it writes a batch but before Spark commits it."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (
            LiveDistributions,
            "signed_edges",
            streams_sql.STREAM_DEGREE_DISTRIBUTIONS_SQL,
        ),
        (LiveRatios, "edge_changes", streams_sql.STREAM_FRIEND_FOE_RATIOS_SQL),
        (HourlyActivity, "edge_changes", streams_sql.STREAM_HOURLY_ACTIVITY_SQL),
        (DailyLeaders, "edge_changes", streams_sql.STREAM_DAILY_LEADERS_SQL),
        (UserSessions, "edge_changes", streams_sql.STREAM_MARKING_SESSIONS_SQL),
        (FoeBursts, "edge_changes", streams_sql.STREAM_FOE_BURSTS_SQL),
        (FoeRetaliation, "edge_changes", streams_sql.STREAM_FOE_RETALIATION_SQL),
        (ChangeValidator, "edge_changes", streams_sql.STREAM_CHANGE_SCREENING_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_correct_after_crash_with_out_of_order_input(
    spark, data_dirs, tmp_path, job_type, table, sql
):
    rows = edge_case_tables()[table]
    random.Random(2).shuffle(rows)
    create_job = partial(job_type, spark, str(tmp_path))
    if job_type in (LiveDistributions, ChangeValidator):
        create_job = partial(
            create_job, read_graph(spark, data_dirs["awkward"]).listing
        )
    input_dir = StreamingInputDir(tmp_path, SCHEMAS[table])

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        input_dir.run(crash_before_commit(create_job()), rows[:150])
    restarted_job = create_job()
    input_dir.run(restarted_job, rows[150:])

    assert_rows_equal(restarted_job.result(), run_query(data_dirs["awkward"], sql))


def test_text_ingest_is_exactly_once_after_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = text.stream_lines(spark, str(input_dir), maxFilesPerTrigger="1")

    (input_dir / "a.txt").write_text("% note\n1 2 +1\n1 2 +1\n\n")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_before_commit(EdgeFileIngest(spark, str(tmp_path))).start(
            stream_df
        ).awaitTermination()
    (input_dir / "b.txt").write_text("3,4,-1\n")
    job = EdgeFileIngest(spark, str(tmp_path))
    query = job.start(stream_df, every="1 second")
    query.processAllAvailable()
    query.stop()

    assert_rows_equal(job.result(), [("a.txt", 1, 2, 0, 1), ("b.txt", 0, 0, 1, 0)])
    assert_rows_equal(job.edges.read(), [(1, 2, True), (1, 2, True), (3, 4, False)])
    assert_rows_equal(job.quarantine.read(), [("a.txt", "", "too_few_tokens")])


@pytest.mark.parametrize(
    ("backfill", "sql"),
    [
        (streams.stream_edge_file_ingest, streams_sql.STREAM_EDGE_FILE_INGEST_SQL),
        (
            streams.stream_degree_distributions,
            streams_sql.STREAM_DEGREE_DISTRIBUTIONS_SQL,
        ),
    ],
    ids=["text", "parquet"],
)
def test_backfill_recovers_from_crash_while_staging_input(
    spark, data_dirs, tmp_path, monkeypatch, backfill, sql
):
    original_write = BatchFolders.write

    def write_then_fail(folders, batch_id, writer):
        original_write(folders, batch_id, writer)
        if folders.path == f"{tmp_path}/inbox" and batch_id == 1:
            (tmp_path / "inbox" / "batch=1" / "_SUCCESS").unlink()
            raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(BatchFolders, "write", write_then_fail)
        backfill(spark, data_dirs["awkward"], str(tmp_path))
    for _ in range(2):
        actual_df = backfill(spark, data_dirs["awkward"], str(tmp_path))
        assert_rows_equal(actual_df, run_query(data_dirs["awkward"], sql))


@pytest.mark.parametrize(
    ("backfill", "table"),
    [
        ("stream_edge_file_ingest", "edge_lines"),
        ("stream_degree_distributions", "signed_edges"),
        ("stream_hourly_activity", "edge_changes"),
    ],
)
def test_backfill_after_source_grows_matches_full_recompute(
    spark, tmp_path, backfill, table
):
    tables = edge_case_tables()
    sql = getattr(streams_sql, f"{backfill.upper()}_SQL")
    for step in (2, 1):
        data_dir = write_tables(tmp_path, tables | {table: tables[table][::step]})
        actual_df = getattr(streams, backfill)(spark, data_dir, f"{tmp_path}/output")
        assert_rows_equal(actual_df, run_query(data_dir, sql))


def test_state_partition_count_is_independent_of_first_batch(spark, tmp_path):
    changes = [
        make_change(0, 1, 2, "foe", 0, delay=-20_000 * DAY),
        *edge_case_tables()["edge_changes"],
    ]
    data_dir = write_tables(tmp_path, {"edge_changes": changes})
    streams.stream_hourly_activity(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 8


@pytest.mark.parametrize(
    ("job_type", "flood", "counts"),
    [
        (HourlyActivity, [make_change(1, 1, 2, "foe", 0)] * 5_000, (0, 1, 0, 0)),
        (
            DailyLeaders,
            [make_change(n, 1, 2, "foe", n) for n in range(5_000)],
            ("foe", 1, 1),
        ),
    ],
    ids=["one change", "one pair"],
)
def test_hot_key_is_pre_aggregated_before_shuffle(
    spark, tmp_path, capsys, job_type, flood, counts
):
    job = job_type(spark, str(tmp_path))
    StreamingInputDir(tmp_path).run(job, flood).explain()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert [row[1:] for row in job.result().collect()] == [counts]


def test_retaliation_grid_join_matches_skewed_pair_across_batches(strained, tmp_path):
    foe_changes = [
        make_change(n, 1 + n % 2, 2 - n % 2, "foe", 400 * n) for n in range(300)
    ]
    job = FoeRetaliation(strained, str(tmp_path))
    input_dir = StreamingInputDir(tmp_path)
    for batch_rows in (foe_changes[::3], foe_changes):
        input_dir.run(job, batch_rows)
    data_dir = write_tables(tmp_path, {"edge_changes": foe_changes})
    assert_rows_equal(
        job.result(), run_query(data_dir, streams_sql.STREAM_FOE_RETALIATION_SQL)
    )


def test_late_event_merges_two_emitted_sessions(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    input_dir = StreamingInputDir(tmp_path)
    input_dir.run(
        job, [make_change(1, 1, 2, "friend", 0), make_change(2, 1, 3, "foe", 3_600)]
    )
    assert job.result().count() == 2

    input_dir.run(job, [make_change(3, 1, 4, "remove", 1_800)])
    assert_rows_equal(
        job.result(), [(1, START_TIME, START_TIME + timedelta(hours=1), 3, 1)]
    )


def test_ratio_row_is_deleted_when_all_outgoing_edges_are_removed(spark, tmp_path):
    job = LiveRatios(spark, str(tmp_path))
    input_dir = StreamingInputDir(tmp_path)
    changes = [
        make_change(1, 1, 2, "friend", 0),
        make_change(2, 1, 3, "foe", 0),
        make_change(3, 5, 1, "foe", 0),
    ]
    input_dir.run(job, changes)
    assert_rows_equal(job.result(), [(1, 1, 1, 1.0), (5, 0, 1, None)])

    input_dir.run(
        job, [make_change(4, 5, 1, "remove", 9), make_change(5, 1, 3, "friend", 9)]
    )
    assert_rows_equal(job.result(), [(1, 2, 0, None)])


@pytest.mark.parametrize(
    "job_type",
    [HourlyActivity, DailyLeaders, partial(FoeBursts, min_sources=1), FoeRetaliation],
)
def test_watermark_evicts_state_and_preserves_output(spark, tmp_path, job_type):
    foe_changes = [
        make_change(n, n // 2 + n % 2, n // 2 + 1 - n % 2, "foe", 60 * n)
        for n in range(40)
    ]
    job = job_type(spark, str(tmp_path), max_lateness="2 days")
    input_dir = StreamingInputDir(tmp_path)
    query = input_dir.run(job, [*foe_changes, make_change(99, 70, 71, "foe", 30 * DAY)])

    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_row_counts[-1] < state_row_counts[0] / 10
    assert not job.result().isEmpty()

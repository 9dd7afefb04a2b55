"""Tests for incremental reruns when source files are added, replaced or deleted."""

import os

import pyarrow.parquet as pq
import pytest

from tests.networks import arrow_table, edge_case_tables
from tests.support import assert_rows_equal, run_query
from valence.plans import changes, changes_sql, streams, streams_sql
from valence.sources.ledger import FileManifest
from valence.sources.store import BatchFolders
from valence.sources.tables import SCHEMAS

SCHEMA = "n long"


def _add_file(directory, name, rows, schema, mtime):
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), directory / name)
    os.utime(directory / name, (mtime, mtime))
    return directory / name


def _corrupt_data_pages(path):
    """Zero out a Parquet file's data pages so column reads fail. Preserve its footer and mtime."""
    content = path.read_bytes()
    mtime = path.stat().st_mtime
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    os.utime(path, (mtime, mtime))


def _write_first_half(data_dir, table):
    """Write all tables as directories, with every other row of ``table``. Return its file path."""
    for name, rows in edge_case_tables().items():
        initial_rows = rows[::2] if name == table else rows
        _add_file(
            data_dir / f"{name}.parquet",
            "first.parquet",
            initial_rows,
            SCHEMAS[name],
            100,
        )
    return data_dir / f"{table}.parquet" / "first.parquet"


def _write_second_half(first_file, table):
    _add_file(
        first_file.parent,
        "second.parquet",
        edge_case_tables()[table][1::2],
        SCHEMAS[table],
        200,
    )


def test_manifest_detects_new_and_modified_files(spark, tmp_path):
    table_dir = tmp_path / "it's a %41 é"

    def load_manifest():
        return FileManifest(
            spark.read.schema(SCHEMA).parquet(str(table_dir)), f"{tmp_path}/ledger"
        )

    _add_file(table_dir, "a b.parquet", [(1,), (1,)], SCHEMA, 100)
    assert load_manifest().last_batch() is None
    assert_rows_equal(load_manifest().new_rows(), [(1,), (1,)])
    load_manifest().record(4)
    assert load_manifest().last_batch() == 4 and load_manifest().new_rows().isEmpty()

    _add_file(table_dir, "older.parquet", [(1,), (2,)], SCHEMA, 50)
    _add_file(table_dir, "as-old.parquet", [(3,)], SCHEMA, 100)
    assert load_manifest().has_only_grown()
    assert_rows_equal(load_manifest().new_rows(), [(1,), (2,), (3,)])
    load_manifest().record(5)

    _add_file(table_dir, "as-old.parquet", [(4,)], SCHEMA, 101)
    assert not load_manifest().has_only_grown()
    assert_rows_equal(load_manifest().new_rows(), [(4,)])


def test_file_added_mid_run_is_deferred_to_next_run(spark, tmp_path):
    def load_manifest():
        return FileManifest(
            spark.read.parquet(f"{tmp_path}/table"), f"{tmp_path}/ledger"
        )

    _add_file(tmp_path / "table", "a.parquet", [(1,)], SCHEMA, 100)
    current_manifest = load_manifest()
    _add_file(tmp_path / "table", "b.parquet", [(2,)], SCHEMA, 100)
    assert_rows_equal(current_manifest.new_rows(), [(1,)])
    current_manifest.record(0)
    assert_rows_equal(load_manifest().new_rows(), [(2,)])


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (
            changes.merge_edge_changes,
            changes_sql.MERGE_EDGE_CHANGES_SQL,
            "edge_changes",
        ),
        (
            changes.incremental_degree_refresh,
            changes_sql.INCREMENTAL_DEGREE_REFRESH_SQL,
            "edge_changes",
        ),
        (
            streams.stream_degree_distributions,
            streams_sql.STREAM_DEGREE_DISTRIBUTIONS_SQL,
            "signed_edges",
        ),
        (
            streams.stream_edge_file_ingest,
            streams_sql.STREAM_EDGE_FILE_INGEST_SQL,
            "edge_lines",
        ),
    ],
    ids=["edges", "degrees", "distributions", "text"],
)
def test_rerun_reads_only_new_files(spark, data_dirs, tmp_path, job, sql, table):
    first_file = _write_first_half(tmp_path, table)
    job(spark, str(tmp_path), f"{tmp_path}/output")
    _corrupt_data_pages(first_file)
    _write_second_half(first_file, table)
    assert_rows_equal(
        job(spark, str(tmp_path), f"{tmp_path}/output"),
        run_query(data_dirs["awkward"], sql),
    )


def test_incremental_ingest_is_exactly_once_after_crash(
    spark, data_dirs, tmp_path, monkeypatch
):
    def backfill():
        return streams.stream_edge_file_ingest(
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    original_write = BatchFolders.write

    def write_then_fail(folders, batch_id, writer):
        original_write(folders, batch_id, writer)
        if folders.path.endswith("/inbox") and batch_id == 4:
            raise RuntimeError("simulated crash")

    first_file = _write_first_half(tmp_path, "edge_lines")
    backfill()
    _corrupt_data_pages(first_file)
    _write_second_half(first_file, "edge_lines")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(BatchFolders, "write", write_then_fail)
        backfill()
    assert_rows_equal(
        backfill(),
        run_query(data_dirs["awkward"], streams_sql.STREAM_EDGE_FILE_INGEST_SQL),
    )

"""Backfill a streaming job by replaying historical data in batches.

Each batch is written as a set of files to the job's input directory. The job then starts, processes
the available files and stops, as it would on a schedule, so each later batch resumes the job.

The input directory also tracks which rows have been written. Rerunning a backfill, after an
interruption or with more history, writes only the missing rows, under new batch IDs. As long as the
source only gains files, neither the older files nor the batches created from them are read again.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from valence.functions.numeric import unit_hash
from valence.scratch import ScratchTable
from valence.sources import archive, text
from valence.sources.ledger import FileManifest
from valence.sources.store import BatchFolders, BatchLog
from valence.streaming.job import StreamJob

BatchSplitter = Callable[[DataFrame], Sequence[DataFrame]]


def split_evenly(rows: DataFrame, count: int, keys: Sequence[str]) -> list[DataFrame]:
    """Hash-partition a table without arrival times into ``count`` batches by ``keys``."""
    scaled_hash = unit_hash(*keys, seed=0) * count
    return [
        rows.filter((scaled_hash >= bucket) & (scaled_hash < bucket + 1))
        for bucket in range(count)
    ]


def _iter_pending_batches(
    input_store: BatchFolders,
    read_batches: Callable[[list[int]], DataFrame],
    rows: DataFrame,
    splitter: BatchSplitter,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_id, batch_df)`` pairs for the ``rows`` not yet in ``input_store``.

    The first batch overwrites any partially written batch before the job can read it. At least one
    batch is yielded, even if empty, since the job may have stopped before processing all its input.
    """
    manifest = FileManifest(rows, f"{input_store.path}_sources")
    written_ids = overlapping_ids = input_store.batches()
    if (
        last_recorded_id := manifest.last_batch()
    ) is not None and manifest.has_only_grown():
        rows = manifest.new_rows()
        overlapping_ids = [
            batch_id for batch_id in written_ids if batch_id > last_recorded_id
        ]
    if overlapping_ids:
        with ScratchTable(
            rows.exceptAll(read_batches(overlapping_ids)), "undelivered"
        ) as pending:
            yield from enumerate(splitter(pending.rows), len(written_ids))
    else:
        yield from enumerate(splitter(rows), len(written_ids))
    manifest.record(input_store.batches()[-1])


def replay_rows(job: StreamJob, rows: DataFrame, splitter: BatchSplitter) -> DataFrame:
    """Replay stored ``rows`` through ``job`` as Parquet files and return its result."""
    input_store = BatchLog(
        job.spark, f"{job.folder}/inbox", rows.schema.toNullable().toDDL()
    )
    for batch_id, batch_df in _iter_pending_batches(
        input_store, input_store.read, rows, splitter
    ):
        input_store.append(batch_id, batch_df)
        reader = job.spark.readStream.schema(input_store.schema)
        job.start(
            reader.parquet(input_store.path, recursiveFileLookup=True)
        ).awaitTermination()
    return job.result()


def replay_files(
    job: StreamJob, lines: DataFrame, splitter: BatchSplitter
) -> DataFrame:
    """Replay archived ``lines`` through ``job`` as text files and return its result."""
    input_store = BatchFolders(job.spark, f"{job.folder}/inbox")

    def read_batches(batch_ids: list[int]) -> DataFrame:
        return text.with_file_name(
            text.read_lines(job.spark, list(map(input_store.folder, batch_ids)))
        )

    for batch_id, batch_df in _iter_pending_batches(
        input_store, read_batches, lines.select("file_name", "line"), splitter
    ):
        input_store.write(batch_id, archive.file_writer(batch_df))
        job.start(text.stream_lines(job.spark, input_store.path)).awaitTermination()
    return job.result()

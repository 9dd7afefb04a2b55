"""Utilities for running Python functions on bounded-size Arrow batches in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from valence.folders import Folder
from valence.scratch import get_application_folder

Batches = Iterator[pa.RecordBatch]

_shipped_applications: set[str] = set()


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(resources.files("valence"), "valence"):
            archive.writestr(path, source)
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_applications:
        folder = Folder(spark, get_application_folder(spark))
        sc.addPyFile(
            folder.add_file(f"library-{uuid.uuid4().hex}.zip", _build_library_archive())
        )
        _shipped_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused, so Arrow would otherwise retain this task's buffers during the next.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound group sizes.

    Groups are expensive to process relative to their size in bytes, so the partition count is set
    explicitly to prevent Spark from coalescing partitions.
    """
    spark = df.sparkSession
    ship_library(spark)
    repartitioned_df = df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def _iter_key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    is_run_start = np.arange(len(batch)) == 0
    for key in keys:
        is_run_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, stop in pairwise([*np.flatnonzero(is_run_start).tolist(), len(batch)]):
        yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key_values, table)`` per group. Input must be sorted by non-null ``keys``."""
    runs = (run for batch in batches for run in _iter_key_runs(batch, keys))
    for key_values, group_runs in groupby(runs, itemgetter(0)):
        yield key_values, pa.Table.from_batches(
            [run_batch for _, run_batch in group_runs]
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Batches:
    """Split batches into slices with about ``chunk_bytes`` of ``column``. Long rows stay intact."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        chunk_indices = (np.cumsum(lengths) - lengths) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    ranges = np.repeat(starts - offsets[:-1], lengths)
    ranges += np.arange(offsets[-1])
    return ranges

"""Helpers for Spark session configuration and partition sizing."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Rows-per-partition thresholds: enough to justify using an idle core, enough to justify an extra
# task when all cores are busy, and the maximum for a single task.
_ROWS_PER_IDLE_CORE = 50_000
_ROWS_PER_TASK = 500_000
_MOST_ROWS_PER_TASK = 8_000_000

# Aggregating edges takes 10 to 20 times the input size in memory.
_AGGREGATED_BYTES_PER_TASK = 16 * 2**20
_AGGREGATED_ROWS_PER_TASK = 1_000_000
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The codegen cache only reuses generated code with the same class loader and class name.
_SHARED_CODE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

_DEFAULT_SETTINGS = _SHARED_CODE_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression dominates planning time in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Maximum number of IN-filter values pushed down to Parquet individually, which lets the scan skip
# the pages between them.
MOST_PUSHED_VALUES = 128

# Without this, shuffle files from every step stay on disk until the driver runs garbage collection.
_FREEING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Iterative jobs already account for data sizes and skewed keys, so adaptive query execution (AQE)
# only adds overhead by replanning after each shuffle.
_LOOP_SETTINGS = _SHARED_CODE_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    **_FREEING_SETTINGS,
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MOST_PUSHED_VALUES),
    "spark.sql.ui.explainMode": "simple",
}


def create_session(
    app_name: str = "valence",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with recommended defaults. The library works with any session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Static configs that were passed to a running session are recorded but cannot be set.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def create_iterative_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create a session for iterative jobs, with a fixed partition count sized for ``row_count``."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(spark, row_count))
    }
    return derive_session(spark, _LOOP_SETTINGS | shuffle_settings)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the ``with`` block, delete each query's shuffle files when the query finishes."""
    return session_settings(spark, _FREEING_SETTINGS)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def bounded_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Within the ``with`` block, limit the task size for aggregations over ``row_count`` rows.

    Intended for high-cardinality aggregations with nearly as many groups as rows. Existing settings
    that produce smaller tasks are preserved.
    """
    max_bytes = _AGGREGATED_BYTES_PER_TASK
    overrides = {
        key: min(max_bytes, _parse_bytes(spark.conf.get(key, str(max_bytes))))
        for key in _TASK_SIZE_SETTINGS
    }
    configured_count = spark.conf.get(
        _FIRST_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    overrides[_FIRST_PARTITIONS] = max(
        int(configured_count), ceil(row_count / _AGGREGATED_ROWS_PER_TASK)
    )
    return session_settings(spark, {key: str(size) for key, size in overrides.items()})


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for data that AQE cannot resize: caches and streaming state."""
    configured_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / _ROWS_PER_IDLE_CORE)
    )
    target_count = max(2, cores, ceil(row_count / _ROWS_PER_TASK))
    return max(
        min(configured_count, target_count), ceil(row_count / _MOST_ROWS_PER_TASK)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]

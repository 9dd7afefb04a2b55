"""Helpers for building inputs and comparing results."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

import duckdb
import pyarrow as pa
import pytest

from tests.networks import arrow_table
from valence.graph import SignedGraph
from valence.sources.tables import EDGE_SCHEMA, SCHEMAS, VERTEX_SCHEMA, table_path


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def create_graph(spark, vertices, edges):
    vertices_df = create_df(spark, [(vertex,) for vertex in vertices], VERTEX_SCHEMA)
    return SignedGraph.from_tables(vertices_df, create_df(spark, edges, EDGE_SCHEMA))


def random_edges(num_vertices, count):
    rng = random.Random(1)
    return [
        (*rng.sample(range(num_vertices), 2), rng.random() < 0.75) for _ in range(count)
    ]


@contextmanager
def task_totals(spark):
    """Collect ``shuffled_rows`` and ``read_rows`` for the Spark jobs started in the block.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage for job in jobs for stage in job.stageIds}
    ):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(), read_rows=stage.inputRecords()
        )
    assert metrics["shuffled_rows"]


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def collect_sorted_rows(source):
    """Convert a DataFrame, Arrow table or rows to sorted tuples with naive UTC timestamps."""
    if hasattr(source, "toArrow"):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = (row.values() for row in source.to_pylist())
    rows = [tuple(map(_normalize_value, row)) for row in source]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual, expected, rel=1e-9):
    """Assert that the rows match in any order, comparing floats with relative tolerance ``rel``."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=rel, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    assert collect_sorted_rows(actual) == [
        tuple(map(approx_if_float, row)) for row in collect_sorted_rows(expected)
    ]


def run_query(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


@dataclass
class JobOutcome:
    """A job's result, with access to its input data."""

    job: str
    data_dir: str
    table: pa.Table

    @cached_property
    def rows(self):
        return collect_sorted_rows(self.table)

    @cached_property
    def edges(self):
        return self.select("FROM signed_edges")

    @cached_property
    def listed(self):
        return {vertex for (vertex,) in self.select("FROM vertex_list")}

    def select(self, sql):
        return collect_sorted_rows(run_query(self.data_dir, sql))


def parametrize_jobs(jobs, *datasets):
    """Parametrize the ``outcome`` fixture over one or more jobs and each named dataset."""
    job_names = [jobs] if isinstance(jobs, str) else jobs
    cases = [(name, dataset) for dataset in datasets for name in job_names]
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids="-".join)

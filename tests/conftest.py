"""Shared fixtures for Spark sessions, data directories and job runs."""

import os
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import networks
from tests.support import JobOutcome, create_graph
from valence.operators.skew import SLICE_ROWS_SETTING
from valence.plans.catalog import JOBS
from valence.scratch import ScratchTable
from valence.session import create_session, derive_session

# Force small data through the large-data code paths: salted joins, pre-filters, sliced windows.
# The time zone has a DST transition during the synthetic feed, which must not affect any result.
_STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("valence-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    return derive_session(spark, _STRESS_SETTINGS)


@pytest.fixture
def written(monkeypatch):
    """Record the row counts, by label, of scratch tables written from the test's own thread."""
    counts = defaultdict(list)
    original_init = ScratchTable.__init__
    test_thread = threading.get_ident()

    def recording_init(table, rows, label, **metrics):
        original_init(table, rows, label, **metrics)
        if threading.get_ident() == test_thread:
            counts[label].append(table.count)

    monkeypatch.setattr(ScratchTable, "__init__", recording_init)
    return counts


@pytest.fixture
def small_graph(spark):
    return create_graph(spark, networks.SMALL_VERTICES, networks.SMALL_EDGES)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    synthetic_datasets = {
        "awkward": networks.edge_case_tables(),
        "loops": networks.self_loop_tables(),
        "shapes": networks.topology_tables(),
        "empty": {},
    }
    synthetic_dirs = {
        name: networks.write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in synthetic_datasets.items()
    }
    data_root = os.environ["TEST_DATA_DIR"]
    return synthetic_dirs | {
        name: f"{data_root}/{name}" for name in ("sf0.001", "sf0.01")
    }


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, data_dirs):
    """Run the selected tests' jobs concurrently, as one job on tiny data leaves most cores idle."""

    def run_job(job, dataset):
        session = derive_session(
            spark, _STRESS_SETTINGS if dataset == "awkward" else {}
        )
        result_df = JOBS[job](session, data_dirs[dataset])
        assert result_df.sparkSession is session
        return JobOutcome(job, data_dirs[dataset], result_df.toArrow())

    selected_cases = dict.fromkeys(
        item.callspec.params["outcome"]
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max(1, spark.sparkContext.defaultParallelism // 2))
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, job_runs):
    return job_runs[request.param].result()


def pytest_collection_modifyitems(items):
    """Order tests that wait on background jobs last, so the others run in the meantime."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)

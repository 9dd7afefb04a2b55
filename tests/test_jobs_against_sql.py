"""Test that each job with a DuckDB reference query matches its columns and rows."""

from importlib import import_module
from importlib.util import find_spec

from tests.support import assert_rows_equal, run_query, parametrize_jobs
from valence.plans.catalog import JOBS


def _get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{job_name.upper()}_SQL", None
    )


@parametrize_jobs(
    [name for name in JOBS if _get_reference_sql(name)],
    "sf0.001",
    "awkward",
    "loops",
    "empty",
)
def test_job_matches_reference_sql(outcome):
    expected = run_query(outcome.data_dir, _get_reference_sql(outcome.job))
    assert outcome.table.column_names == expected.column_names
    assert_rows_equal(outcome.rows, expected)

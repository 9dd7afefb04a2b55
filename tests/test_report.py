"""Tests for report output files and their overwrite behaviour on reruns."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.networks import SMALL_EDGES, SMALL_VERTICES
from tests.support import assert_rows_equal, create_graph, parametrize_jobs
from valence import report
from valence.cli import main
from valence.graph import SignedGraph
from valence.operators.distributions import degree_distribution
from valence.plans.catalog import JOBS
from valence.sources.tables import read_graph, table_path

SMALL_REPORT = {
    "degree_dist": "0,0.25\n1,0.125\n2,0.125\n4,0.25\n5,0.125\n6,0.125\n",
    "in-degree_dist": "0,0.5\n2,0.25\n3,0.125\n4,0.125\n",
    "out-degree_dist": "0,0.375\n1,0.25\n2,0.125\n3,0.125\n4,0.125\n",
    "out-degree_friend_dist": "0,0.5\n1,0.375\n3,0.125\n",
    "out-degree_foe_dist": "0,0.625\n1,0.125\n2,0.25\n",
    "avg_degree": "Average degree,2.75\n",
    "max_degree": "Maximum Degree,6\n",
    "vertex_max_friend": "1,3\n",
    "vertex_max_foe": "2,2\n",
    "avg_ratio": "0,1.75\n",
}


def _files(report_dir):
    contents = {}
    for name in report.RESULTS:
        (csv_file,) = (report_dir / name).rglob("*.csv")
        contents[name] = csv_file.read_text()
    return contents


@pytest.fixture
def list_arguments(tmp_path):
    lines = [
        f"{src} {dst} {'+1' if is_friend else '-1'}"
        for src, dst, is_friend in SMALL_EDGES
    ]
    (tmp_path / "edges").write_text(
        "\n".join(["% source target sign", *lines, "broken"])
    )
    (tmp_path / "vertices").write_text("\n".join(map(str, SMALL_VERTICES)))
    return [f"--{name}={tmp_path / name}" for name in ("vertices", "edges", "output")]


def test_report_command_writes_report(list_arguments, tmp_path, capsys):
    assert main(["report", *list_arguments]) == 0
    assert _files(tmp_path / "output") == SMALL_REPORT
    assert "Average degree" in capsys.readouterr().out


def test_strict_mode_fails_before_writing_output(list_arguments, tmp_path, capsys):
    assert main(["report", "--strict", *list_arguments]) == 1
    assert "'broken'" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_load_command_output_is_valid_data_dir(spark, list_arguments, tmp_path):
    data_dir = str(tmp_path / "output")
    assert main(["load", *list_arguments]) == 0
    assert (
        main(["run", "friend_foe_ratios", "--data", data_dir, "--output", data_dir])
        == 0
    )

    assert_rows_equal(read_graph(spark, data_dir).edges, SMALL_EDGES)
    ratios_df = spark.read.parquet(table_path(data_dir, "friend_foe_ratios"))
    assert_rows_equal(ratios_df, [(1, 3, 1, 3.0), (2, 1, 2, 0.5)])


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@parametrize_jobs(list(JOBS), "empty")
def test_jobs_command_describes_all_output_columns(outcome, capsys):
    assert main(["jobs", outcome.job]) == 0
    quoted_text = " ".join(re.findall(r"``(.+?)``", capsys.readouterr().out, re.DOTALL))
    assert set(outcome.table.column_names) <= set(re.findall(r"\w+", quoted_text))


def test_rerun_overwrites_stale_and_partial_output(small_graph, tmp_path):
    # Simulate files left by a previous report and by a run that failed mid-write.
    for stale_file in (
        "degree_dist/part-7.csv",
        "avg_ratio/_temporary/0/task/part-0.csv",
    ):
        (tmp_path / stale_file).parent.mkdir(parents=True)
        (tmp_path / stale_file).write_text("99,0.5\n100,")
    (tmp_path / "notes.txt").write_text("not part of the report")

    lines_df = report.write_report(small_graph, str(tmp_path))

    assert _files(tmp_path) == SMALL_REPORT
    assert lines_df.count() == "".join(SMALL_REPORT.values()).count("\n")
    assert (tmp_path / "notes.txt").exists()


def test_empty_result_overwrites_output_with_empty_file(spark, small_graph, tmp_path):
    report.write_report(small_graph, str(tmp_path))
    report.write_report(create_graph(spark, [1, 2], [(1, 2, True)]), str(tmp_path))

    files = _files(tmp_path)
    assert files["vertex_max_foe"] == files["avg_ratio"] == ""
    assert files["out-degree_foe_dist"] == "0,1.0\n"


def test_failed_computation_preserves_previous_report(small_graph, tmp_path):
    report.write_report(small_graph, str(tmp_path))
    failing_df = small_graph.edges.filter(F.raise_error("unreadable").isNull())
    with pytest.raises(PySparkException, match="unreadable"):
        report.write_report(SignedGraph(small_graph.listing, failing_df), str(tmp_path))
    assert _files(tmp_path) == SMALL_REPORT


def test_saved_distributions_are_sorted_numerically_and_round_trip(spark, tmp_path):
    edges = [(1, 0, True)] * 2 + [(2, 0, True)] * 10
    distribution_df = degree_distribution(
        create_graph(spark, range(30_000), edges), ["out"]
    )
    report.write_distributions(distribution_df, str(tmp_path), ["out"])

    lines = next((tmp_path / "out-degree_dist").glob("*.csv")).read_text().splitlines()
    assert lines[1:] == ["2,3.3333333333333335E-5", "10,3.3333333333333335E-5"]
    saved_df = report.read_distributions(spark, str(tmp_path), ["out"])
    assert sorted(saved_df.collect()) == sorted(distribution_df.collect())

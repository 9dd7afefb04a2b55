"""Command-line interface: ``python -m valence <command>``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from valence import report
from valence.plans.catalog import JOBS
from valence.scratch import scratch_session
from valence.session import create_session
from valence.sources import text
from valence.sources.tables import write_graph, write_table


def _report_command(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = report.write_report_from_files(
        spark, args.vertices, args.edges, args.output, args.strict
    )
    summary = lines.filter(~lines.result.isin(*report.DISTRIBUTION_RESULTS.values()))
    summary.orderBy("result").show(truncate=False)


def _load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    quarantine_dir = None if args.strict else args.output
    write_graph(
        text.load_graph(spark, args.vertices, args.edges, quarantine_dir), args.output
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output)
        if takes_output_dir
        else job(spark, args.data)
    )
    if args.output:
        result = write_table(result, args.output, args.job)
    result.show(truncate=False)


def _describe_jobs(job_name: str | None) -> str:
    if job_name:
        return inspect.getdoc(JOBS[job_name])
    width = max(map(len, JOBS))
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    return "\n".join(
        f"{name:{width}}  {summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="valence", description="Analyse a friend/foe network."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default Spark's own setting"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    for name, action, help_text in (
        ("report", _report_command, "write the ten-result report for text lists"),
        ("load", _load_command, "turn text lists into a data folder of Parquet tables"),
    ):
        command = commands.add_parser(name, help=help_text)
        command.add_argument(
            "--vertices", required=True, help="vertex list: a file or a folder"
        )
        command.add_argument(
            "--edges", required=True, help="edge list: a file or a folder"
        )
        command.add_argument("--output", required=True, help="folder to write into")
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
        command.set_defaults(action=action)

    run = commands.add_parser("run", help="run a job on a data folder")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name shown by the jobs command"
    )
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--output", help="folder for the result and whatever else the job stores"
    )
    run.set_defaults(action=_run_command)

    jobs = commands.add_parser(
        "jobs", help="list the jobs, or describe one and its columns"
    )
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        sys.stdout.write(f"{_describe_jobs(args.job)}\n")
        return 0
    try:
        with scratch_session(create_session(master=args.master)) as spark:
            args.action(spark, args)
    except text.MalformedLineError as error:
        print(f"valence: {error}", file=sys.stderr)
        return 1
    return 0

"""Command-line interface: ``python -m valence.llm <job> --data <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from valence.llm import queries
from valence.scratch import scratch_session
from valence.session import create_session
from valence.sources.tables import write_table

_JOBS = (
    queries.toxicity_scores,
    queries.similar_embeddings,
    queries.source_mix,
    queries.packed_sequences,
    queries.exact_copies,
    queries.near_copies,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.formatted_conversations,
    queries.token_file_index,
    queries.license_notices,
    queries.spelling_variants,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and write its result to an output table named after the job."""
    jobs = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="valence.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="folder to write into")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    with scratch_session(create_session()) as spark:
        result = (
            job(spark, args.data, args.output)
            if takes_output_dir
            else job(spark, args.data)
        )
        write_table(result, args.output, args.job).show()


if __name__ == "__main__":
    main()

"""Run a text operator, with its production settings, on the tables of a data folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import session_builder

JOBS = (
    queries.benchmark_contamination,
    queries.compression_quality,
    queries.backoff_scores,
    queries.source_mixture,
    queries.token_counts,
    queries.licence_scan,
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.chat_examples,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="a new folder for the result, which is else shown"
        )

    args = parser.parse_args(argv)
    result = args.job(session_builder().getOrCreate(), args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()

"""Command-line interface for the corpus jobs: ``python -m starmart.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starmart.llm", description="Jobs that prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).replace("%", "%%").replace("``", "")
            )
            subparser.add_argument(
                "data_dir",
                help="the folder with the job's tables, such as documents.parquet",
            )
            subparser.add_argument(
                "output", help="a new folder for the result as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a built-in corpus job: ``python -m rowtide.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from rowtide.llm import queries
from rowtide.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "rowtide.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="folder of input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = session_builder(f"rowtide {args.name}").getOrCreate()
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

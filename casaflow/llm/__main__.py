"""CLI for the corpus operators: `python -m casaflow.llm NAME --data FOLDER --output NEW_FOLDER`."""

import argparse
from collections.abc import Sequence

from casaflow.llm.queries import QUERIES
from casaflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="casaflow.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of input tables, each as NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"casaflow-{args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""CLI entry point: `python -m stockferry.llm REPORT --corpus FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stockferry.llm import queries
from stockferry.runtime import Workspace
from stockferry.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report on a corpus directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stockferry.llm", description="Report on a corpus of training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(report).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=report.__doc__
            )
            subparser.add_argument(
                "--corpus",
                required=True,
                help="folder that holds documents.parquet and the like",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = get_session()
    with Workspace(spark):
        args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

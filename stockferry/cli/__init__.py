"""Command-line interface: `python -m stockferry COMMAND`. Each public function in `commands` is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from stockferry.cli import commands
from stockferry.cli.inputs import discover_snapshot_jobs
from stockferry.errors import MigrationError
from stockferry.runtime import Workspace
from stockferry.schemas import TARGET_SCHEMAS
from stockferry.session import get_session

_DATABASE_HELP = "a folder of Parquet tables, or a .json file with a JDBC connection's name, url and options"

# argparse settings for each command parameter. Parameters without a default are required.
_OPTIONS = {
    "source": {"help": _DATABASE_HELP},
    "target": {"help": _DATABASE_HELP},
    "sheet": {"help": "stock sheet CSV file or folder"},
    "snapshot": {"help": "snapshot folder"},
    "script": {"help": "script file or folder"},
    "table": {"choices": list(TARGET_SCHEMAS)},
    "query": {"help": "Spark SQL over the database's tables"},
    "name": {"help": "one of the jobs below"},
    "to": {"help": "folder to write to"},
    "work_dir": {"help": "folder for the job's exports, scripts and rejected rows"},
    "day": {"type": date.fromisoformat},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "stamped on the rows written; now by default",
    },
    "movements": {
        "action": "store_true",
        "help": "also migrate receipts and shipments",
    },
    "unique_keys": {
        "action": "store_true",
        "help": "fail a load whose natural key repeats",
    },
    "skip_refused": {
        "action": "store_true",
        "help": "quarantine a sheet with a wrong header or an unclosed quote",
    },
    "in_database": {
        "action": "store_true",
        "help": "have the database run the query, in its own dialect",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. On `MigrationError`, exit with the error message and a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockferry").setLevel(logging.INFO)
    spark = get_session()
    try:
        with Workspace(spark):
            result = command(spark, **options)
            if output_path:
                result.write.parquet(output_path)
            elif result is not None:
                result.show(truncate=60)
    except MigrationError as error:
        raise SystemExit(f"stockferry: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockferry", description="Migrate and reconcile an inventory database."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(commands).items():
        if (
            name.startswith("_")
            or getattr(command, "__module__", None) != commands.__name__
        ):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            default = (
                datetime.now() if parameter.name == "run_time" else parameter.default
            )
            arg_kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **arg_kwargs,
                **_OPTIONS[parameter.name],
            )
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output",
                help="write the result here as Parquet instead of showing its first rows",
            )
    job_help_lines = (
        f"  {name}: {job.__doc__}" for name, job in discover_snapshot_jobs().items()
    )
    subparsers.choices["job"].epilog = "\n".join(["jobs:", *job_help_lines])
    return parser

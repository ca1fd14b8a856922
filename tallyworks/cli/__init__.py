"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.cli import batch, results, streams
from tallyworks.cli.commands import Commands
from tallyworks.session import build_session
from tallyworks.storage.scratch import scratch_scope
from tallyworks.storage.store import Store

COMMANDS = (batch.commands, streams.commands, results.commands)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser(groups: Sequence[Commands] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a job on Spark."
    )
    parser.add_argument(
        "--master", help="where to run; without it, spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting, which overrides the library's defaults",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in groups:
        group.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    groups: Sequence[Commands] = COMMANDS,
) -> None:
    """Run a command in ``spark`` or a new session, and print the names of its output tables."""
    args = build_parser(groups).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = spark or build_session(
        f"tallyworks {args.command}", args.master, dict(args.conf)
    )
    with scratch_scope(spark):
        result = args.run(spark, args)
    if isinstance(result, Store):
        print(
            f"{result.root}, version {result.version}: {', '.join(result.table_names)}"
        )

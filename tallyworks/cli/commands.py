"""Helpers for declaring subcommands alongside their handlers."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], Any]


def argument(name: str, help_text: str, **options: Any) -> Argument:
    """Define an argument. ``options`` are passed to ``ArgumentParser.add_argument``."""
    if options.get("default") not in (None, []):
        help_text += " (default: %(default)s)"
    return name, {"help": help_text, **options}


def path(name: str, help_text: str) -> Argument:
    """Define a required path argument."""
    return argument(name, help_text, required=True, metavar="PATH")


def number(name: str, default: float, help_text: str) -> Argument:
    """Define an optional numeric argument with the same type as its default."""
    return argument(name, help_text, type=type(default), default=default, metavar="N")


def switch(name: str, help_text: str) -> Argument:
    """Define a boolean flag that defaults to false."""
    return argument(name, help_text, action="store_true")


INPUT = path("--input", "delivered text files, or a Parquet table")
OUTPUT = path("--output", "the job's output folder")
RATINGS = path(
    "--ratings", "tab-separated rating files, a Parquet table or a loaded folder"
)
MOVIES = path(
    "--movies", "a pipe-separated movie file, a Parquet table or a loaded folder"
)
MODEL = path("--model", "the folder of a saved model")


class Commands:
    """A subcommand registry. Each handler's name and docstring supply the command name and help."""

    def __init__(self) -> None:
        self._declared: list[tuple[Handler, tuple[Argument, ...]]] = []

    def command(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as a subcommand with ``arguments``."""

        def register(handler: Handler) -> Handler:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add every registered subcommand to an argument parser's ``subparsers``."""
        for handler, arguments in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for argument_name, options in arguments:
                parser.add_argument(argument_name, **options)

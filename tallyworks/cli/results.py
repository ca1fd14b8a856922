"""Subcommands that run a report or inspect a table, printing or exporting the rows."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks import plans, streaming
from tallyworks.cli.commands import Commands, argument, number, path
from tallyworks.plans.pair_tables import read_movie_pairs
from tallyworks.sources.tables import is_parquet, read_inferred_csv
from tallyworks.storage.store import Store

commands = Commands()

REPORT_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
DISPLAY_ARGUMENTS = (
    number("--rows", 20, "how many rows to print"),
    argument(
        "--export",
        "write all rows to this new folder instead of printing",
        metavar="PATH",
    ),
    argument(
        "--format",
        "of the export",
        choices=("parquet", "csv", "json"),
        default="parquet",
    ),
)


def find_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover public ``(spark, data_dir) -> DataFrame`` report functions, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__ == REPORT_SIGNATURE
        and not name.startswith("_")
    }


def _show_or_export(df: DataFrame, args: Namespace) -> None:
    if args.export:
        df.write.format(args.format).options(header=True, escape='"').save(args.export)
    else:
        df.printSchema()
        df.show(args.rows, truncate=False)


@commands.command(
    argument(
        "name", "one of: %(choices)s", choices=sorted(find_reports()), metavar="NAME"
    ),
    path("--data", "the folder of the standard Parquet tables"),
    *DISPLAY_ARGUMENTS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report against a directory of the standard tables."""
    _show_or_export(find_reports()[args.name](spark, args.data), args)


@commands.command(
    argument(
        "path", "a job's output folder, a Parquet table, or CSV files with a header"
    ),
    argument("--table", "which table of an output folder", metavar="NAME"),
    argument(
        "--order-by", "columns to sort by", nargs="+", default=[], metavar="COLUMN"
    ),
    *DISPLAY_ARGUMENTS,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print a table's row count, schema and first rows, or export it."""
    store = Store(spark, args.path)
    if store.version:
        if args.table not in store:
            raise SystemExit(f"--table must be one of: {', '.join(store.table_names)}")
        df = store.read(args.table)
    elif is_parquet(spark, args.path):
        df = spark.read.parquet(args.path)
    else:
        df = read_inferred_csv(spark, args.path)
    print(f"{df.count()} rows")
    _show_or_export(df.orderBy(args.order_by) if args.order_by else df, args)


@commands.command(argument("path", "a job's output folder"))
def unused(spark: SparkSession, args: Namespace) -> None:
    """List folders used only by old versions; safe to delete when no job or reader is active."""
    for folder in Store(spark, args.path).unused_folders():
        print(folder)


@commands.command(
    argument("path", "the output folder of pair-table"),
    argument("--movie", "the movie's id", type=int, required=True, metavar="ID"),
    *DISPLAY_ARGUMENTS,
)
def pairs_of(spark: SparkSession, args: Namespace) -> None:
    """Print a movie's pairs from a stored pair table without reading the ratings."""
    _show_or_export(read_movie_pairs(Store(spark, args.path), args.movie), args)

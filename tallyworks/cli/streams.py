"""Streaming subcommands. Each runs until stopped or, with ``--drain``, until input is exhausted."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cli.commands import (
    MODEL,
    MOVIES,
    OUTPUT,
    Commands,
    argument,
    number,
    path,
    switch,
)
from tallyworks.functions.times import SlidingWindows
from tallyworks.operators.regression import RegressionTree
from tallyworks.sources import feeds
from tallyworks.sources.lines import PARQUET, TEXT, stream_lines
from tallyworks.sources.logs import MAX_OUT_OF_ORDER_SECONDS
from tallyworks.storage.store import Store
from tallyworks.streaming import endpoints, intake, movies, orders, pricing, traffic
from tallyworks.streaming.sink import Sink

commands = Commands()

DRAIN = switch("--drain", "process what has arrived, then end")
STREAM_ARGUMENTS = (
    path("--input", "the folder to watch for text or Parquet files"),
    argument(
        "--input-format", "needed if the folder is still empty", choices=(TEXT, PARQUET)
    ),
    OUTPUT,
    DRAIN,
    number("--interval", 0, "least seconds between the starts of two batches"),
    argument(
        "--files-per-batch", "take no more files in one batch", type=int, metavar="N"
    ),
)
WINDOW_ARGUMENTS = (
    number("--window", SlidingWindows.length_seconds, "length of a window in seconds"),
    number(
        "--slide",
        SlidingWindows.slide_seconds,
        "seconds between the starts of two windows",
    ),
)
MAX_LATENESS = number(
    "--disorder",
    MAX_OUT_OF_ORDER_SECONDS,
    "seconds by which lines may come out of order",
)


def _build_sink(args: Namespace) -> Sink:
    return Sink(args.output, args.drain, args.interval)


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_lines(
        spark, args.input, args.files_per_batch, file_format=args.input_format
    )


def _read_record_stream(
    spark: SparkSession, args: Namespace, feed: feeds.Feed
) -> DataFrame:
    return feed.stream(spark, args.input, args.files_per_batch, args.input_format)


def _build_windows(args: Namespace) -> SlidingWindows:
    return SlidingWindows(args.window, args.slide)


@commands.command(
    *STREAM_ARGUMENTS,
    *WINDOW_ARGUMENTS,
    switch(
        "--wall-clock",
        "count a line when it is read, not at its stored time of arrival",
    ),
    switch(
        "--console",
        "print the busiest rows after each batch instead of storing the table",
    ),
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain sorted request counts per endpoint over sliding windows."""
    lines = _read_log_stream(spark, args)
    sink = _build_sink(args)
    windows = _build_windows(args)
    if args.console:
        endpoints.start_console_monitor(
            lines, sink, args.wall_clock, windows
        ).awaitTermination()
    else:
        endpoints.start_monitor(lines, sink, args.wall_clock, windows).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    *WINDOW_ARGUMENTS,
    number("--max-delay", 60, "seconds that a line may be late"),
)
def closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Append endpoint counts as each event-time window closes."""
    lines = _read_log_stream(spark, args)
    endpoints.start_closed_windows(
        lines, _build_sink(args), args.max_delay, _build_windows(args)
    ).wait()


@commands.command(*STREAM_ARGUMENTS)
def endpoint_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals per endpoint."""
    endpoints.start_endpoint_totals(
        _read_log_stream(spark, args), _build_sink(args)
    ).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    *WINDOW_ARGUMENTS,
    number("--min-requests", 5, "requests that a window needs for an alert"),
    number("--max-error-rate", 0.2, "share of server errors that is still tolerated"),
    MAX_LATENESS,
)
def error_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each window whose server error rate exceeds the threshold."""
    settings = (
        args.min_requests,
        args.max_error_rate,
        _build_windows(args),
        args.disorder,
    )
    traffic.start_error_alerts(
        _read_log_stream(spark, args), _build_sink(args), *settings
    ).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    *WINDOW_ARGUMENTS,
    number("--max-hits", 20, "lines allowed a host per window"),
    MAX_LATENESS,
)
def host_bursts(spark: SparkSession, args: Namespace) -> None:
    """Flag hosts that send too many requests within a window."""
    settings = args.max_hits, _build_windows(args), args.disorder
    traffic.start_host_bursts(
        _read_log_stream(spark, args), _build_sink(args), *settings
    ).wait()


@commands.command(*STREAM_ARGUMENTS, *WINDOW_ARGUMENTS, MAX_LATENESS)
def active_hosts(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of distinct active hosts per window."""
    traffic.start_active_hosts(
        _read_log_stream(spark, args),
        _build_sink(args),
        _build_windows(args),
        args.disorder,
    ).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    number("--gap", 30, "longest pause within a visit, in minutes"),
    MAX_LATENESS,
)
def visits(spark: SparkSession, args: Namespace) -> None:
    """Sessionize requests by host and append each session when it closes."""
    traffic.start_visits(
        _read_log_stream(spark, args), _build_sink(args), args.gap, args.disorder
    ).wait()


@commands.command(*STREAM_ARGUMENTS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Parse raw log lines into a typed archive partitioned by date and hour."""
    intake.start_archive(_read_log_stream(spark, args), _build_sink(args)).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    number("--memory", 3600, "seconds within which a repeat is a resend"),
)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate log lines resent by servers."""
    intake.start_resend_filter(
        _read_log_stream(spark, args), _build_sink(args), args.memory
    ).wait()


@commands.command(*STREAM_ARGUMENTS)
def running_spend(spark: SparkSession, args: Namespace) -> None:
    """Maintain total spend per customer as orders arrive."""
    orders.start_spend_totals(
        _read_record_stream(spark, args, feeds.ORDERS), _build_sink(args)
    ).wait()


@commands.command(*STREAM_ARGUMENTS)
def movie_averages(spark: SparkSession, args: Namespace) -> None:
    """Maintain the rater count and mean rating per movie as ratings arrive."""
    movies.start_movie_averages(
        _read_record_stream(spark, args, feeds.RATINGS), _build_sink(args)
    ).wait()


@commands.command(*STREAM_ARGUMENTS, MODEL)
def price_sales(spark: SparkSession, args: Namespace) -> None:
    """Predict prices for incoming house sales using a saved regression tree."""
    tree = RegressionTree.load(Store(spark, args.model))
    pricing.start_pricing(
        _read_record_stream(spark, args, feeds.SALES), tree, _build_sink(args)
    ).wait()


@commands.command(
    *STREAM_ARGUMENTS,
    path("--ratings", "the folder to watch for rating files"),
    MOVIES,
    MODEL,
    number("--retrain-every", 600, "least seconds between the starts of two fits"),
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Serve recommendation requests from a nightly model while retraining it on new ratings."""
    movies.start_recommender(
        _read_record_stream(spark, args, feeds.REQUESTS),
        stream_lines(spark, args.ratings),
        feeds.MOVIES.read_current(spark, args.movies),
        Sink(args.model, args.drain, args.retrain_every),
        _build_sink(args),
    ).wait()

"""Streaming access log monitoring: server error alerts, scanners, sessions and active host counts.

These jobs use ``arrived_at`` as event time and tolerate input that is up to ``disorder_seconds``
out of order. State for finalized windows and sessions is evicted, and lines that exceed the
tolerance are recorded in the ``late_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import weblog
from tallyworks.functions.times import SlidingWindows, window_bounds
from tallyworks.operators.columns import with_columns_no_pushdown
from tallyworks.sources.logs import (
    MAX_OUT_OF_ORDER_SECONDS,
    with_arrival_watermark,
    stream_log_table,
)
from tallyworks.storage.store import DELETED_COLUMN
from tallyworks.streaming.late_lines import OrderedLogSink
from tallyworks.streaming.sink import Sink, StreamJob

# HyperLogLog sketches with 2 ** 13 registers count hosts with a standard error of about 1.1%.
HOST_SKETCH_BITS = 13


def _with_host(lines: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(lines, host=weblog.host(F.col("raw_line")))
    return parsed.filter(F.col("host") != "")


def start_error_alerts(
    lines: DataFrame,
    sink: Sink,
    min_requests: int = 5,
    max_error_rate: float = 0.2,
    windows: SlidingWindows = SlidingWindows(),
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> StreamJob:
    """Maintain a table of windows whose server error rate exceeds ``max_error_rate``.

    An alert is written as soon as an open window with at least ``min_requests`` requests exceeds
    the threshold, and is deleted if the window no longer exceeds it.
    """
    status = F.col("status")
    parsed = with_columns_no_pushdown(lines, status=weblog.status(F.col("raw_line")))
    is_alert = (F.col("requests") >= min_requests) & (
        F.col("error_rate") > max_error_rate
    )
    rates = (
        with_arrival_watermark(parsed.filter(status.isNotNull()), disorder_seconds)
        .groupBy(windows.over("arrived_at"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(weblog.is_server_error(status)).alias("server_errors"),
        )
        .select(*window_bounds(), "requests", "server_errors")
        .withColumn("error_rate", F.col("server_errors") / F.col("requests"))
    )
    log_sink = OrderedLogSink(sink, lines, disorder_seconds)
    return log_sink.upsert(
        rates.withColumn(DELETED_COLUMN, ~is_alert), "error_alerts", ["window_start"]
    )


def start_host_bursts(
    lines: DataFrame,
    sink: Sink,
    max_hits: int = 20,
    windows: SlidingWindows = SlidingWindows(),
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> StreamJob:
    """Maintain a table of hosts, each added as soon as it exceeds ``max_hits`` hits in a window."""
    is_client_error = weblog.is_client_error(weblog.status(F.col("raw_line")))
    bursts = (
        with_arrival_watermark(
            _with_host(lines).withColumn("client_error", is_client_error),
            disorder_seconds,
        )
        .groupBy(windows.over("arrived_at"), "host")
        .agg(
            F.count("*").alias("hits"),
            F.count_if("client_error").alias("client_errors"),
        )
        .filter(F.col("hits") > max_hits)
        .select(
            F.col("window.start").alias("window_start"), "host", "hits", "client_errors"
        )
    )
    log_sink = OrderedLogSink(sink, lines, disorder_seconds)
    return log_sink.upsert(bursts, "host_bursts", ["window_start", "host"])


def start_active_hosts(
    lines: DataFrame,
    sink: Sink,
    windows: SlidingWindows = SlidingWindows(),
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> StreamJob:
    """Maintain a table of hits and approximate distinct hosts, using one HLL sketch per window."""
    estimated_hosts = F.hll_sketch_estimate(F.hll_sketch_agg("host", HOST_SKETCH_BITS))
    counts = (
        with_arrival_watermark(_with_host(lines), disorder_seconds)
        .groupBy(windows.over("arrived_at"))
        .agg(F.count("*").alias("hits"), estimated_hosts.alias("estimated_hosts"))
        .select(*window_bounds(), "hits", "estimated_hosts")
    )
    log_sink = OrderedLogSink(sink, lines, disorder_seconds)
    return log_sink.upsert(counts, "active_hosts", ["window_start"])


def start_visits(
    lines: DataFrame,
    sink: Sink,
    gap_minutes: int = 30,
    disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
) -> StreamJob:
    """Sessionize log lines by host and append each session once it closes.

    Inactivity longer than ``gap_minutes`` starts a new session. A session closes when event time
    is more than the gap plus ``disorder_seconds`` past its last line.
    """
    parsed = _with_host(lines).withColumn(
        "size", weblog.content_size(F.col("raw_line"))
    )
    sessions = (
        # Add 1 ms: Spark closes a session when the watermark reaches its end, before passing it.
        parsed.withWatermark("arrived_at", f"{disorder_seconds} seconds 1 millisecond")
        .groupBy("host", F.session_window("arrived_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            F.count("*").alias("hits"),
            weblog.total_bytes(F.col("size")).alias("total_bytes"),
        )
    )
    log_sink = OrderedLogSink(sink, lines, disorder_seconds)
    return log_sink.append(sessions.drop("session_window"), "visits")


def error_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with at least five requests and a server error rate above 20%."""
    lines = stream_log_table(spark, data_dir)
    return start_error_alerts(lines, Sink.scratch(spark, "alerts")).wait().read()


def host_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that sent more than 20 requests within a window, such as scanners."""
    lines = stream_log_table(spark, data_dir)
    return start_host_bursts(lines, Sink.scratch(spark, "bursts")).wait().read()


def distinct_hosts_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct host count for each window."""
    lines = stream_log_table(spark, data_dir)
    return start_active_hosts(lines, Sink.scratch(spark, "hosts")).wait().read()


def host_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions that had closed by the end of the log."""
    lines = stream_log_table(spark, data_dir)
    return start_visits(lines, Sink.scratch(spark, "visits")).wait().read()

"""Streaming request counts per endpoint from the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions import weblog
from tallyworks.functions.times import SlidingWindows, seconds_between
from tallyworks.plans.weblogs import parse_lines, sliding_endpoint_counts, with_log_time
from tallyworks.sources.deliveries import VERDICT_OK, accepted, filter_rejected_lines
from tallyworks.sources.logs import stream_log_table
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import Replace
from tallyworks.streaming.sink import Sink, StreamJob


def _monitored_counts(
    lines: DataFrame, wall_clock: bool, windows: SlidingWindows
) -> DataFrame:
    if wall_clock:
        lines = lines.withColumn("arrived_at", F.current_timestamp())
    return sliding_endpoint_counts(lines, windows=windows)


def _sort_by_hits_desc(counts_df: DataFrame) -> DataFrame:
    return counts_df.orderBy(F.desc("hits"))


def start_monitor(
    lines: DataFrame,
    sink: Sink,
    wall_clock: bool = False,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamJob:
    """Publish sliding-window counts per endpoint after each batch, sorted by descending hits.

    Windows use ``arrived_at``, or processing time if ``wall_clock`` is set. Late lines are never
    dropped and state is never evicted, so the table grows without bound.
    Use :func:`start_closed_windows` for jobs that run indefinitely.
    """

    def build_sorted_replacement(batch_df: DataFrame) -> Replace:
        # Materialize first: a sort samples its input, which would update all state a second time.
        return Replace(_sort_by_hits_desc(materialize(batch_df, "counts")))

    counts_df = _monitored_counts(lines, wall_clock, windows)
    job = sink.commit_batches(
        counts_df, "endpoint_counts", "complete", build_sorted_replacement
    )
    return StreamJob(job.queries, lambda: _sort_by_hits_desc(job.read()))


def start_console_monitor(
    lines: DataFrame,
    sink: Sink,
    wall_clock: bool = False,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Like :func:`start_monitor`, but print the top rows instead of storing the table."""
    return sink.console(
        _sort_by_hits_desc(_monitored_counts(lines, wall_clock, windows)), "counts"
    )


def start_closed_windows(
    lines: DataFrame,
    sink: Sink,
    max_delay_seconds: int = 60,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamJob:
    """Count requests by event time, appending each window once it closes and evicting its state.

    Lines with a missing or future timestamp, or a delay over ``max_delay_seconds``, are routed to
    ``set_aside`` before the watermark is applied. This stops a skewed clock from closing windows
    early, and ensures no accepted line is dropped as late if the stream is in arrival order.
    """
    delay = seconds_between(F.col("logged_at"), F.col("arrived_at"))
    rejection_reason = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > max_delay_seconds, "late")
    )
    validated_df = with_log_time(lines).withColumn(
        "verdict", rejection_reason.otherwise(VERDICT_OK)
    )
    on_time_df = accepted(validated_df).withWatermark(
        "logged_at", f"{max_delay_seconds} seconds"
    )
    counts_df = sliding_endpoint_counts(on_time_df, "logged_at", windows)
    rejected_df = filter_rejected_lines(validated_df, ["arrived_at", "logged_at"])
    job = sink.append_files(counts_df, "closed_windows")
    return job.alongside(sink.append_files(rejected_df, "set_aside"))


def start_endpoint_totals(lines: DataFrame, sink: Sink) -> StreamJob:
    """Upsert each endpoint's running hit count, total bytes, and first and last arrival times."""
    totals_df = (
        parse_lines(lines)
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("hits"),
            weblog.total_bytes(weblog.content_size(F.col("raw_line"))).alias(
                "total_bytes"
            ),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return sink.upsert(totals_df, "endpoint_totals", ["endpoint"])


def endpoint_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's final counts per endpoint and 30-second window, by descending hits."""
    lines = stream_log_table(spark, data_dir)
    return start_monitor(lines, Sink.scratch(spark, "monitor")).wait().read()


def endpoint_monitor_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's final counts using only ``raw_line``, windowed by processing time."""
    lines = stream_log_table(spark, data_dir).select("raw_line")
    return (
        start_monitor(lines, Sink.scratch(spark, "monitor"), wall_clock=True)
        .wait()
        .read()
    )


def endpoint_counts_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts per endpoint for each closed event-time window."""
    lines = stream_log_table(spark, data_dir)
    return start_closed_windows(lines, Sink.scratch(spark, "windows")).wait().read()


def endpoint_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored running totals per endpoint after streaming the entire log."""
    lines = stream_log_table(spark, data_dir)
    return start_endpoint_totals(lines, Sink.scratch(spark, "endpoints")).wait().read()

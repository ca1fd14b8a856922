"""Batch reports over access logs. Streaming jobs reuse the parsing and the windowed counts."""

import datetime
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import weblog
from tallyworks.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    SlidingWindows,
    seconds_between,
    time_bucket_start,
    utc_date,
    window_bounds,
)
from tallyworks.operators.columns import with_columns_no_pushdown
from tallyworks.operators.quantiles import approximate_percentiles
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.logs import read_log
from tallyworks.sources.tables import read_table, table_path
from tallyworks.storage.scratch import new_scratch_folder
from tallyworks.storage.store import ReplacePartitions, Store

COUNTS_TABLE = "counts"
# Number of endpoints that the frequent-items sketch tracks per possible heavy hitter.
SKETCH_ENTRIES_PER_HEAVY_HITTER = 100
# Arrival delay buckets and their upper bounds in seconds.
DELAY_BUCKETS = {"within_10s": 10, "within_1m": 60, "within_10m": 600}
# The server name is the log file name up to the first dash or dot.
SERVER_PATTERN = r"([^/.-]*)[^/]*$"


def _raw_line() -> Column:
    return F.col("raw_line")


def log_fields() -> dict[str, Column]:
    """Return the seven fields of ``raw_line``. If unmatched, strings are empty and numbers null."""
    line = _raw_line()
    return {
        "host": weblog.host(line),
        "time_text": weblog.time_text(line),
        "http_method": weblog.http_method(line),
        "endpoint": weblog.endpoint(line),
        "protocol": weblog.protocol(line),
        "status": weblog.status(line),
        "content_size": weblog.content_size(line).try_cast("int"),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the seven log fields to a batch or streaming DataFrame. Spark prunes unused fields."""
    return lines.withColumns(log_fields())


def with_log_time(lines: DataFrame) -> DataFrame:
    """Add each line's event time as ``logged_at``, or null if it has no valid timestamp."""
    return with_columns_no_pushdown(lines, logged_at=weblog.logged_at(_raw_line()))


def sliding_endpoint_counts(
    lines: DataFrame,
    time_col: str = "arrived_at",
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count ``hits`` per endpoint and window over ``time_col``, for batch or streaming input."""
    counts = parse_lines(lines).groupBy(windows.over(time_col), "endpoint").count()
    return counts.select(*window_bounds(), "endpoint", F.col("count").alias("hits"))


def compute_pattern_coverage(lines: DataFrame) -> DataFrame:
    """Count the lines per file that fail each of the five patterns, and those that match all."""
    mismatch_flags = {
        "no_host": weblog.host(_raw_line()) == "",
        "no_time": ~_raw_line().rlike(weblog.TIME_PATTERN),
        "no_request": ~_raw_line().rlike(weblog.REQUEST_PATTERN),
        "no_status": ~_raw_line().rlike(weblog.STATUS_PATTERN),
        "no_size": ~_raw_line().rlike(weblog.SIZE_PATTERN),
    }
    return (
        lines.withColumns(mismatch_flags)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(name).alias(name) for name in mismatch_flags),
            F.count_if(~reduce(or_, map(F.col, mismatch_flags))).alias("fully_matched"),
        )
    )


def find_busiest_endpoints(
    lines: DataFrame, top_n: int = 10, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Return each window's ``top_n`` busiest endpoints with their share of its traffic."""
    counts = sliding_endpoint_counts(lines, windows=windows)
    busiest = top_n_per_group(
        counts, ["window_start"], [F.desc("hits"), "endpoint"], top_n
    )
    # Compute totals from timestamps alone, so no task has to process all endpoints of a window.
    totals = lines.groupBy(
        windows.over("arrived_at").start.alias("window_start")
    ).count()
    share = (F.col("hits") / F.col("count")).alias("traffic_share")
    return busiest.join(totals, "window_start").select(
        "window_start", "place", "endpoint", "hits", share
    )


def summarize_endpoint_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate requests, exact distinct hosts, errors and bytes served per endpoint.

    Pre-aggregating by endpoint and host avoids skew by spreading a hot endpoint across tasks.
    """
    status = F.col("status")
    error_columns = ("client_errors", "server_errors")
    host_bytes = F.col("total_bytes")
    return (
        parse_lines(lines)
        .groupBy("endpoint", "host")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(weblog.is_client_error(status)).alias("client_errors"),
            F.count_if(weblog.is_server_error(status)).alias("server_errors"),
            weblog.total_bytes(weblog.content_size(_raw_line())).alias("total_bytes"),
        )
        .groupBy("endpoint")
        .agg(
            F.sum("hits").alias("hits"),
            F.count_if(F.col("host") != "").alias("hosts"),
            *(F.sum(name).alias(name) for name in error_columns),
            F.when(F.every(host_bytes.isNotNull()), F.try_sum(host_bytes)).alias(
                "total_bytes"
            ),
        )
    )


def detect_traffic_spikes(
    lines: DataFrame,
    min_hits: int = 10,
    factor: float = 3,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Find windows where an endpoint has over ``factor`` times its hits in the preceding window.

    Each count is also emitted for the window that starts where its own ends, and a second
    aggregation combines the two. Unlike a window function partitioned by endpoint, this avoids
    skew on hot endpoints.
    """

    def build_entry(start_col: str, hits: Column, previous_hits: Column) -> Column:
        start = F.col(start_col).alias("window_start")
        return F.struct(start, hits.alias("hits"), previous_hits.alias("previous_hits"))

    hits, zero = F.col("hits"), F.lit(0).cast("long")
    entries = F.array(
        build_entry("window_start", hits, zero), build_entry("window_end", zero, hits)
    )
    return (
        sliding_endpoint_counts(lines, windows=windows)
        .select("endpoint", F.inline(entries))
        .groupBy("window_start", "endpoint")
        .agg(F.sum("hits").alias("hits"), F.sum("previous_hits").alias("previous_hits"))
        .filter((hits >= min_hits) & (hits > factor * F.col("previous_hits")))
    )


def summarize_lateness(
    lines: DataFrame, slot_seconds: int = SlidingWindows.slide_seconds
) -> DataFrame:
    """Count lines by arrival hour and delay bucket, and those arriving outside their time slot."""
    logged = F.col("logged_at")
    arrived = F.col("arrived_at")
    delay = seconds_between(logged, arrived)
    delay_bucket = F.when(logged.isNull(), "no_time").when(delay < 0, "early")
    for name, upper_bound in DELAY_BUCKETS.items():
        delay_bucket = delay_bucket.when(delay <= upper_bound, name)
    is_misplaced = time_bucket_start(logged, slot_seconds) != time_bucket_start(
        arrived, slot_seconds
    )
    return (
        with_log_time(lines)
        .groupBy(
            time_bucket_start(arrived, SECONDS_PER_HOUR).alias("arrival_hour"),
            delay_bucket.otherwise("later").alias("band"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_misplaced).alias("misplaced"),
        )
    )


def detect_stalled_minutes(
    lines: DataFrame,
    max_delay_seconds: int = 60,
    min_late_lines: int = 3,
    server_pattern: str = SERVER_PATTERN,
) -> DataFrame:
    """Find the event-time minutes in which most of a server's lines arrived late.

    At least ``min_late_lines`` must be late. Individual late lines are common and land in later
    files, so lines are grouped by server rather than by file. Offsets of a day or more indicate
    clock skew rather than delay and are ignored.
    """
    delay = seconds_between(F.col("logged_at"), F.col("arrived_at"))
    is_late = delay > max_delay_seconds
    late_lines = F.col("late_lines")
    return (
        with_log_time(lines)
        .filter(F.abs(delay) < SECONDS_PER_DAY)
        .groupBy(
            F.regexp_extract("file_name", server_pattern, 1).alias("server"),
            time_bucket_start(F.col("logged_at"), SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
            F.min(F.when(is_late, delay)).alias("least_delay"),
        )
        .filter((late_lines >= min_late_lines) & (2 * late_lines > F.col("line_count")))
    )


def find_heavy_hitter_endpoints(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find endpoints with more than ``min_share`` of all lines, in one pass and fixed memory.

    Each task emits one frequent-items sketch. There are no false negatives, and counts are
    overestimated by less than ``min_share / 30`` of the total line count.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    sketch_size = SKETCH_ENTRIES_PER_HEAVY_HITTER * max_heavy_hitters
    top_k = F.call_function(
        "approx_top_k", "endpoint", F.lit(max_heavy_hitters), F.lit(sketch_size)
    )
    return (
        parse_lines(lines)
        .agg(top_k.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top").alias("endpoint", "estimated_hits"), "total_lines")
        .filter(F.col("estimated_hits") > min_share * F.col("total_lines"))
    )


def estimate_size_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 95, 99), min_lines: int = 20
) -> DataFrame:
    """Estimate response size ``percentiles`` for each busy endpoint, within 0.1% rank error."""
    sizes = parse_lines(lines).select(
        "endpoint", weblog.content_size(_raw_line()).alias("size_bytes")
    )
    return (
        approximate_percentiles(
            sizes, ["endpoint"], "size_bytes", percentiles, accuracy=1000
        )
        .filter(F.col("count") >= min_lines)
        .select("endpoint", "pct", F.col("count").alias("sized_lines"), "size_bytes")
    )


def backfill_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dates: Sequence[datetime.date] = (),
    windows: SlidingWindows = SlidingWindows(),
) -> Store:
    """Backfill event-time counts, including all late lines, into a table partitioned by UTC date.

    Only the partitions being written are overwritten. Pass ``dates`` when the input is not the
    whole log: a single line from another day would otherwise overwrite that day's counts.
    """
    lines = with_log_time(read_log(spark, input_path))
    counts = sliding_endpoint_counts(lines, "logged_at", windows)
    counts = counts.withColumn("date", utc_date(F.col("window_start")))
    if dates:
        counts = counts.filter(F.col("date").isin(*dates))
    # Rebalance by date to avoid small files while still splitting oversized partitions.
    overwrite = ReplacePartitions(
        counts.hint("rebalance", "date"), "date", list(map(str, dates))
    )
    store = Store(spark, output_path)
    store.commit({COUNTS_TABLE: overwrite})
    return store


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into host, time text, method, endpoint, protocol, status and size."""
    return parse_lines(_read_access_log(spark, data_dir)).select(
        "line_id", *log_fields()
    )


def log_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched lines per pattern and file to identify servers with another log format."""
    return compute_pattern_coverage(_read_access_log(spark, data_dir))


def endpoint_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window endpoint counts by event time, including late lines."""
    log_path = table_path(data_dir, "access_log")
    store = backfill_counts(spark, log_path, new_scratch_folder(spark, "counts"))
    return store.read(COUNTS_TABLE).drop("date")


def top_endpoints_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest endpoints in each sliding window."""
    return find_busiest_endpoints(_read_access_log(spark, data_dir))


def endpoint_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, hosts, errors and bytes per endpoint over the whole log."""
    return summarize_endpoint_traffic(_read_access_log(spark, data_dir))


def endpoint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where an endpoint's traffic spikes relative to the previous 30 seconds."""
    return detect_traffic_spikes(_read_access_log(spark, data_dir))


def log_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays to help choose a streaming watermark."""
    return summarize_lateness(_read_access_log(spark, data_dir))


def log_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log delivery stalls per server, which explain dips and later spikes in the monitor."""
    return detect_stalled_minutes(_read_access_log(spark, data_dir))


def heavy_endpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which endpoints receive more than one percent of all requests."""
    return find_heavy_hitter_endpoints(_read_access_log(spark, data_dir))


def content_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 response sizes for each busy endpoint."""
    return estimate_size_percentiles(_read_access_log(spark, data_dir))

"""Prepare the raw log stream for downstream jobs: deduplicate lines and archive parsed records."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions import weblog
from tallyworks.functions.times import time_bucket_start, utc_date, utc_hour
from tallyworks.operators.joins import is_within_broadcast_limit, prefilter_by_keys
from tallyworks.sources.deliveries import QUARANTINE_TABLE
from tallyworks.sources.logs import stream_log_table
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import DELETED_COLUMN, Store, Upsert
from tallyworks.streaming.sink import Sink, StreamJob

ARCHIVE = "archive"
KEPT_LINES = "kept_lines"
RECENT_TEXTS = "recent_texts"
DEDUP_STATE_SCHEMA = "digest binary, last_seen timestamp"
# Matches a full line in Common or Combined Log Format; ARCHIVE_FIELDS names its capture groups.
FULL_LINE_PATTERN = (
    rf"(\S+) \S+ \S+ \[({weblog.ANY_TIME})\] "
    r'"([^"]*)" (\d{3}) (\d{1,18}|-)(?: "([^"]*)" "([^"]*)")?'
)
ARCHIVE_FIELDS = (
    "host",
    "logged_at",
    "request",
    "status",
    "content_size",
    "referrer",
    "agent",
)
CAPTURE_GROUPS_REPLACEMENT = '$2"$3"$4"$5"$6"$7'


def build_archive_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records with a UTC date and hour.

    ``shelf`` routes each record to the archive or to quarantine, where it keeps its raw text.
    """
    line = F.trim("raw_line")
    # One regex match extracts all fields after the host. They are delimited by quotes, which no
    # field can contain, and are all empty if the line has a different format.
    catch_all_pattern = rf"(?s)\A(?:{FULL_LINE_PATTERN}|.*)\z"
    split_df = lines.withColumn(
        "parts",
        F.split(
            F.regexp_replace(line, catch_all_pattern, CAPTURE_GROUPS_REPLACEMENT), '"'
        ),
    )
    raw_fields = {
        name: F.get("parts", index) for index, name in enumerate(ARCHIVE_FIELDS[1:])
    }

    is_valid = F.col("logged_at").isNotNull()
    is_combined = line.endswith('"')
    parsed_fields = {
        "host": F.substring_index(line, " ", 1),
        "request": raw_fields["request"],
        "status": raw_fields["status"].cast("int"),
        "content_size": F.nullif(raw_fields["content_size"], F.lit("-")).cast("long"),
        "referrer": F.when(is_combined, raw_fields["referrer"]),
        "agent": F.when(is_combined, raw_fields["agent"]),
    }
    return split_df.withColumn(
        "logged_at", weblog.parse_log_timestamp(raw_fields["logged_at"])
    ).select(
        "line_id",
        "file_name",
        "logged_at",
        *(F.when(is_valid, value).alias(name) for name, value in parsed_fields.items()),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
        F.when(is_valid, ARCHIVE).otherwise(QUARANTINE_TABLE).alias("shelf"),
        utc_date(F.col("logged_at")).alias("date"),
        utc_hour(F.col("logged_at")).alias("hour"),
    )


def start_archive(lines: DataFrame, sink: Sink) -> StreamJob:
    """Append :func:`build_archive_records` output to the ``lines`` folder.

    Output is partitioned by ``shelf``, ``date`` and ``hour``. Archived and quarantined records
    share one sink, so each line is parsed once and written to exactly one of the two.
    """
    job = sink.append_files(
        build_archive_records(lines), "lines", ["shelf", "date", "hour"]
    )

    def read_archive() -> DataFrame:
        return (
            job.read()
            .filter(F.col("shelf") == ARCHIVE)
            .select("line_id", *ARCHIVE_FIELDS)
        )

    return StreamJob(job.queries, read_archive)


def start_resend_filter(
    lines: DataFrame, sink: Sink, ttl_seconds: int = 3600
) -> StreamJob:
    """Deduplicate the stream, appending lines whose text was not seen in the last ``ttl_seconds``.

    The ``kept_lines`` output folder is a regular log that the monitor can use as a source.

    Each duplicate refreshes the TTL, which ``dropDuplicatesWithinWatermark`` does not do. State is
    instead stored in the ``recent_texts`` table, with only a digest and a timestamp per distinct
    text. A late line whose state has already expired is kept.
    """
    spark = lines.sparkSession
    ttl = F.make_dt_interval(secs=F.lit(ttl_seconds))

    def process_batch(
        batch_df: DataFrame, batch_id: int, store: Store
    ) -> dict[str, Upsert]:
        state_df = store.read(
            RECENT_TEXTS, or_empty=StructType.fromDDL(DEDUP_STATE_SCHEMA)
        )
        candidates_df, latest_arrival, can_broadcast = _materialize_with_metrics(
            _deduplicate_within_slots(batch_df, ttl_seconds)
        )
        filtered_state_df = prefilter_by_keys(
            state_df, candidates_df.select("digest"), can_broadcast
        )
        sink.append_once(
            KEPT_LINES,
            batch_id,
            _filter_new_lines(candidates_df, filtered_state_df, ttl),
        )

        is_expired = F.col("last_seen") < latest_arrival - ttl
        if RECENT_TEXTS not in store:
            # There is no state to delete yet, and every later batch would read these tombstones.
            candidates_df = candidates_df.filter(~is_expired.eqNullSafe(True))
        updates_df = candidates_df.select(state_df.columns).union(
            state_df.filter(is_expired)
        )
        latest_df = updates_df.groupBy("digest").agg(
            F.max("last_seen").alias("last_seen")
        )
        return {
            RECENT_TEXTS: Upsert(
                latest_df.withColumn(DELETED_COLUMN, is_expired), ["digest"]
            )
        }

    def read_output() -> DataFrame:
        return sink.read_appended(spark, KEPT_LINES, lines.schema).drop("file_name")

    return StreamJob(
        [sink.update_tables(lines, KEPT_LINES, "append", process_batch)], read_output
    )


def _deduplicate_within_slots(lines: DataFrame, ttl_seconds: int) -> DataFrame:
    """Return the ``first`` line and ``last_seen`` time per digest and TTL-sized time bucket.

    Only a digest's first line in a bucket can be new, so hot keys are reduced before the shuffle.
    """
    line = F.struct("arrived_at", "line_id", "file_name", "raw_line")
    digest = F.unhex(F.sha2("raw_line", 256)).alias("digest")
    return lines.groupBy(
        digest, time_bucket_start(F.col("arrived_at"), ttl_seconds).alias("slot")
    ).agg(F.min(line).alias("first"), F.max("arrived_at").alias("last_seen"))


def _materialize_with_metrics(
    candidates_df: DataFrame,
) -> tuple[DataFrame, Column, bool]:
    """Return the materialized rows, their latest arrival, and whether the digests can be broadcast.

    Both metrics are observed during the write, so neither needs an extra scan.
    """
    observation = Observation()
    candidates_df = candidates_df.observe(
        observation,
        F.max(F.unix_micros("last_seen")).alias("newest"),
        is_within_broadcast_limit(candidates_df.select("digest")).alias("digests_fit"),
    )
    materialized_df = materialize(candidates_df, "sightings")
    metrics = observation.get
    return (
        materialized_df,
        F.timestamp_micros(F.lit(metrics["newest"]).cast("long")),
        metrics["digests_fit"],
    )


def _filter_new_lines(
    candidates_df: DataFrame, state_df: DataFrame, ttl: Column
) -> DataFrame:
    last_seen_df = state_df.toDF("digest", "remembered")
    previous_in_batch = F.lag("last_seen").over(
        Window.partitionBy("digest").orderBy("slot")
    )
    gaps = (
        F.abs(F.col("first.arrived_at") - seen_at)
        for seen_at in (previous_in_batch, F.col("remembered"))
    )
    return (
        candidates_df.join(last_seen_df, "digest", "left")
        .withColumn("pause", F.least(*gaps))
        .filter(F.col("pause").isNull() | (F.col("pause") > ttl))
        .select(
            "first.line_id", "first.file_name", "first.arrived_at", "first.raw_line"
        )
    )


def log_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed log archive. Accepts any host, any UTC offset and Combined Log Format."""
    lines = stream_log_table(spark, data_dir)
    return start_archive(lines, Sink.scratch(spark, "archive")).wait().read()


def log_resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without duplicate lines resent within an hour."""
    lines = stream_log_table(spark, data_dir)
    return start_resend_filter(lines, Sink.scratch(spark, "resends")).wait().read()

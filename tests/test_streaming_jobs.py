"""Tests for streaming jobs across micro-batches, restarts and replays. All data is synthetic."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.operators import joins
from tallyworks.operators.regression import RegressionTree
from tallyworks.plans import houses, spend_sql
from tallyworks.plans.recommender import train_nightly_model
from tallyworks.plans.weblogs_sql import sliding_windows_sql
from tallyworks.session import session_settings
from tallyworks.sources import feeds
from tallyworks.sources.lines import stream_lines
from tallyworks.sources.tables import read_table, stream_parquet, table_path
from tallyworks.storage.store import Store
from tallyworks.streaming import (
    endpoints,
    endpoints_sql,
    intake,
    intake_sql,
    movies,
    movies_sql,
    orders,
    pricing,
    traffic,
    traffic_sql,
)
from tallyworks.streaming.late_lines import LATE_LINES
from tallyworks.streaming.sink import Sink
from tests.odd_tables import SALES_HEADER, get_arrival_time, make_log_line, write_table
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_rows,
    crash_before_publishing,
    write_file_atomically,
    plan_of,
    read_rows,
    collect_rows,
)

EXACT_ACTIVE_HOSTS = f"""
SELECT window_start, window_end, count(*) AS hits, count(DISTINCT host) AS estimated_hosts
FROM {sliding_windows_sql("arrived")} WHERE host <> '' GROUP BY ALL
"""

# Maps each job's start function to its source table and the reference SQL for its final result.
JOBS = {
    endpoints.start_monitor: ("access_log", endpoints_sql.RANKED_COUNTS),
    endpoints.start_closed_windows: ("access_log", endpoints_sql.CLOSED_WINDOWS),
    endpoints.start_endpoint_totals: ("access_log", endpoints_sql.ENDPOINT_TOTALS),
    traffic.start_error_alerts: ("access_log", traffic_sql.ERROR_ALERTS),
    traffic.start_host_bursts: ("access_log", traffic_sql.HOST_BURSTS),
    traffic.start_active_hosts: ("access_log", EXACT_ACTIVE_HOSTS),
    traffic.start_visits: ("access_log", traffic_sql.CLOSED_SESSIONS),
    intake.start_archive: ("access_log", intake_sql.ARCHIVED_LINES),
    intake.start_resend_filter: ("access_log", intake_sql.DEDUPLICATED_LINES),
    orders.start_spend_totals: ("customer_orders", spend_sql.CUSTOMER_TOTALS),
    movies.start_movie_averages: ("ratings", movies_sql.MOVIE_AVERAGES),
}


class FileFeeder:
    """Feeds Parquet files to a streaming job one at a time, restarting the job for each file."""

    def __init__(self, spark, base_dir):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.sink = Sink(str(base_dir / "output"), drain=True)
        self.inbox.mkdir()

    def add(self, arrow_table):
        pq.write_table(
            arrow_table, self.inbox / f"{len(os.listdir(self.inbox))}.parquet"
        )

    def add_log(self, timed_lines):
        rows = [
            (i, "a.log", get_arrival_time(seconds), line)
            for i, (seconds, line) in enumerate(timed_lines)
        ]
        self.add(pq.read_table(write_table(self.inbox.parent, "access_log", rows)))

    def drain(self, start):
        schema = self.spark.read.parquet(str(self.inbox)).schema
        return start(
            stream_parquet(self.spark, str(self.inbox), schema), self.sink
        ).wait()

    def lose_last_commit(self):
        """Force a replay by deleting each checkpoint's last commit, as in a post-publish crash."""
        for commits_dir in Path(self.sink.root).glob("_checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


@pytest.fixture
def feeder(spark, tmp_path):
    return FileFeeder(spark, tmp_path)


def get_state_row_count(job):
    return job.queries[0].lastProgress.stateOperators[0].numRowsTotal


@pytest.mark.parametrize("start", JOBS, ids=lambda start: start.__name__)
def test_batching_restarts_and_replay_do_not_change_result(feeder, odd_dir, start):
    table_name, reference_sql = JOBS[start]
    arrow_table = pq.read_table(table_path(odd_dir, table_name))
    first_split = len(arrow_table) * 3 // 10
    second_split = len(arrow_table) * 9 // 10
    feeder.add(arrow_table[:first_split])
    feeder.drain(start)
    feeder.add(arrow_table[first_split:second_split])
    feeder.drain(start)
    feeder.lose_last_commit()
    feeder.add(arrow_table[second_split:])
    assert_matches_sql(feeder.drain(start).read(), odd_dir, reference_sql)


def test_failed_batch_is_not_published_and_is_counted_once_on_retry(spark, feeder):
    feeder.add_log([(0, make_log_line())])
    feeder.drain(endpoints.start_endpoint_totals)
    feeder.add_log([(1, make_log_line()), (2, make_log_line(endpoint="/new"))])
    with crash_before_publishing(), pytest.raises(StreamingQueryException):
        feeder.drain(endpoints.start_endpoint_totals)
    published_df = Store(spark, feeder.sink.root).read("endpoint_totals")
    assert_rows(published_df.select("endpoint", "hits"), [("/", 1)])
    totals_df = feeder.drain(endpoints.start_endpoint_totals).read()
    assert_rows(totals_df.select("endpoint", "hits"), [("/", 2), ("/new", 1)])


def test_total_bytes_overflow_yields_null_without_failing_job(feeder):
    max_size_line = make_log_line(size=str(2**63 - 1))
    feeder.add_log(
        [(0, max_size_line), (1, max_size_line), (2, make_log_line(endpoint="/sane"))]
    )
    totals_df = feeder.drain(endpoints.start_endpoint_totals).read()
    assert_rows(
        totals_df.select("endpoint", "hits", "total_bytes"),
        [("/", 2, None), ("/sane", 1, 5)],
    )


def test_batch_upserts_only_changed_customers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sink = Sink(str(tmp_path / "output"), drain=True)
    for file_name, lines in {
        "a": ["1,0,1.5", "2,0,2", "x,0,1"],
        "b": ['"2",0,-0.5', ""],
    }.items():
        orders_stream = feeds.ORDERS.stream(
            spark, write_file_atomically(input_dir, file_name, lines)
        )
        job = orders.start_spend_totals(orders_stream, sink).wait()
    assert_rows(job.read(), [(1, 1, 150), (2, 2, 150)])
    assert_rows(
        spark.read.parquet(Store(spark, sink.root).folders("totals")[-1]), [(2, 2, 150)]
    )


def test_live_monitor_counts_text_lines_by_processing_time_until_stopped(
    spark, tmp_path
):
    input_dir = tmp_path / "logs"
    started_at = time.time()
    log_stream = stream_lines(
        spark,
        write_file_atomically(
            input_dir, "a.log", [make_log_line(endpoint="/a"), "broken"]
        ),
    )
    job = endpoints.start_monitor(
        log_stream, Sink(str(tmp_path / "output")), wall_clock=True
    )
    try:
        assert job.catch_up().read().count() == 6
        write_file_atomically(input_dir, "b.log", [make_log_line(endpoint="/b")] * 4)
        counts_df = job.catch_up().read()
        (query,) = job.queries
        assert query.name == "endpoint_counts" and query.isActive
    finally:
        job.stop()
    assert [hits for *_, hits in collect_rows(counts_df)] == [4] * 3 + [1] * 6
    bounds_df = counts_df.select(
        F.unix_seconds("window_start"), F.unix_seconds("window_end")
    )
    for start, end in collect_rows(bounds_df):
        assert start <= time.time() and end > started_at and end - start == 30


def test_live_report_counts_every_line_in_three_windows(spark, odd_dir):
    counts_df = endpoints.endpoint_monitor_live(spark, odd_dir)
    window_totals_df = (
        counts_df.groupBy("window_start").sum("hits").drop("window_start")
    )
    assert_rows(window_totals_df, [(len(read_rows(odd_dir, "access_log")),)] * 3)


def test_late_future_and_undated_lines_are_quarantined_without_closing_windows(
    spark, feeder
):
    feeder.add_log(
        [
            (60, make_log_line()),
            (61, make_log_line()),
            (62, make_log_line(seconds=9999)),
            (63, "junk"),
        ]
    )
    assert_rows(feeder.drain(endpoints.start_closed_windows).read(), [])
    quarantined_df = spark.read.parquet(f"{feeder.sink.root}/set_aside").select(
        "line_id", "verdict"
    )
    assert_rows(quarantined_df, [(1, "late"), (2, "future"), (3, "undated")])

    feeder.add_log([(90, make_log_line(seconds=90))])
    job = feeder.drain(endpoints.start_closed_windows)
    assert (job.read().count(), get_state_row_count(job)) == (3, 3)


def test_alert_is_retracted_when_window_error_rate_recovers(feeder):
    feeder.add_log([(1, make_log_line(status=503))] * 2 + [(1, make_log_line())] * 3)
    assert feeder.drain(traffic.start_error_alerts).read().count() == 3
    feeder.add_log([(11, make_log_line())] * 5)
    alerts_df = feeder.drain(traffic.start_error_alerts).read()
    assert_rows(
        alerts_df.select("requests", "server_errors", "error_rate"), [(5, 2, 0.4)]
    )


@pytest.mark.parametrize("start", [traffic.start_active_hosts, traffic.start_visits])
def test_potentially_dropped_late_lines_are_recorded_once(spark, feeder, start):
    feeder.add_log([(9000, make_log_line())])
    feeder.drain(start)
    feeder.add_log(
        [
            (8940, make_log_line()),
            (8939, make_log_line()),
            (0, make_log_line()),
            (9001, make_log_line()),
        ]
    )
    feeder.drain(start)
    feeder.lose_last_commit()
    feeder.drain(start)
    late_df = Store(spark, feeder.sink.root).read(LATE_LINES)
    assert_rows(late_df.select("line_id", "file_name"), [(1, "a.log"), (2, "a.log")])


def test_longer_watermark_delay_includes_out_of_order_lines(spark, feeder):
    for seconds in (9000, 9001, 0):
        feeder.add_log([(seconds, make_log_line())])
        job = feeder.drain(partial(traffic.start_active_hosts, disorder_seconds=9001))
    assert_rows(job.read().agg(F.sum("hits")), [(3 * 3,)])
    assert LATE_LINES not in Store(spark, feeder.sink.root)


def test_closed_sessions_are_evicted_from_state(feeder):
    feeder.add_log(
        [(0, make_log_line(f"host{i}.example")) for i in range(5)]
        + [(2000, make_log_line())]
    )
    job = feeder.drain(traffic.start_visits)
    assert (job.read().count(), get_state_row_count(job)) == (5, 1)


def test_duplicates_refresh_state_ttl_across_restarts_and_stale_entries_expire(
    spark, feeder
):
    feeder.add_log([(0, "again"), *((1, f"once {i}") for i in range(10))])
    feeder.drain(intake.start_resend_filter)
    for seconds in (3000, 6600, 10_200.001, 10_201):
        feeder.add_log([(seconds, "again")])
        job = feeder.drain(intake.start_resend_filter)
    deduplicated_df = job.read().filter("raw_line = 'again'").select("arrived_at")
    assert_rows(
        deduplicated_df,
        [
            (get_arrival_time(seconds).replace(tzinfo=None),)
            for seconds in (0, 10_200.001)
        ],
    )
    state_df = Store(spark, feeder.sink.root).read(intake.RECENT_TEXTS)
    assert (state_df.columns, state_df.count()) == (["digest", "last_seen"], 1)


def test_deduplication_scans_batch_only_for_its_two_outputs(spark, feeder, monkeypatch):
    broadcast_checks = []
    plans = []
    original_commit = Store.commit

    def record_plan_and_commit(store, changes, **metadata):
        plans.append(plan_of(changes[intake.RECENT_TEXTS].rows))
        original_commit(store, changes, **metadata)

    monkeypatch.setattr(Store, "commit", record_plan_and_commit)
    monkeypatch.setattr(joins, "fits_broadcast", broadcast_checks.append)
    feeder.add_log([(0, "old"), (1, "just remembered"), (3601, "new")])
    assert feeder.drain(intake.start_resend_filter).read().count() == 3
    assert (broadcast_checks, [plan.count("FileScan") for plan in plans]) == ([], [1])
    state_dirs = Store(spark, feeder.sink.root).folders(intake.RECENT_TEXTS)
    assert spark.read.parquet(*state_dirs).count() == 2


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["broadcasts", "no broadcasts"]
)
def test_deduplication_handles_empty_batches_nulls_and_duplicate_ids(
    spark, feeder, tmp_path, settings
):
    first_batch = [
        (1, 0, None),
        (2, 1, None),
        (3, 2, ""),
        (3, 2, ""),
        (3, 3, "a"),
        (4, None, "b"),
    ]
    last_batch = [(5, 10, None), (6, 11, ""), (7, 12, "a"), (8, 13, "b")]
    with session_settings(spark, settings):
        for batch in (first_batch, [], last_batch):
            rows = [
                (
                    line_id,
                    "a.log",
                    None if seconds is None else get_arrival_time(seconds),
                    line,
                )
                for line_id, seconds, line in batch
            ]
            feeder.add(pq.read_table(write_table(tmp_path, "access_log", rows)))
            job = feeder.drain(intake.start_resend_filter)
    expected = [(1, None), (3, ""), (3, "a"), (4, "b"), (5, None), (8, "b")]
    assert_rows(job.read().select("line_id", "raw_line"), expected)


def test_text_file_with_old_modification_time_is_not_late(spark, tmp_path):
    input_dir, jobs = tmp_path / "logs", {}
    for file_name, days_old in (("today", 0), ("rotated", 30)):
        write_file_atomically(
            input_dir, file_name, [make_log_line(endpoint=f"/{file_name}")]
        )
        os.utime(input_dir / file_name, (0, time.time() - days_old * 86_400))
        for start in (intake.start_resend_filter, traffic.start_active_hosts):
            sink = Sink(str(tmp_path / start.__name__), drain=True)
            jobs[start] = start(stream_lines(spark, str(input_dir)), sink).wait()
    assert jobs[intake.start_resend_filter].read().count() == 2
    assert_rows(jobs[traffic.start_active_hosts].read().agg(F.sum("hits")), [(2 * 3,)])


def test_identical_text_lines_are_archived_with_unique_ids(spark, tmp_path):
    log_stream = stream_lines(
        spark, write_file_atomically(tmp_path / "logs", "a.log", [make_log_line()] * 3)
    )
    job = intake.start_archive(log_stream, Sink(str(tmp_path / "output")))
    try:
        job.catch_up()
        write_file_atomically(tmp_path / "logs", "b.log", [make_log_line()] * 3)
        assert job.catch_up().read().select("line_id").distinct().count() == 6
    finally:
        job.stop()


def test_job_can_publish_to_folder_used_by_another_job(feeder):
    feeder.add_log([(0, make_log_line())] * 21)
    feeder.drain(endpoints.start_endpoint_totals)
    assert feeder.drain(traffic.start_host_bursts).read().count() == 3


def test_parquet_in_initially_empty_folder_requires_explicit_format(
    spark, feeder, tmp_path
):
    inferred_stream = stream_lines(spark, str(feeder.inbox))
    parquet_stream = stream_lines(spark, str(feeder.inbox), file_format="parquet")
    feeder.add_log([(0, make_log_line())] * 30)
    with pytest.raises(StreamingQueryException, match="expected text"):
        endpoints.start_endpoint_totals(
            inferred_stream, Sink(str(tmp_path / "other"), drain=True)
        ).wait()
    totals_df = (
        endpoints.start_endpoint_totals(parquet_stream, feeder.sink).wait().read()
    )
    assert_rows(totals_df.select("endpoint", "hits"), [("/", 30)])


def test_monitor_can_consume_deduplicated_output(spark, feeder, tmp_path):
    for timed_lines in (
        [(0, make_log_line())],
        [(1, make_log_line()), (2, make_log_line(endpoint="/new"))],
    ):
        feeder.add_log(timed_lines)
        feeder.drain(intake.start_resend_filter)
        deduplicated_stream = stream_lines(spark, f"{feeder.sink.root}/kept_lines")
        monitor = endpoints.start_monitor(
            deduplicated_stream, Sink(str(tmp_path / "monitor"), drain=True)
        ).wait()
    assert_rows(monitor.read().select("endpoint", "hits"), [("/", 1), ("/new", 1)] * 3)


def test_order_stream_reads_typed_parquet_from_initially_empty_folder(spark, tmp_path):
    input_dir = tmp_path / "orders.parquet"
    input_dir.mkdir()
    orders_stream = feeds.ORDERS.stream(spark, str(input_dir))
    write_table(input_dir, "customer_orders", [(1, 2, 0.125), (1, 3, 1.005)])
    job = orders.start_spend_totals(
        orders_stream, Sink(str(tmp_path / "output"), drain=True)
    )
    assert_rows(job.wait().read(), [(1, 2, 113)])


def test_each_line_is_archived_in_hourly_partition_or_quarantined(spark, feeder):
    feeder.add_log(
        [
            (0, make_log_line("localhost", 7200, offset_minutes=330)),
            (1, " not a request "),
        ]
    )
    feeder.drain(intake.start_archive)
    output_dir = Path(feeder.sink.root) / "lines"
    assert (output_dir / "shelf=archive" / "date=2024-03-01" / "hour=0").is_dir()
    output_df = spark.read.parquet(str(output_dir)).select(
        "line_id", "shelf", "host", "raw_line"
    )
    expected = [
        (0, "archive", "localhost", None),
        (1, "quarantine", None, " not a request "),
    ]
    assert_rows(output_df, expected)


def test_sales_are_priced_once_or_quarantined(spark, odd_dir, tmp_path):
    sales_path = table_path(odd_dir, "real_estate")
    model_path = houses.train_price_tree(spark, sales_path, str(tmp_path / "tree"))
    model = RegressionTree.load(model_path)
    sink = Sink(str(tmp_path / "output"), drain=True)
    files = {
        "usual": [SALES_HEADER, "1,0,10,500,3,0,0,50", "2,0,,500,3,0,0,50"],
        "reordered": [
            "DistanceToMRT,No,NumberConvenienceStores,HouseAge",
            "500,3,3,10",
        ],
    }
    for file_name, lines in files.items():
        input_dir = write_file_atomically(tmp_path / "inbox", file_name, lines)
        sales_stream = feeds.SALES.stream(spark, input_dir)
        job = pricing.start_pricing(sales_stream, model, sink).wait()
    (_, _, price), _ = collect_rows(job.read())
    assert_rows(job.read(), [(1, 50.0, price), (3, None, price)])
    assert_rows(spark.read.parquet(f"{sink.root}/quarantine").select("sale_no"), [(2,)])


def test_recommender_loads_retrained_model_without_restart(spark, odd_dir, tmp_path):
    ratings = [
        f"{user_id}\t{movie_id}\t{1 + (user_id + movie_id) % 5}\t0"
        for user_id in (1, 2)
        for movie_id in (1, 2)
    ]
    model_path = str(tmp_path / "model")
    train_nightly_model(
        spark, write_file_atomically(tmp_path / "old", "r", ratings), model_path
    )
    (tmp_path / "ratings").mkdir()
    job = movies.start_recommender(
        feeds.REQUESTS.stream(
            spark, write_file_atomically(tmp_path / "requests", "a", ["1,1", "2,9"])
        ),
        stream_lines(spark, str(tmp_path / "ratings")),
        read_table(spark, odd_dir, "movies"),
        Sink(model_path),
        Sink(str(tmp_path / "answers")),
    )
    try:
        job.catch_up()
        write_file_atomically(
            tmp_path / "ratings", "new", ["9\t3\t5\t1", "not a rating"]
        )
        job.catch_up()
        write_file_atomically(tmp_path / "requests", "b", ["3,9"])
        job.catch_up()
    finally:
        job.stop()
    recommendation_counts_df = (
        job.read().groupBy("request_id", "basis", "edition").count()
    )
    assert_rows(
        recommendation_counts_df,
        [(1, "model", 1, 2), (2, "popular", 1, 2), (3, "model", 2, 3)],
    )

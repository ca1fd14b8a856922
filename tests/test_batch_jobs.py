"""Tests for file-based batch jobs: outputs, quarantined records and idempotent reruns.

All records are synthetic.
"""

import datetime
import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.plans import pair_tables, people, weblogs
from tallyworks.sources.deliveries import QUARANTINE_TABLE
from tallyworks.sources.feeds import RATINGS
from tests.odd_tables import make_log_line
from tests.support import (
    Crash,
    assert_rows,
    crash_before_publishing,
    write_file_atomically,
)

NO_GENRES = "|0" * 19


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_quarantine_verdicts(store):
    return store.read(QUARANTINE_TABLE).select("raw_line", "verdict")


def run_with_crash_and_rerun(job, spark, input_path, output):
    with crash_before_publishing(), pytest.raises(Crash):
        job(spark, input_path, output)
    job(spark, input_path, output)
    return job(spark, input_path, output)


def test_upserting_profiles_updates_averages_by_age(spark, tmp_path, inbox, output):
    header = "userID,name,age,friends"
    initial_dir = write_file_atomically(
        tmp_path / "old", "p.csv", [header, "1,Ann,30,10", "2,Bo,40,20"]
    )
    people.store_people(spark, initial_dir, output)
    write_file_atomically(
        inbox, "1.csv", [header, "1,Ann,31,11", "3,Cy,40,1", ",Nobody,40,5"]
    )
    write_file_atomically(inbox, "2.csv", [header, "1,Ann,40,"])
    store = run_with_crash_and_rerun(people.merge_profiles, spark, str(inbox), output)
    assert_rows(
        store.read("people"),
        [(1, "Ann", 40, None), (2, "Bo", 40, 20), (3, "Cy", 40, 1)],
    )
    assert_rows(store.read(people.AVERAGES_TABLE), [(40, 3, 10.5)])


def test_pair_table_is_overwritten_and_queryable_by_movie(
    spark, tmp_path, inbox, output
):
    movies_dir = write_file_atomically(
        tmp_path / "movies", "m", [f"{n}|Title|||{'|1' * 19}" for n in (1, 2, 3)]
    )
    write_file_atomically(inbox, "a", ["1\t1\t4\t0", "1\t2\t5\t0", "1\t3\t5\t0"])
    pair_tables.build_pair_table(spark, str(inbox), movies_dir, output)
    write_file_atomically(inbox, "b", ["2\t1\t5\t0", "2\t2\t4\t0"])
    store = pair_tables.build_pair_table(spark, str(inbox), movies_dir, output)
    expected = [(2, 3, 1.0, 1, 19), (2, 1, 40 / 41, 2, 19)]
    assert_rows(pair_tables.read_movie_pairs(store, 2), expected, ordered=True)


def test_backfill_overwrites_only_requested_dates(spark, tmp_path, output):
    two_day_log = [make_log_line(seconds=0), make_log_line(seconds=86_400)]
    weblogs.backfill_counts(
        spark, write_file_atomically(tmp_path / "first", "a.log", two_day_log), output
    )
    backfill_dir = write_file_atomically(tmp_path / "again", "a.log", two_day_log * 2)
    store = weblogs.backfill_counts(
        spark, backfill_dir, output, dates=[datetime.date(2024, 3, 1)]
    )
    daily_hits_df = store.read(weblogs.COUNTS_TABLE).groupBy("date").sum("hits")
    assert_rows(
        daily_hits_df, [(datetime.date(2024, 2, 29), 3), (datetime.date(2024, 3, 1), 6)]
    )

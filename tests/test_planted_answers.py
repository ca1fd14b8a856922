"""Test reports on synthetic data with hand-computed results and potential false positives."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest

from tallyworks.functions.genres import GENRE_COLUMNS
from tallyworks.plans import comparables, journeys, quality, tastes, trends, weblogs
from tallyworks.plans.ratings_sql import CURRENT_RATINGS
from tests.odd_tables import get_arrival_time, make_log_line, write_table
from tests.support import assert_rows, collect_rows, run_sql, parse_utc

ORDERS_SCHEMA = "cust_id long, amount_spent double"


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, rows: spark.read.parquet(write_table(tmp_path, name, rows))


def test_size_percentiles_preserve_values_beyond_double_precision(table):
    size = 2**53 + 1
    lines = table(
        "access_log",
        [(n, "a", get_arrival_time(0), make_log_line(size=size)) for n in range(20)],
    )
    assert_rows(
        weblogs.estimate_size_percentiles(lines),
        [("/", pct, 20, size) for pct in (50, 95, 99)],
    )


def test_stall_detection_ignores_isolated_late_events_and_clock_skew(table):
    seconds_per_year = 365 * 86_400
    # Each tuple is (file name, event time, arrival time).
    on_time = [("web1-0.log", 5, 6)] * 9
    late = [("web1-1.log", 5, 2000)] * 4
    stalled = [("web2-0.log", 70, 600)] * 2 + [("web2-1.log", 80, 1900)] * 2
    clock_skewed = [("web2-0.log", 75, 30)] + [
        ("web3-0.log", -seconds_per_year, 10)
    ] * 5
    events = enumerate(on_time + late + stalled + clock_skewed)
    rows = [
        (n, name, get_arrival_time(arrival_ts), make_log_line(seconds=event_ts))
        for n, (name, event_ts, arrival_ts) in events
    ]
    actual = weblogs.detect_stalled_minutes(table("access_log", rows))
    assert_rows(
        actual, [("web2", get_arrival_time(60).replace(tzinfo=None), 5, 4, 530.0)]
    )


def test_sample_log_has_one_stall(spark, test_data):
    actual = weblogs.log_stalls(spark, str(test_data / "sf0.1")).select(
        "server", "minute"
    )
    assert_rows(
        actual,
        [("web002", parse_utc(f"2024-03-01 00:{minute}")) for minute in range(20, 29)],
    )


def test_trending_movies_favour_relative_growth_over_steady_popularity(table):
    # Positive rating counts per movie for January and February 1970; total volume doubles.
    counts = {1: (1000, 2080), 2: (5, 60), 3: (95, 60)}
    ratings = [
        (month * 10_000 + user, movie, 5, month * 40 * 86_400)
        for movie, monthly_counts in counts.items()
        for month, count in enumerate(monthly_counts)
        for user in range(count)
    ]
    actual = trends.find_trending_movies(table("ratings", ratings), table("movies", []))
    assert_rows(
        actual,
        [(datetime.date(1970, 2, 1), 1, 2, None, 60, 5, 47.5 / math.sqrt(162.5))],
    )


def test_duplicate_sales_must_match_on_all_value_columns(table):
    sale = (2021.5, 10.0, None, 3, 1.5, 2.5)
    duplicates = [(sale_no, *sale, 40.0) for sale_no in (7, 3, 9)]
    near_duplicates = [
        (1, *sale, 40.000000001),
        (2, *sale, None),
        (4, 2021.5, None, 10.0, *sale[3:], 40.0),
    ]
    assert_rows(
        quality.find_duplicate_sales(
            table("real_estate", duplicates + near_duplicates)
        ),
        [(7, 3, 3), (9, 3, 3)],
    )


def test_hot_host_transitions_span_partitions_until_session_timeout(table):
    requests = [(n, "/ab"[: 2 + n % 2]) for n in range(400)] + [
        (2199, "/c"),
        (4000, "/a"),
    ]
    rows = [
        (ts, "a", get_arrival_time(0), make_log_line(seconds=ts, endpoint=path))
        for ts, path in requests
    ]
    transitions = journeys.find_top_next_endpoints(table("access_log", rows)).drop(
        "move_share"
    )
    expected = [("/a", 1, "/ab", 200), ("/a", 2, None, 1), ("/ab", 1, "/a", 199)]
    assert_rows(transitions, [*expected, ("/ab", 2, "/c", 1), ("/c", 1, None, 1)])


def test_comparables_match_across_antimeridian_and_at_any_distance(table):
    def make_sale(sale_no, year, longitude, price=None):
        return sale_no, year, None, None, None, 0.0, longitude, price

    rows = [make_sale(n, 2020.0, 179.9999, float(n)) for n in range(1, 9)] + [
        make_sale(9, 2019.0, 0.0, 9.0)
    ]
    rows += [
        make_sale(10, 2021.0, -180.0),
        make_sale(11, 2021.0, -180.0, 1e3),
        make_sale(12, 2021.0, 181.0),
    ]
    actual = comparables.value_by_comparables(table("real_estate", rows))
    expected = [(n, [9], 9.0) for n in range(1, 9)] + [
        (n, [1, 2, 3, 4, 5], 3.0) for n in (10, 11)
    ]
    assert_rows(
        actual.select("sale_no", "comparables", "estimate"), [*expected, (9, [], None)]
    )


def test_taste_segments_use_exact_profiles_and_reach_good_local_optimum(
    spark, sample_dir
):
    result = tastes.user_taste_segments(spark, sample_dir)
    shares = ", ".join(
        f"avg((coalesce({genre}, 0) = 1)::INT)" for genre in GENRE_COLUMNS
    )
    liked = f"{CURRENT_RATINGS} JOIN movies USING (movie_id) WHERE rating > 3"
    expected = run_sql(
        sample_dir, f"SELECT user_id, count(*), [{shares}] FROM {liked} GROUP BY 1"
    )
    assert_rows(result.drop("segment", "centre"), collect_rows(expected))

    profiles, segments, centroids = map(np.array, list(zip(*collect_rows(result)))[2:])
    means = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 9)]
    )
    assert np.allclose(centroids, means[segments - 1])
    inertia = ((profiles - centroids) ** 2).sum()
    assert ((profiles[:, None] - means) ** 2).sum(axis=2).min(
        axis=1
    ).sum() > 0.99 * inertia
    assert inertia < 0.45 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_one_segment_per_profile_when_few_distinct_profiles(table, distinct):
    genre_flags = [
        [int(genre == movie) for genre in range(len(GENRE_COLUMNS))]
        for movie in range(3)
    ]
    movies = [
        (movie, "title", None, None, None, *flags)
        for movie, flags in enumerate(genre_flags)
    ]
    ratings = [(user, user % distinct, 5, 0) for user in range(4 * distinct)]
    profiles_by_segment = defaultdict(set)
    result = tastes.assign_taste_segments(
        table("ratings", ratings), table("movies", movies)
    )
    for user, segment in collect_rows(result.select("user_id", "segment")):
        profiles_by_segment[segment].add(user % distinct)
    assert sorted(profiles_by_segment) == list(range(1, distinct + 1))
    assert all(len(profiles) == 1 for profiles in profiles_by_segment.values())

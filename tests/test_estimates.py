"""Tests comparing approximate reports with exact SQL results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tallyworks.plans import measures, weblogs
from tallyworks.plans.ratings_sql import LIKES, SHARED_LIKES
from tallyworks.plans.spend_sql import CUSTOMER_TOTALS
from tallyworks.plans.weblogs_sql import PARSED_LINES, sliding_windows_sql
from tallyworks.sources.tables import read_table
from tallyworks.streaming import traffic
from tests.odd_tables import get_arrival_time, write_table
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(data_dir, sql):
    return collect_rows(run_sql(data_dir, sql))


def is_within_rank_tolerance(value, values, pct, tolerance):
    left_rank = bisect_left(values, value)
    right_rank = bisect_right(values, value)
    count = len(values)
    min_rank = (pct / 100 - tolerance) * count - 1
    max_rank = (pct / 100 + tolerance) * count + 1
    within_tolerance = left_rank <= max_rank and right_rank >= min_rank
    return within_tolerance and left_rank < right_rank


def test_size_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT endpoint, list(size ORDER BY size) FROM {PARSED_LINES} WHERE size IS NOT NULL
        GROUP BY endpoint HAVING count(*) >= 20
    """
    sizes = dict(get_exact_rows(data_dir, sql))
    rows = collect_rows(weblogs.content_size_quantiles_approx(spark, data_dir))
    expected = [
        (endpoint, pct, len(sizes[endpoint]))
        for endpoint in sizes
        for pct in (50, 95, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        is_within_rank_tolerance(size, sizes[endpoint], pct, 0.005)
        for endpoint, pct, _, size in rows
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    hits = {"/hot": 60_000, "/heavy": 2001, "/light": 1900}
    paths = [path for path, count in hits.items() for _ in range(count)]
    paths += [f"/once/{n}" for n in range(200_000 - len(paths))]
    random.Random(1).shuffle(paths)
    lines = [
        (n, "a.log", get_arrival_time(0), f'"GET {path} HTTP/1.1"')
        for n, path in enumerate(paths)
    ]
    write_table(tmp_path, "access_log", lines)
    actual = collect_rows(weblogs.heavy_endpoints_approx(spark, str(tmp_path)))
    assert {(path, total) for path, _, total in actual} == {
        ("/hot", 200_000),
        ("/heavy", 200_000),
    }
    assert all(0 <= estimate - hits[path] < 2000 / 30 for path, estimate, _ in actual)


def assert_cosines_are_close(data_dir, actual_df):
    sql = f"""
        SELECT movie1, movie2, shared / sqrt(likers1 * likers2) FROM {SHARED_LIKES}
        WHERE movie1 < movie2 AND least(likers1, likers2) >= 10
    """
    expected = {row[:2]: row[2] for row in get_exact_rows(data_dir, sql)}
    rows = collect_rows(actual_df)
    estimates = {row[:2]: row[2] for row in rows}
    assert len(estimates) == len(rows) and all(
        0.2 <= value <= 1 for value in estimates.values()
    )
    similar_pairs = [pair for pair, value in expected.items() if value >= 0.3]
    assert sum(pair in estimates for pair in similar_pairs) >= 0.9 * len(similar_pairs)
    accurate_pairs = [
        pair
        for pair, value in estimates.items()
        if abs(value / expected[pair] - 1) <= 0.25
    ]
    assert len(accurate_pairs) >= 0.9 * len(rows)
    return estimates


def test_cosine_estimates_find_high_similarity_pairs(spark, data_dir):
    assert_cosines_are_close(data_dir, measures.movie_cosine_approx(spark, data_dir))


def test_cosine_estimates_are_accurate_when_every_movie_is_sketched(spark, tmp_path):
    likes = [
        (user, m, 5, 0)
        for user in range(120_000)
        for m in range(1, 13)
        if user % m == 0
    ]
    write_table(tmp_path, "ratings", likes)
    actual_df = measures.estimate_cosine_pairs(
        read_table(spark, str(tmp_path), "ratings")
    )
    assert len(assert_cosines_are_close(tmp_path, actual_df)) > 30


def test_similar_users_have_exact_scores_and_high_recall(spark, data_dir):
    sql = f"""
        WITH active AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {LIKES} QUALIFY size >= 20
        )
        SELECT a.user_id, b.user_id, count(*),
            count(*) / (max(a.size + b.size) - count(*)) AS jaccard
        FROM active a JOIN active b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY ALL HAVING jaccard >= 0.5
    """
    expected = set(get_exact_rows(data_dir, sql))
    actual = collect_rows(measures.similar_users_approx(spark, data_dir))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    similar_pairs = {pair for pair in expected if pair[3] >= 0.7}
    assert len(similar_pairs.intersection(actual)) >= 0.9 * len(similar_pairs)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual)


def assert_host_counts_are_close(spark, data_dir):
    sql = f"""
        SELECT window_start, window_end, count(*), count(DISTINCT host) FROM {sliding_windows_sql("arrived")}
        WHERE host <> '' GROUP BY ALL ORDER BY ALL
    """
    expected = get_exact_rows(data_dir, sql)
    actual = sorted(collect_rows(traffic.distinct_hosts_approx_stream(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(a[3] - b[3]) <= 0.05 * b[3] + 1 and a[3] >= 1
        for a, b in zip(actual, expected)
    )


def test_distinct_host_counts_are_accurate_in_every_window(spark, data_dir):
    assert_host_counts_are_close(spark, data_dir)


def test_distinct_host_counts_are_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    lines = [
        (n, "a.log", get_arrival_time(n / 2000), f"h{n % 70_000}.example -")
        for n in range(100_000)
    ]
    write_table(tmp_path, "access_log", lines)
    assert_host_counts_are_close(spark, str(tmp_path))

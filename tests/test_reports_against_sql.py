"""Tests for reports with exact results, each paired with its DuckDB reference query."""

import re
from functools import partial

import pytest

from tallyworks.plans import (
    comparables,
    comparables_sql,
    evaluation,
    evaluation_sql,
    genres,
    genres_sql,
    houses,
    houses_sql,
    journeys,
    journeys_sql,
    measures,
    measures_sql,
    neighbours,
    neighbours_sql,
    pair_tables,
    pair_tables_sql,
    people,
    people_sql,
    quality,
    quality_sql,
    similarity,
    similarity_sql,
    spend_sql,
    trends,
    trends_sql,
    weblogs,
    weblogs_sql,
)
from tallyworks.session import run_concurrently
from tallyworks.streaming import (
    endpoints,
    endpoints_sql,
    intake,
    intake_sql,
    movies,
    movies_sql,
    orders,
    traffic,
    traffic_sql,
)
from tests.support import plan_of

SQL_BY_REPORT = {
    people.friends_by_age: people_sql.FRIENDS_BY_AGE,
    people.friends_stats_by_age: people_sql.FRIENDS_STATS_BY_AGE,
    people.friends_by_age_refresh: people_sql.FRIENDS_BY_AGE_REFRESH,
    quality.column_fill_report: quality_sql.COLUMN_FILL_REPORT,
    quality.ratings_quality_report: quality_sql.RATINGS_QUALITY_REPORT,
    quality.house_double_entries: quality_sql.HOUSE_DOUBLE_ENTRIES,
    quality.csv_schema_inference: quality_sql.CSV_SCHEMA_INFERENCE,
    similarity.similar_movies: similarity_sql.SIMILAR_MOVIES,
    similarity.similar_movies_all: similarity_sql.SIMILAR_MOVIES_ALL,
    similarity.similar_movies_boosted: similarity_sql.SIMILAR_MOVIES_BOOSTED,
    similarity.similarity_threshold_sweep: similarity_sql.SIMILARITY_THRESHOLD_SWEEP,
    similarity.corating_pairs: similarity_sql.CORATING_PAIRS,
    similarity.movie_cosine: similarity_sql.MOVIE_COSINE,
    pair_tables.movie_similarity_table: pair_tables_sql.MOVIE_SIMILARITY_TABLE,
    pair_tables.similarity_refresh: pair_tables_sql.SIMILARITY_REFRESH,
    measures.movie_jaccard: measures_sql.MOVIE_JACCARD,
    measures.movie_pearson: measures_sql.MOVIE_PEARSON,
    measures.movie_adjusted_cosine: measures_sql.MOVIE_ADJUSTED_COSINE,
    measures.similarity_metric_agreement: measures_sql.SIMILARITY_METRIC_AGREEMENT,
    genres.movie_genre_strings: genres_sql.MOVIE_GENRE_STRINGS,
    genres.good_movies_by_genre: genres_sql.GOOD_MOVIES_BY_GENRE,
    genres.similar_movies_by_genre: genres_sql.SIMILAR_MOVIES_BY_GENRE,
    trends.trending_movies: trends_sql.TRENDING_MOVIES,
    neighbours.item_based_recommendations: neighbours_sql.ITEM_BASED_RECOMMENDATIONS,
    neighbours.item_based_hit_rate: neighbours_sql.ITEM_BASED_HIT_RATE,
    neighbours.movie_clusters: neighbours_sql.MOVIE_CLUSTERS,
    neighbours.similar_movies_by_walk: neighbours_sql.SIMILAR_MOVIES_BY_WALK,
    evaluation.rating_bias_baseline: evaluation_sql.RATING_BIAS_BASELINE,
    houses.house_features: houses_sql.HOUSE_FEATURES,
    comparables.house_comparable_sales: comparables_sql.HOUSE_COMPARABLE_SALES,
    journeys.endpoint_transitions: journeys_sql.ENDPOINT_TRANSITIONS,
    weblogs.log_parse: weblogs_sql.LOG_PARSE,
    weblogs.log_pattern_coverage: weblogs_sql.LOG_PATTERN_COVERAGE,
    weblogs.endpoint_counts_backfill: weblogs_sql.ENDPOINT_COUNTS_BACKFILL,
    weblogs.top_endpoints_per_window: weblogs_sql.TOP_ENDPOINTS_PER_WINDOW,
    weblogs.endpoint_traffic_report: weblogs_sql.ENDPOINT_TRAFFIC_REPORT,
    weblogs.endpoint_spikes: weblogs_sql.ENDPOINT_SPIKES,
    weblogs.log_lateness_report: weblogs_sql.LOG_LATENESS_REPORT,
    weblogs.log_stalls: weblogs_sql.LOG_STALLS,
    weblogs.heavy_endpoints_approx: weblogs_sql.HEAVY_ENDPOINTS,
    endpoints.endpoint_monitor_stream: endpoints_sql.RANKED_COUNTS,
    endpoints.endpoint_counts_event_time_stream: endpoints_sql.CLOSED_WINDOWS,
    endpoints.endpoint_totals_upsert_stream: endpoints_sql.ENDPOINT_TOTALS,
    traffic.error_rate_alerts_stream: traffic_sql.ERROR_ALERTS,
    traffic.host_bursts_stream: traffic_sql.HOST_BURSTS,
    traffic.host_sessions_stream: traffic_sql.CLOSED_SESSIONS,
    intake.log_archive_stream: intake_sql.ARCHIVED_LINES,
    intake.log_resend_filter_stream: intake_sql.DEDUPLICATED_LINES,
    orders.spend_totals_stream: spend_sql.CUSTOMER_TOTALS,
    movies.movie_ratings_stream: movies_sql.MOVIE_AVERAGES,
}


@pytest.fixture(
    scope="module", params=SQL_BY_REPORT, ids=lambda report: report.__name__
)
def report(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, report, sample_dir, odd_dir, empty_dir):
    """Map each data directory to the report's DataFrame and collected Arrow table.

    The jobs run concurrently because small jobs spend most of their time waiting.
    """

    def run_report(data_dir):
        # Two streaming queries with the same name cannot run in one session.
        df = report(spark.newSession(), data_dir)
        return df, df.toArrow()

    data_dirs = [sample_dir, odd_dir, empty_dir]
    return dict(
        zip(
            data_dirs,
            run_concurrently(
                spark, [partial(run_report, data_dir) for data_dir in data_dirs]
            ),
        )
    )


def test_report_plan_has_no_cross_join_or_row_wise_python_udf(results, sample_dir):
    df, _ = results[sample_dir]
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(df))

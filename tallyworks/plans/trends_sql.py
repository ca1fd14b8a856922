"""DuckDB reference query for the report in :mod:`tallyworks.plans.trends`."""

from tallyworks.plans.ratings_sql import CURRENT_RATINGS

TRENDING_MOVIES = f"""
WITH counts AS (
    SELECT date_trunc('month', make_timestamp(rated_at * 1_000_000))::DATE AS month, movie_id,
        count(*) AS good_ratings
    FROM {CURRENT_RATINGS}
    WHERE rating > 3
        AND rated_at >= epoch(DATE '0001-01-01') AND rated_at < epoch(DATE '10000-01-01')
    GROUP BY ALL
), totals AS (
    SELECT month, sum(good_ratings)::DOUBLE AS total FROM counts GROUP BY month
), compared AS (
    SELECT counts.*, coalesce(earlier.good_ratings, 0) AS month_before,
        counts.good_ratings + month_before AS trials,
        1.25 * this.total / (1.25 * this.total + last.total) AS chance,
        (counts.good_ratings - trials * chance) / sqrt(trials * chance * (1 - chance)) AS score
    FROM counts
    JOIN totals this ON this.month = counts.month
    JOIN totals last ON last.month = counts.month - INTERVAL 1 MONTH
    LEFT JOIN counts earlier ON earlier.movie_id = counts.movie_id AND earlier.month = last.month
)
SELECT month, (row_number() OVER by_score)::INT AS place, movie_id, title,
    good_ratings, month_before, score
FROM compared LEFT JOIN movies USING (movie_id) WHERE round(score, 9) > 0
WINDOW by_score AS (PARTITION BY month ORDER BY round(score, 9) DESC, movie_id)
QUALIFY place <= 10
"""

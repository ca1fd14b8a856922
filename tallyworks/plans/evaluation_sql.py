"""DuckDB reference query for the bias report in :mod:`tallyworks.plans.evaluation`."""

from tallyworks.plans.ratings_sql import CURRENT_RATINGS


def _bias_iteration_sql(iteration: int) -> str:
    return f"""
        movies{iteration} AS MATERIALIZED (
            SELECT movie_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
            FROM rated JOIN users{iteration - 1} USING (user_id) GROUP BY movie_id
        ),
        users{iteration} AS MATERIALIZED (
            SELECT user_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
            FROM rated JOIN movies{iteration} USING (movie_id) GROUP BY user_id
        )"""


RATING_BIAS_BASELINE = f"""
WITH rated AS MATERIALIZED (
    SELECT *, rating - avg(rating) OVER () AS centred FROM {CURRENT_RATINGS}
),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated),
{",".join(_bias_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT kind, entity_id, n AS rating_count, bias + (SELECT avg(rating) FROM rated) AS expected_rating
FROM (
    SELECT 'user' AS kind, user_id AS entity_id, n, bias FROM users10
    UNION ALL SELECT 'movie', movie_id, n, bias FROM movies10
)
"""

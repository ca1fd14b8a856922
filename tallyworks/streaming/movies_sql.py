"""DuckDB reference SQL for the rating stream's final output in :mod:`tallyworks.streaming.movies`."""

from tallyworks.plans.ratings_sql import CURRENT_RATINGS

MOVIE_AVERAGES = f"""
SELECT movie_id, count(*) AS raters, count(*) FILTER (rating > 3) AS good_ratings,
    sum(rating) / count(*) AS mean_rating
FROM {CURRENT_RATINGS} GROUP BY movie_id
"""

"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.genres`."""

from tallyworks.plans.ratings_sql import (
    CURRENT_RATINGS,
    GENRE_STRING,
    LIKES,
    MOVIE_GENRES,
)

MOVIE_GENRE_STRINGS = f"""
SELECT movie_id, title, {GENRE_STRING} AS genres,
    CASE WHEN known THEN len(genre_nos)::INT END AS genre_count
FROM {MOVIE_GENRES}
"""

GOOD_MOVIES_BY_GENRE = f"""
SELECT genre_no, (row_number() OVER ranking)::INT AS place, movie_id, title, raters, mean_rating
FROM (
    SELECT movie_id, count(*) AS raters, sum(rating) / count(*) AS mean_rating
    FROM {CURRENT_RATINGS} GROUP BY movie_id HAVING raters > 10 AND mean_rating > 3
)
JOIN (SELECT movie_id, title, unnest(genre_nos)::INT AS genre_no FROM {MOVIE_GENRES})
    USING (movie_id)
WINDOW ranking AS (PARTITION BY genre_no ORDER BY mean_rating DESC, raters DESC, movie_id)
QUALIFY place <= 10
"""

SIMILAR_MOVIES_BY_GENRE = f"""
WITH members AS (SELECT movie_id, unnest(genre_nos) AS genre_no FROM {MOVIE_GENRES}),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*)::INT AS genre_overlap
    FROM members a JOIN members b ON a.genre_no = b.genre_no AND a.movie_id <> b.movie_id
    GROUP BY ALL
),
liked AS (SELECT movie_id AS similar_id, count(*) AS users FROM {LIKES} GROUP BY movie_id)
SELECT movie_id, (row_number() OVER ranking)::INT AS place, similar_id, genre_overlap,
    coalesce(users, 0) AS likers
FROM pairs LEFT JOIN liked USING (similar_id)
WINDOW ranking AS (
    PARTITION BY movie_id ORDER BY genre_overlap DESC, users DESC NULLS LAST, similar_id
)
QUALIFY place <= 10
"""

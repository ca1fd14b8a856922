"""DuckDB subqueries shared by the movie jobs' ``*_sql`` modules."""

from tallyworks.functions.genres import GENRE_COLUMNS


def current_ratings_sql(relation: str) -> str:
    """Build SQL for the latest in-range rating of each user and movie in ``relation``."""
    return f"""(
        SELECT user_id, movie_id, rating, rated_at FROM {relation}
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
        ) = 1
    )"""


CURRENT_RATINGS = current_ratings_sql("ratings")

LIKES = """(
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 3
)"""

# Movie pairs liked by at least one common user, in both directions.
SHARED_LIKES = f"""(
    WITH liked AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers FROM {LIKES})
    SELECT a.movie_id AS movie1, b.movie_id AS movie2, a.likers AS likers1, b.likers AS likers2,
        count(*) AS shared
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
)"""

MOST_RATED_MOVIE = """(
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL
    GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1
)"""

GENRE_STRING = " || ".join(f"{name}::VARCHAR" for name in GENRE_COLUMNS)

# Each movie with its 1-based genre indices and whether all its genre flags are non-null.
MOVIE_GENRES = f"""(
    SELECT *, [n FOR n IN range(1, 20) IF flags[n] = 1] AS genre_nos,
        list_count(flags) = 19 AS known
    FROM (SELECT *, [{", ".join(GENRE_COLUMNS)}] AS flags FROM movies)
)"""

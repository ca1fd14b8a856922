"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.similarity`."""

from tallyworks.plans.ratings_sql import MOST_RATED_MOVIE, MOVIE_GENRES


def rating_pairs_sql(relation: str, condition: str) -> str:
    """Build SQL pairing each user's ratings of different movies where both meet ``condition``."""
    return f"""
        SELECT a.user_id, a.movie_id AS movie1, b.movie_id AS movie2,
            a.rating AS rating1, b.rating AS rating2
        FROM {relation} a JOIN {relation} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        WHERE a.rating {condition} AND b.rating {condition}
    """


def cosine_similarity_sql(pairs_sql: str) -> str:
    """Build SQL for the cosine similarity and co-rating count per movie pair in ``pairs_sql``."""
    return f"""
        SELECT movie1, movie2,
            coalesce(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 0) AS score,
            count(*) AS num_pairs
        FROM (SELECT *, rating1::DOUBLE AS x, rating2::DOUBLE AS y FROM ({pairs_sql}))
        GROUP BY movie1, movie2
    """


CORATING_PAIRS = rating_pairs_sql("ratings", "> 3")

MOVIE_COSINE = cosine_similarity_sql(rating_pairs_sql("ratings", "IS NOT NULL"))

# Scored pairs of movies in the catalogue, in both directions.
CANDIDATES = f"""(
    SELECT a.movie_id, a.title, b.movie_id AS similar_id, b.title AS similar_title,
        score, num_pairs,
        len(list_intersect(a.genre_nos, b.genre_nos))::INT AS genre_overlap,
        a.known AND b.known AS known
    FROM (
        SELECT unnest([movie1, movie2]) AS source, unnest([movie2, movie1]) AS target, *
        FROM ({cosine_similarity_sql(CORATING_PAIRS)})
    )
    JOIN {MOVIE_GENRES} a ON a.movie_id = source
    JOIN {MOVIE_GENRES} b ON b.movie_id = target
)"""


def _row_number_sql(score_column: str) -> str:
    window_spec = (
        f"PARTITION BY movie_id ORDER BY round({score_column}, 9) DESC, similar_id"
    )
    return f"(row_number() OVER ({window_spec}))::INT"


SIMILAR_MOVIES_ALL = f"""
SELECT movie_id, {_row_number_sql("score")} AS place, similar_id, similar_title, score, num_pairs,
    genre_overlap
FROM {CANDIDATES}
WHERE known AND round(score, 9) > 0.97 AND num_pairs > 100 AND genre_overlap > 2
QUALIFY place <= 10
"""

SIMILAR_MOVIES = f"""
SELECT movie_id AS target_id, title AS target_title, lists.* EXCLUDE (movie_id)
FROM ({SIMILAR_MOVIES_ALL}) lists JOIN movies USING (movie_id)
WHERE movie_id = {MOST_RATED_MOVIE} ORDER BY place
"""

SIMILAR_MOVIES_BOOSTED = f"""
SELECT movie_id, {_row_number_sql("boosted_score")} AS place, similar_id, score, num_pairs,
    genre_overlap, boosted_score
FROM (SELECT *, score * (1 + 0.1::DOUBLE * genre_overlap) AS boosted_score FROM {CANDIDATES})
WHERE num_pairs > 10 QUALIFY place <= 10
"""

SIMILARITY_THRESHOLD_SWEEP = f"""
SELECT score_pct, pairs_over, overlap_over, count(movie_id) // 2 AS kept_pairs,
    count(DISTINCT movie_id) AS covered_movies
FROM (
    SELECT *, unnest([0, 1, 2]) AS overlap_over
    FROM (
        SELECT *, unnest([10, 50, 100]) AS pairs_over
        FROM (SELECT unnest([97, 98, 99]) AS score_pct)
    )
)
LEFT JOIN (SELECT * FROM {CANDIDATES} WHERE known AND num_pairs > 10)
    ON round(score, 9) > score_pct / 100 AND num_pairs > pairs_over AND genre_overlap > overlap_over
GROUP BY ALL
"""

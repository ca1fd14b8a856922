"""DuckDB reference queries for the exact reports in :mod:`tallyworks.plans.measures`."""

from tallyworks.plans.ratings_sql import CURRENT_RATINGS, SHARED_LIKES

MOVIE_JACCARD = f"""
SELECT movie1, movie2, likers1, likers2, shared AS shared_likers,
    shared / (likers1 + likers2 - shared) AS jaccard
FROM {SHARED_LIKES} WHERE movie1 < movie2
"""

MOVIE_PEARSON = f"""
WITH rated AS {CURRENT_RATINGS}
SELECT a.movie_id AS movie1, b.movie_id AS movie2, count(*) AS co_raters,
    CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN NULL
        WHEN abs(corr(a.rating, b.rating)) <= 1e-9 THEN 0
        ELSE corr(a.rating, b.rating) END AS pearson
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING count(*) >= 5
"""

MOVIE_ADJUSTED_COSINE = f"""
WITH deviations AS (
    SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM {CURRENT_RATINGS}
)
SELECT movie1, movie2, co_raters, CASE WHEN abs(cosine) > 1e-9 THEN cosine ELSE 0 END AS score
FROM (
    SELECT a.movie_id AS movie1, b.movie_id AS movie2, count(*) AS co_raters,
        sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d)) * sqrt(sum(b.d * b.d)), 0) AS cosine
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL HAVING count(*) >= 5
)
"""

SIMILARITY_METRIC_AGREEMENT = f"""
WITH good AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS users FROM {CURRENT_RATINGS} WHERE rating > 3
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id,
        sum(a.rating * b.rating) / (sqrt(sum(a.rating ** 2)) * sqrt(sum(b.rating ** 2))) AS cosine,
        count(*) / (max(a.users) + max(b.users) - count(*)) AS jaccard
    FROM good a JOIN good b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT movie_id, candidates, by_cosine[1] AS cosine_best, by_jaccard[1] AS jaccard_best,
    len(list_intersect(by_cosine[:10], by_jaccard[:10]))::INT AS in_both
FROM (
    SELECT movie_id, count(*) AS candidates,
        list(other_id ORDER BY round(cosine, 9) DESC, other_id) AS by_cosine,
        list(other_id ORDER BY round(jaccard, 9) DESC, other_id) AS by_jaccard
    FROM pairs GROUP BY movie_id
)
"""

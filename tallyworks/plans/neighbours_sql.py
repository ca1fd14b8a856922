"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.neighbours`."""

from tallyworks.plans.ratings_sql import (
    CURRENT_RATINGS,
    LIKES,
    MOST_RATED_MOVIE,
    SHARED_LIKES,
)

ITEM_BASED_RECOMMENDATIONS = f"""
WITH neighbours AS (
    SELECT movie1, movie2, shared / sqrt(likers1 * likers2) AS similarity
    FROM {SHARED_LIKES} WHERE shared >= 3
    QUALIFY row_number() OVER (PARTITION BY movie1 ORDER BY round(similarity, 9) DESC, movie2) <= 10
),
candidates AS (
    SELECT user_id, movie2 AS movie_id, sum(similarity) AS score, count(*) AS reasons
    FROM {LIKES} liked JOIN neighbours ON movie1 = liked.movie_id GROUP BY user_id, movie2
)
SELECT user_id, (row_number() OVER ranking)::INT AS place, movie_id, score, reasons
FROM candidates ANTI JOIN ratings USING (user_id, movie_id)
WINDOW ranking AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)
QUALIFY place <= 10
"""

ITEM_BASED_HIT_RATE = f"""
WITH liked AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) >= 2 AND 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC
    ) AS is_held_out
    FROM {CURRENT_RATINGS} WHERE rating > 3
),
training AS (SELECT user_id, movie_id FROM liked WHERE NOT is_held_out),
held_out AS (SELECT user_id, movie_id FROM liked WHERE is_held_out),
chart AS (SELECT movie_id, count(*) AS score FROM training GROUP BY movie_id),
neighbours AS (
    SELECT a.movie_id AS movie1, b.movie_id AS movie2, count(*) AS shared
    FROM training a JOIN training b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY movie1, movie2
    QUALIFY row_number() OVER (PARTITION BY movie1 ORDER BY shared DESC, movie2) <= 10
),
scores AS (
    SELECT 'neighbours' AS recommender, user_id, movie2 AS movie_id, sum(shared) AS score
    FROM training JOIN neighbours ON movie1 = training.movie_id GROUP BY user_id, movie2
    UNION ALL
    SELECT 'popular', user_id, unnest((SELECT list(chart) FROM chart), recursive := true)
    FROM held_out
),
recommended AS (
    SELECT * FROM scores ANTI JOIN training USING (user_id, movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY recommender, user_id ORDER BY score DESC, movie_id
    ) <= 10
)
SELECT *, hits / nullif(tested_users, 0) AS hit_rate
FROM (
    SELECT recommender, (SELECT count(*) FROM held_out) AS tested_users, count(user_id) AS hits
    FROM (SELECT unnest(['popular', 'neighbours']) AS recommender)
    LEFT JOIN (SELECT * FROM recommended JOIN held_out USING (user_id, movie_id))
        USING (recommender)
    GROUP BY recommender
)
"""

MOVIE_CLUSTERS = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT movie1, movie2 FROM {SHARED_LIKES}
    WHERE shared >= 3 AND 10 * shared >= likers1 + likers2 - shared
),
reachable AS (
    SELECT movie1 AS movie_id, movie1 AS other_id FROM linked
    UNION
    SELECT movie_id, movie2 FROM reachable JOIN linked ON movie1 = other_id
)
SELECT movie_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size,
    (SELECT count(*) FROM linked WHERE movie1 = movie_id) AS links
FROM reachable GROUP BY movie_id
"""

SIMILAR_MOVIES_BY_WALK = f"""
WITH RECURSIVE linked AS MATERIALIZED (SELECT * FROM {SHARED_LIKES} WHERE shared >= 3),
target AS {MOST_RATED_MOVIE},
moves AS MATERIALIZED (
    SELECT movie1, movie2, 0.85::DOUBLE * shared / sum(shared) OVER (PARTITION BY movie1) AS share
    FROM linked
    UNION ALL SELECT DISTINCT movie1, (SELECT movie_id FROM target), 0.15 FROM linked
    UNION ALL SELECT movie_id, movie_id, 1 FROM target ANTI JOIN linked ON movie1 = movie_id
),
walk AS (
    SELECT 0 AS step, movie_id, 1::DOUBLE AS mass FROM target
    UNION ALL
    SELECT step + 1, movie2, sum(mass * share) FROM walk JOIN moves ON movie1 = movie_id
    WHERE step < 10 GROUP BY step, movie2
)
SELECT movie_id, min(step) AS hops, sum(mass) FILTER (step = 10) AS mass
FROM walk GROUP BY movie_id
"""

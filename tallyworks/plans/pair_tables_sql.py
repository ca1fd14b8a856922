"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.pair_tables`."""

from tallyworks.plans.similarity_sql import (
    CANDIDATES,
    CORATING_PAIRS,
    cosine_similarity_sql,
    rating_pairs_sql,
)
from tallyworks.sources.feeds_sql import VALID_RATINGS

MOVIE_SIMILARITY_TABLE = f"""
SELECT movie_id AS movie1, similar_id AS movie2, score, num_pairs,
    CASE WHEN known THEN genre_overlap END AS genre_overlap
FROM {CANDIDATES} WHERE movie_id < similar_id
"""

SIMILARITY_REFRESH = f"""
WITH everything AS (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {VALID_RATINGS})
SELECT movie1, movie2, coalesce(old.num_pairs, 0) AS old_num_pairs, old.score AS old_score,
    rebuilt.num_pairs, rebuilt.score
FROM ({cosine_similarity_sql(rating_pairs_sql("everything", "> 3"))}) rebuilt
LEFT JOIN ({cosine_similarity_sql(CORATING_PAIRS)}) old USING (movie1, movie2)
WHERE rebuilt.num_pairs > old_num_pairs
"""

"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.loads`."""

from tallyworks.plans.ratings_sql import (
    CURRENT_RATINGS,
    GENRE_STRING,
    current_ratings_sql,
)
from tallyworks.sources.feeds_sql import (
    CHECKED_RATINGS,
    MOVIE_RECORDS,
    QUOTED_FIELDS,
    VALID_RATINGS,
    header_file_lines_sql,
    parse_integer_sql,
    number,
    order_records_sql,
)

ORDERS_LOAD = f"""
SELECT line_id, cust_id, item_id, {number("f[3]")} AS amount_spent,
    len(f) <> 3
        OR (cust_id IS NULL AND trim(f[1], ' ') <> '')
        OR (item_id IS NULL AND trim(f[2], ' ') <> '')
        OR (amount_spent IS NULL AND trim(f[3], ' ') <> '') AS malformed
FROM {order_records_sql(QUOTED_FIELDS)}
"""

RATINGS_LOAD = f"""
SELECT line_id, verdict,
    CASE WHEN verdict = 'ok' THEN user_id END AS user_id,
    CASE WHEN verdict = 'ok' THEN movie_id END AS movie_id,
    CASE WHEN verdict = 'ok' THEN rating END AS rating,
    CASE WHEN verdict = 'ok' THEN rated_at END AS rated_at
FROM {CHECKED_RATINGS}
"""

MOVIES_LOAD = f"""
SELECT * EXCLUDE (f) FROM {MOVIE_RECORDS} WHERE len(f) <= 24 AND movie_id IS NOT NULL
"""

ESTATE_LOAD = f"""
SELECT *, list_count([
        sale_no, transaction_date, house_age, distance_to_mrt, convenience_stores,
        latitude, longitude, unit_price
    ]) = 8 AS is_complete
FROM (
    SELECT line_id, {parse_integer_sql("f[1]")} AS sale_no, {number("f[2]")} AS transaction_date,
        {number("f[3]")} AS house_age, {number("f[4]")} AS distance_to_mrt,
        {parse_integer_sql("f[5]", "INTEGER")} AS convenience_stores, {number("f[6]")} AS latitude,
        {number("f[7]")} AS longitude, {number("f[8]")} AS unit_price
    FROM {header_file_lines_sql("estate_lines")} WHERE line_no <> 1
)
"""

RATINGS_UPSERT = f"""
WITH stored AS {CURRENT_RATINGS},
everything AS (SELECT * FROM stored UNION ALL SELECT * FROM {VALID_RATINGS})
SELECT m.*, CASE
    WHEN s.rating IS NULL THEN 'inserted'
    WHEN s.rating <> m.rating OR s.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
    ELSE 'kept' END AS outcome
FROM {current_ratings_sql("everything")} m
LEFT JOIN stored s ON s.user_id = m.user_id AND s.movie_id = m.movie_id
"""

MOVIES_UPSERT = f"""
WITH delivered AS (
    SELECT movie_id, title, release_date, {GENRE_STRING} AS genres
    FROM {MOVIE_RECORDS}
    WHERE len(f) = 24 AND movie_id IS NOT NULL AND list_has_all(['0', '1'], f[6:])
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT movie_id, title, release_date, {GENRE_STRING}, 'kept'
FROM movies ANTI JOIN delivered USING (movie_id)
"""

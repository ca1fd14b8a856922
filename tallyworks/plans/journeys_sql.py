"""DuckDB reference query for the report in :mod:`tallyworks.plans.journeys`."""

from tallyworks.plans.weblogs_sql import PARSED_LINES

ENDPOINT_TRANSITIONS = f"""
WITH steps AS (
    SELECT endpoint,
        CASE WHEN lead(logged) OVER visit - logged <= 1800e6 THEN lead(endpoint) OVER visit END
            AS next_endpoint
    FROM {PARSED_LINES} WHERE host <> '' AND endpoint <> '' AND logged IS NOT NULL
    WINDOW visit AS (PARTITION BY host ORDER BY logged, line_id)
)
SELECT endpoint, (row_number() OVER by_moves)::INT AS place, next_endpoint, moves,
    moves / sum(moves) OVER (PARTITION BY endpoint) AS move_share
FROM (SELECT endpoint, next_endpoint, count(*) AS moves FROM steps GROUP BY ALL)
WINDOW by_moves AS (PARTITION BY endpoint ORDER BY moves DESC, next_endpoint NULLS FIRST)
QUALIFY place <= 10
"""

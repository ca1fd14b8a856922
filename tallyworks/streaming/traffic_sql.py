"""DuckDB reference SQL for the jobs in :mod:`tallyworks.streaming.traffic` with exact results."""

from tallyworks.plans.weblogs_sql import PARSED_LINES, sliding_windows_sql

ERROR_ALERTS = f"""
SELECT window_start, window_end, count(*) AS requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    server_errors / requests AS error_rate
FROM {sliding_windows_sql("arrived")} WHERE status IS NOT NULL
GROUP BY window_start, window_end HAVING requests >= 5 AND 5 * server_errors > requests
"""

HOST_BURSTS = f"""
SELECT window_start, host, count(*) AS hits,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors
FROM {sliding_windows_sql("arrived")} WHERE host <> '' GROUP BY ALL HAVING hits > 20
"""

CLOSED_SESSIONS = f"""
WITH hosted AS (
    SELECT *, arrived - lag(arrived) OVER (PARTITION BY host ORDER BY arrived) AS pause
    FROM {PARSED_LINES} WHERE host <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY host ORDER BY arrived) AS visit
    FROM hosted
)
SELECT host, make_timestamp(min(arrived)) AS started_at, make_timestamp(max(arrived)) AS ended_at,
    count(*) AS hits, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM numbered GROUP BY host, visit
HAVING max(arrived) < (SELECT max(arrived) - 1_860_000_000 FROM hosted)
"""

"""DuckDB SQL equivalents of the final results of :mod:`tallyworks.streaming.endpoints`."""

from tallyworks.plans.weblogs_sql import (
    ENDPOINT_COUNTS_BY_ARRIVAL,
    PARSED_LINES,
    sliding_windows_sql,
)

RANKED_COUNTS = f"{ENDPOINT_COUNTS_BY_ARRIVAL} ORDER BY hits DESC"

CLOSED_WINDOWS = f"""
WITH accepted AS (SELECT * FROM {PARSED_LINES} WHERE arrived - logged BETWEEN 0 AND 60_000_000)
SELECT window_start, window_end, endpoint, count(*) AS hits FROM {sliding_windows_sql("logged", "accepted")}
WHERE epoch_us(window_end) <= (SELECT max(logged) - 60_000_000 FROM accepted) GROUP BY ALL
"""

ENDPOINT_TOTALS = f"""
SELECT endpoint, count(*) AS hits, coalesce(sum(size), 0)::BIGINT AS total_bytes,
    make_timestamp(min(arrived)) AS first_seen, make_timestamp(max(arrived)) AS last_seen
FROM {PARSED_LINES} GROUP BY endpoint
"""

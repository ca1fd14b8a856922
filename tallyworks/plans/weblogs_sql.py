"""DuckDB reference queries for the exact reports in :mod:`tallyworks.plans.weblogs`.

Times are processed as epoch microseconds and returned as UTC timestamps.
"""

from tallyworks.functions.weblog import (
    ANY_TIME,
    HOST_PATTERN,
    REQUEST_PATTERN,
    SIZE_PATTERN,
    STATUS_PATTERN,
    TIME_PATTERN,
)


def epoch_micros_sql(expr: str) -> str:
    """Return SQL that parses the log timestamp ``expr`` to epoch microseconds, or null."""
    return f"epoch_us(try_strptime({expr}, '%d/%b/%Y:%H:%M:%S %z'))"


_FIRST_TIME = rf"regexp_extract(raw_line, '\[({ANY_TIME})\]', 1)"

PARSED_LINES = f"""(
    SELECT *, epoch_us(arrived_at) AS arrived, {epoch_micros_sql(_FIRST_TIME)} AS logged,
        regexp_extract(raw_line, '{HOST_PATTERN}', 1) AS host,
        regexp_extract(raw_line, '{REQUEST_PATTERN}', 2) AS endpoint,
        TRY_CAST(regexp_extract(raw_line, '{STATUS_PATTERN}', 1) AS INTEGER) AS status,
        TRY_CAST(regexp_extract(raw_line, '{SIZE_PATTERN}', 1) AS BIGINT) AS size
    FROM access_log
)"""


def sliding_windows_sql(time_col: str, source: str = PARSED_LINES) -> str:
    """Return SQL that expands each row with a non-null ``time_col`` into its three windows."""
    return f"""(
        SELECT *, make_timestamp(start) AS window_start,
            make_timestamp(start + 30_000_000) AS window_end
        FROM (
            SELECT *, (floor({time_col} / 1e7)::BIGINT - unnest([0, 1, 2])) * 10_000_000 AS start
            FROM {source} WHERE {time_col} IS NOT NULL
        )
    )"""


ENDPOINT_COUNTS_BY_ARRIVAL = f"""
SELECT window_start, window_end, endpoint, count(*) AS hits
FROM {sliding_windows_sql("arrived")} GROUP BY ALL
"""

ENDPOINT_COUNTS_BACKFILL = f"""
SELECT window_start, window_end, endpoint, count(*) AS hits FROM {sliding_windows_sql("logged")} GROUP BY ALL
"""

LOG_PARSE = f"""
SELECT line_id, host, regexp_extract(raw_line, '{TIME_PATTERN}', 1) AS time_text,
    regexp_extract(raw_line, '{REQUEST_PATTERN}', 1) AS http_method, endpoint,
    regexp_extract(raw_line, '{REQUEST_PATTERN}', 3) AS protocol, status,
    TRY_CAST(size AS INTEGER) AS content_size
FROM {PARSED_LINES}
"""

LOG_PATTERN_COVERAGE = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (NOT has_host) AS no_host, count(*) FILTER (NOT has_time) AS no_time,
    count(*) FILTER (NOT has_request) AS no_request, count(*) FILTER (NOT has_status) AS no_status,
    count(*) FILTER (NOT has_size) AS no_size,
    count(*) FILTER (has_host AND has_time AND has_request AND has_status AND has_size)
        AS fully_matched
FROM (
    SELECT file_name, regexp_matches(raw_line, '{HOST_PATTERN}') AS has_host,
        regexp_matches(raw_line, '{TIME_PATTERN}') AS has_time,
        regexp_matches(raw_line, '{REQUEST_PATTERN}') AS has_request,
        regexp_matches(raw_line, '{STATUS_PATTERN}') AS has_status,
        regexp_matches(raw_line, '{SIZE_PATTERN}') AS has_size
    FROM access_log
)
GROUP BY file_name
"""

TOP_ENDPOINTS_PER_WINDOW = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, endpoint))::INT AS place,
    endpoint, hits, hits / sum(hits) OVER (PARTITION BY window_start) AS traffic_share
FROM ({ENDPOINT_COUNTS_BY_ARRIVAL}) QUALIFY place <= 10
"""

ENDPOINT_TRAFFIC_REPORT = f"""
SELECT endpoint, count(*) AS hits, count(DISTINCT nullif(host, '')) AS hosts,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM {PARSED_LINES} GROUP BY endpoint
"""

ENDPOINT_SPIKES = f"""
WITH counts AS ({ENDPOINT_COUNTS_BY_ARRIVAL})
SELECT c.window_start, c.endpoint, c.hits, coalesce(p.hits, 0) AS previous_hits
FROM counts c LEFT JOIN counts p ON p.endpoint = c.endpoint AND p.window_end = c.window_start
WHERE c.hits >= 10 AND c.hits > 3 * previous_hits
"""

LOG_LATENESS_REPORT = f"""
SELECT date_trunc('hour', make_timestamp(arrived)) AS arrival_hour,
    CASE WHEN logged IS NULL THEN 'no_time'
        WHEN arrived < logged THEN 'early'
        WHEN arrived - logged <= 10e6 THEN 'within_10s'
        WHEN arrived - logged <= 60e6 THEN 'within_1m'
        WHEN arrived - logged <= 600e6 THEN 'within_10m'
        ELSE 'later' END AS band,
    count(*) AS line_count,
    count(*) FILTER (floor(arrived / 1e7) <> floor(logged / 1e7)) AS misplaced
FROM {PARSED_LINES} GROUP BY ALL
"""

LOG_STALLS = f"""
SELECT regexp_split_to_array(parse_filename(file_name), '[.-]')[1] AS server,
    date_trunc('minute', make_timestamp(logged)) AS minute, count(*) AS line_count,
    count(*) FILTER (delay > 60) AS late_lines, min(delay) FILTER (delay > 60) AS least_delay
FROM (SELECT *, (arrived - logged) / 1e6 AS delay FROM {PARSED_LINES})
WHERE abs(delay) < 86400 GROUP BY ALL HAVING late_lines >= 3 AND 2 * late_lines > line_count
"""

HEAVY_ENDPOINTS = f"""
SELECT endpoint, count(*) AS estimated_hits, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM {PARSED_LINES} GROUP BY endpoint QUALIFY 100 * estimated_hits > total_lines
"""

"""DuckDB SQL equivalents of the final results of :mod:`tallyworks.streaming.intake`."""

from tallyworks.functions.weblog import ANY_TIME
from tallyworks.plans.weblogs_sql import epoch_micros_sql
from tallyworks.streaming.intake import ARCHIVE_FIELDS, FULL_LINE_PATTERN

ARCHIVED_LINES = f"""
SELECT line_id, part.host, make_timestamp({epoch_micros_sql("part.logged_at")}) AS logged_at, part.request,
    part.status::INTEGER AS status,
    TRY_CAST(nullif(part.content_size, '-') AS BIGINT) AS content_size,
    CASE WHEN line LIKE '%"' THEN part.referrer END AS referrer,
    CASE WHEN line LIKE '%"' THEN part.agent END AS agent
FROM (
    SELECT line_id, trim(raw_line, ' ') AS line,
        regexp_extract(line, '^{FULL_LINE_PATTERN}$', {list(ARCHIVE_FIELDS)}) AS part
    FROM access_log
)
WHERE regexp_full_match(part.logged_at, '{ANY_TIME}') AND {epoch_micros_sql("part.logged_at")} IS NOT NULL
"""

DEDUPLICATED_LINES = """
SELECT line_id, make_timestamp(arrived) AS arrived_at, raw_line
FROM (SELECT *, epoch_us(arrived_at) AS arrived FROM access_log)
QUALIFY coalesce(
    arrived - lag(arrived) OVER (PARTITION BY raw_line ORDER BY arrived, line_id) > 3600e6, true
)
"""

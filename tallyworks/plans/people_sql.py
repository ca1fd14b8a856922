"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.people`."""

from tallyworks.sources.feeds_sql import PEOPLE_RECORDS

# Scale before dividing so that floating-point error does not affect rounding ties.
_ROUNDED_MEAN = "round(100 * sum(friends) / count(friends)) / 100"

FRIENDS_BY_AGE = f"""
SELECT age, {_ROUNDED_MEAN} AS friends_avg FROM {PEOPLE_RECORDS}
GROUP BY age ORDER BY age NULLS FIRST
"""

FRIENDS_STATS_BY_AGE = """
SELECT age, count(*) AS persons, count(friends) AS answers, avg(friends) AS friends_mean,
    median(friends::DOUBLE) AS friends_median, max(friends) AS friends_max
FROM people GROUP BY age ORDER BY age NULLS FIRST
"""

FRIENDS_BY_AGE_REFRESH = f"""
WITH newer AS (
    SELECT user_id, age, friends FROM {PEOPLE_RECORDS} WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
)
SELECT age, count(*) FILTER (NOT is_after) AS persons_before,
    count(*) FILTER (is_after) AS persons_after, {_ROUNDED_MEAN} AS friends_avg
FROM (
    SELECT age, friends, true AS is_after FROM newer
    UNION ALL SELECT age, friends, true FROM people ANTI JOIN newer USING (user_id)
    UNION ALL SELECT age, NULL, false FROM people
)
GROUP BY age
"""

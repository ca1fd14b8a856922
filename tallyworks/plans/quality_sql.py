"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.quality`."""

from pyspark.sql.types import DoubleType, StructField

from tallyworks.plans.ratings_sql import MOVIE_GENRES
from tallyworks.sources.feeds import MOVIES, ORDERS, PEOPLE, RATINGS, SALES
from tallyworks.sources.feeds_sql import (
    header_file_lines_sql,
    parse_integer_sql,
    number,
)

_TYPED_TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "customer_orders": ORDERS,
    "people": PEOPLE,
    "real_estate": SALES,
}


def _column_completeness_sql(table: str, column: StructField) -> str:
    is_nan = f"isnan({column.name})" if column.dataType == DoubleType() else "false"
    return f"""
        SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
            count({column.name}) AS filled_count, count(*) FILTER ({is_nan}) AS nan_count
        FROM {table}
    """


COLUMN_FILL_REPORT = "UNION ALL".join(
    _column_completeness_sql(table, column)
    for table, feed in _TYPED_TABLES.items()
    for column in feed.schema
)

RATINGS_QUALITY_REPORT = f"""
WITH keyed AS (
    SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (user_id IS NULL OR r.movie_id IS NULL) AS null_id,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (rating < 1 OR rating > 5) AS off_scale,
        count(*) FILTER (r.movie_id IS NOT NULL AND m.movie_id IS NULL) AS unlisted_movie,
        count(*) FILTER (NOT known) AS null_genre,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_repeat,
        (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM keyed) AS repeated_key
    FROM ratings r LEFT JOIN {MOVIE_GENRES} m ON m.movie_id = r.movie_id
)
SELECT problem, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME problem VALUE bad_rows)
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT feed, file_name, line_no, generate_subscripts(f, 1)::INT AS ordinal,
        trim(unnest(f), ' ') AS cell
    FROM (
        SELECT 'people_lines' AS feed, * FROM {header_file_lines_sql("people_lines")}
        UNION ALL SELECT 'estate_lines', * FROM {header_file_lines_sql("estate_lines")}
    )
),
widths AS (
    SELECT h.feed, h.file_name, h.ordinal, h.cell AS column_name, count(v.cell) AS value_count,
        max(CASE
            WHEN {parse_integer_sql("v.cell", "INTEGER")} IS NOT NULL THEN 1
            WHEN {parse_integer_sql("v.cell")} IS NOT NULL THEN 2
            WHEN {number("v.cell")} IS NOT NULL THEN 3
            WHEN v.cell IS NOT NULL THEN 4 END) AS width
    FROM (SELECT * FROM cells WHERE line_no = 1) h
    LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND cell <> '') v
        ON (v.feed, v.file_name, v.ordinal) = (h.feed, h.file_name, h.ordinal)
    GROUP BY ALL
)
SELECT feed, file_name, ordinal, column_name, value_count,
    ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS file_type,
    ['int', 'bigint', 'double', 'string'][
        coalesce(max(width) OVER (PARTITION BY feed, ordinal), 4)
    ] AS feed_type
FROM widths
"""

HOUSE_DOUBLE_ENTRIES = """
SELECT sale_no, min(sale_no) OVER equals AS first_sale_no, count(*) OVER equals AS entries
FROM real_estate
WINDOW equals AS (
    PARTITION BY transaction_date, house_age, distance_to_mrt, convenience_stores, latitude,
        longitude, unit_price
)
QUALIFY sale_no > first_sale_no
"""

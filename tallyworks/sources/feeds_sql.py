"""Feed parsing rules as DuckDB subqueries, shared by the jobs' ``*_sql`` modules."""

from tallyworks.functions.genres import GENRE_COLUMNS


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses ``expr`` as an integer, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[-+]?[0-9]+ *')"
        f" THEN TRY_CAST({expr} AS {sql_type}) END"
    )


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, or null if invalid."""
    pattern = " *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite(TRY_CAST({expr} AS DOUBLE))"
        f" THEN TRY_CAST(trim({expr}) AS {sql_type}) END"
    )


PLAIN_FIELDS = "string_split(raw_line, ',')"

QUOTED_FIELDS = """[
    CASE WHEN regexp_full_match(field, ' *"([^"]|"")*" *')
        THEN replace(trim(field, ' ')[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(raw_line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
]"""


def order_records_sql(split_expr: str) -> str:
    """Return SQL that parses non-blank order lines using ``split_expr``, with exact amounts."""
    return f"""(
        SELECT line_id, f, {parse_integer_sql("f[1]")} AS cust_id, {parse_integer_sql("f[2]")} AS item_id,
            {number("f[3]", "DECIMAL(30, 10)")} AS amount
        FROM (SELECT *, {split_expr} AS f FROM order_lines WHERE trim(raw_line, ' ') <> '')
    )"""


def header_file_lines_sql(table: str) -> str:
    """Return SQL for the non-blank lines of files with headers, with their fields in ``f``."""
    return f"""(
        SELECT *, {QUOTED_FIELDS} AS f
        FROM (
            SELECT * REPLACE (rtrim(ltrim(raw_line, chr(65279)), chr(13)) AS raw_line) FROM {table}
        )
        WHERE trim(raw_line, ' ') <> ''
    )"""


PEOPLE_RECORDS = f"""(
    SELECT line_id, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[3]", "INTEGER")} AS age,
        {parse_integer_sql("f[4]", "INTEGER")} AS friends
    FROM {header_file_lines_sql("people_lines")} WHERE line_no <> 1
)"""

CHECKED_RATINGS = f"""(
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        WHEN rated_at IS NULL THEN 'bad_time'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS movie_id,
            {parse_integer_sql("f[3]", "INTEGER")} AS rating, {parse_integer_sql("f[4]")} AS rated_at
        FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM rating_lines)
    )
)"""

VALID_RATINGS = f"""(
    SELECT user_id, movie_id, rating, rated_at FROM {CHECKED_RATINGS} WHERE verdict = 'ok'
)"""

_GENRE_FIELDS = ", ".join(
    f"{parse_integer_sql(f'f[{position}]', 'INTEGER')} AS {name}"
    for position, name in enumerate(GENRE_COLUMNS, start=6)
)

# In ISO-8859-1, each byte maps to the Unicode code point with the same value.
MOVIE_RECORDS = f"""(
    SELECT line_id, f, {parse_integer_sql("f[1]")} AS movie_id, nullif(f[2], '') AS title,
        nullif(f[3], '') AS release_date, nullif(f[4], '') AS video_date, nullif(f[5], '') AS url,
        {_GENRE_FIELDS}
    FROM (
        SELECT line_id, string_split(array_to_string(
            [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_bytes), '..')], ''
        ), '|') AS f
        FROM movie_lines
    )
)"""

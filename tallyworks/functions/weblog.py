"""Column expressions for parsing access log lines.

All expressions tolerate malformed lines and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The monitor's five Common Log Format patterns. They are intentionally strict: a host without
# a dot, a positive UTC offset and a size followed by more text do not match.
HOST_PATTERN = r"(^\S+\.[\S+\.]+\S+)\s"
TIME_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"

# Regex and matching datetime format for a log timestamp with any UTC offset.
ANY_TIME = r"\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A long, dotted line without whitespace can never match the host pattern, but causes minutes of
# catastrophic backtracking. This lookahead rejects such lines in a single pass.
_FIRST_WORD_LOOKAHEAD = r"\A(?=\S++\s)"


def host(line: Column) -> Column:
    """Extract the client's dotted hostname or IP address, or an empty string if unmatched."""
    return F.regexp_extract(line, _FIRST_WORD_LOOKAHEAD + HOST_PATTERN, 1)


def time_text(line: Column) -> Column:
    """Extract the raw timestamp if its UTC offset is negative, otherwise an empty string."""
    return F.regexp_extract(line, TIME_PATTERN, 1)


def http_method(line: Column) -> Column:
    """Extract the HTTP method, or an empty string if unmatched."""
    return F.regexp_extract(line, REQUEST_PATTERN, 1)


def endpoint(line: Column) -> Column:
    """Extract the request path with its query string, or an empty string if unmatched."""
    return F.regexp_extract(line, REQUEST_PATTERN, 2)


def protocol(line: Column) -> Column:
    """Extract the request protocol, or an empty string if omitted or unmatched."""
    return F.regexp_extract(line, REQUEST_PATTERN, 3)


def _extract_number(line: Column, pattern: str) -> Column:
    # regexp_substr returns null for unmatched lines, avoiding the costly JVM exception behind a
    # failed try_cast. The cast trims the whitespace that the patterns match around the digits.
    return F.regexp_substr(line, F.lit(pattern)).try_cast("long")


def status(line: Column) -> Column:
    """Extract the HTTP status code, or null if unmatched."""
    return _extract_number(line, STATUS_PATTERN).cast("int")


def content_size(line: Column) -> Column:
    """Extract the response size in bytes, or null if unmatched or on 64-bit overflow."""
    return _extract_number(line, SIZE_PATTERN)


def total_bytes(size: Column) -> Column:
    """Sum the response sizes in a group, treating nulls as 0.

    Returns null on 64-bit overflow so that a few extreme values cannot permanently fail a stream.
    """
    return F.try_sum(F.coalesce(size, F.lit(0)))


def is_client_error(status_code: Column) -> Column:
    """Return whether the status code is a client error (4xx)."""
    return status_code.between(400, 499)


def is_server_error(status_code: Column) -> Column:
    """Return whether the status code is a server error (5xx)."""
    return status_code.between(500, 599)


def parse_log_timestamp(text: Column) -> Column:
    """Parse a log timestamp string; return null if it is invalid."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def logged_at(line: Column) -> Column:
    """Parse the line's first timestamp, with any UTC offset; return null if missing or invalid."""
    return parse_log_timestamp(F.regexp_extract(line, rf"\[({ANY_TIME})\]", 1))

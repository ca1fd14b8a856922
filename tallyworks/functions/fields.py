"""Splitting and strict parsing of delimited fields.

Spark's casts and its CSV reader accept ``NaN``, ``1.5d`` and hexadecimal floats as numbers, and
its CSV reader rejects a padded integer. These parsers accept only decimal or scientific notation,
ignore surrounding spaces, and return null for anything else.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

INTEGER = r"\A *[+-]?[0-9]++ *\z"
DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# A double-quoted field in which literal quotes are escaped by doubling.
QUOTED_FIELD = r' *+"([^"]*+(?:""[^"]*+)*+)" *+'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""


def strip_bom_and_cr(line: Column) -> Column:
    """Strip leading byte order marks and trailing carriage returns from ``line``."""
    return F.rtrim(F.ltrim(line, F.lit(BYTE_ORDER_MARK)), F.lit("\r"))


def split_plain(line: Column, separator: str) -> Column:
    """Split a line on every separator, treating quotes as ordinary characters."""
    return F.split(line, re.escape(separator))


def split_quoted(line: Column, separator: str) -> Column:
    """Split a line on separators outside double-quoted fields, preserving the quotes."""
    escaped_sep = re.escape(separator)
    field_pattern = f"({QUOTED_FIELD}|[^{escaped_sep}]*+){escaped_sep}"
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), fields).otherwise(split_plain(line, separator))


def unquote(field: Column) -> Column:
    """Return the unescaped content of a double-quoted field. Other fields are unchanged."""
    anchored_pattern = rf"\A{QUOTED_FIELD}\z"
    content = F.replace(
        F.regexp_extract(field, anchored_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.contains('"') & field.rlike(anchored_pattern), content
    ).otherwise(field)


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite, or null for null. Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a string, integer or finite double; return null if empty or invalid."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(data_type))
        return F.when(F.abs(number) < float("inf"), number)
    raise TypeError(f"fields cannot be read as {data_type.simpleString()}")

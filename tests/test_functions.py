"""Tests for column expressions on hand-picked values. All lines and addresses are synthetic."""

import datetime
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tallyworks.functions import fields, genres, scores, times, weblog
from tallyworks.functions.chance import assign_split
from tallyworks.plans.weblogs import log_fields
from tests.support import collect_rows, parse_utc


def evaluate(spark, expression, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


def assert_evaluates_to(spark, expression, expected, sql_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, sql_type))) == expected
    )


def test_integer_parsing_requires_signed_ascii_digits_within_range(spark):
    valid_cases = {"7": 7, " +007 ": 7, "-0": 0, "2147483647": 2**31 - 1}
    invalid_cases = dict.fromkeys(
        ["", " ", "7.0", "1e2", "7\t", "7\n", "C7", "2147483648", None]
    )
    assert_evaluates_to(
        spark,
        lambda text: fields.parse_as(text, IntegerType()),
        valid_cases | invalid_cases,
    )
    edge_cases = {str(-(2**63)): -(2**63), str(2**63): None, "0" * 30 + "1": 1}
    assert_evaluates_to(
        spark, lambda text: fields.parse_as(text, LongType()), edge_cases
    )


def test_double_parsing_requires_finite_decimal_or_scientific_notation(spark):
    valid_cases = {"1.25e2": 125.0, " -.5 ": -0.5, "7.": 7.0, "+1E-2": 0.01}
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "1.5d", "0x1p3", "€5", ".", "1e", ""]
    )
    assert_evaluates_to(
        spark,
        lambda text: fields.parse_as(text, DoubleType()),
        valid_cases | invalid_cases,
    )


def test_parses_quoted_delimiters_and_escaped_quotes(spark):
    expected = {
        "a,b,": ["a", "b", ""],
        '"a,b",c': ["a,b", "c"],
        '1, "say ""hi""" ,""': ["1", 'say "hi"', ""],
        '5" disk,"open,end': ['5" disk', '"open', "end"],
        "": [""],
    }
    assert_evaluates_to(
        spark,
        lambda line: F.transform(fields.split_quoted(line, ","), fields.unquote),
        expected,
    )


def test_long_quoted_field_is_not_split(spark):
    line = '1,"' + 'word, ""quoted"" ' * 50_000 + '",2'
    assert_evaluates_to(
        spark, lambda text: F.size(fields.split_quoted(text, ",")), {line: 3}
    )


def test_genre_flags_and_overlap(spark):
    flags = {0: [0] * 19, 0b101: [1, 0, 1] + [0] * 16, 1 << 18: [0] * 18 + [1]}
    assert_evaluates_to(
        spark, lambda mask: F.array(genres.genre_flags(mask)), flags, "int"
    )
    overlaps = {0b101: 2, None: None}
    assert_evaluates_to(
        spark, lambda mask: genres.genre_overlap(mask, F.lit(0b111)), overlaps, "int"
    )


def test_cosine_of_zero_vector_is_zero(spark):
    assert_evaluates_to(
        spark,
        lambda x: scores.cosine(x * 3, x * x, F.lit(9)),
        {0: 0.0, 4: 1.0, -4: -1.0},
        "int",
    )


def test_split_proportions_match_weights(spark):
    split_col = assign_split(F.col("id"), {"a": 6, "never": 0, "b": 3, "c": 1}, seed=3)
    proportions = dict(
        spark.range(20_000).groupBy(split_col).agg(F.count("*") / 20_000).collect()
    )
    assert proportions == pytest.approx({"a": 0.6, "b": 0.3, "c": 0.1}, abs=0.015)
    with pytest.raises(ValueError):
        assign_split(F.col("id"), {"a": 2, "b": -1}, seed=3)


def test_extracts_log_fields_from_typical_and_edge_case_lines(spark):
    timestamp = "29/Nov/2015:03:50:05 -0500"
    prefix = f"10.1.2.3 - - [{timestamp}]"
    expected = {
        f'{prefix} "GET /a?x=1 HTTP/1.1" 200 55': (
            "10.1.2.3",
            timestamp,
            "GET",
            "/a?x=1",
            "HTTP/1.1",
            200,
            55,
        ),
        f'{prefix} "GET /a" 404 -': ("10.1.2.3", timestamp, "GET", "/a", "", 404, None),
        f'{prefix} "-" 400 3000000000': ("10.1.2.3", timestamp, "", "", "", 400, None),
        f'{prefix} "GET / H" 200 10 "-" "UA"': (
            "10.1.2.3",
            timestamp,
            "GET",
            "/",
            "H",
            200,
            None,
        ),
        'localhost - - [29/Nov/2015:03:50:08 +0100] "GET /b H" 200 1': (
            "",
            "",
            "GET",
            "/b",
            "H",
            200,
            1,
        ),
        "": ("", "", "", "", "", None, None),
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "raw_line string")
    assert collect_rows(lines_df.select(*log_fields().values())) == list(
        expected.values()
    )


def test_host_regex_avoids_catastrophic_backtracking_on_long_dotted_line(spark):
    start_time = time.monotonic()
    assert_evaluates_to(spark, weblog.host, {"a." * 20_000: ""})
    assert time.monotonic() - start_time < 30


def test_log_timestamp_accepts_any_offset_and_rejects_invalid_dates(spark):
    expected = {
        "[29/Feb/2024:16:00:00 -0500]": parse_utc("2024-02-29 21:00"),
        "x [01/mAR/2024:02:30:00 +0530] [01/Mar/2024:00:00:00 -0000]": parse_utc(
            "2024-02-29 21:00"
        ),
        "[30/Feb/2024:16:00:00 -0500] [01/Mar/2024:00:00:00 -0000]": None,
        "[29/Feb/2024:24:00:00 -0500]": None,
        "[01/Mrz/2024:16:00:00 -0500]": None,
        "no time": None,
    }
    assert_evaluates_to(spark, weblog.logged_at, expected)


def test_date_and_hour_use_utc_regardless_of_session_time_zone(spark):
    def extract_date_and_hour(seconds):
        timestamp = F.timestamp_seconds(seconds)
        date = times.utc_date(timestamp)
        hour = times.utc_hour(timestamp)
        return F.struct(date.alias("date"), hour.alias("hour"))

    expected = {
        86_399: {"date": datetime.date(1970, 1, 1), "hour": 23},
        -1: {"date": datetime.date(1969, 12, 31), "hour": 23},
    }
    assert_evaluates_to(spark, extract_date_and_hour, expected, "long")


@pytest.mark.parametrize("second, starts", [(7, [-20, -10, 0]), (10, [-10, 0, 10])])
def test_timestamp_falls_in_three_sliding_windows(spark, second, starts):
    event_df = spark.range(1).select(F.timestamp_seconds(F.lit(second)).alias("time"))
    windows_df = event_df.select(times.SlidingWindows().over("time"))
    assert sorted(collect_rows(windows_df.select(F.unix_seconds("window.start")))) == [
        (s,) for s in starts
    ]

"""Tests for reading source text files. All names and records are synthetic."""

import gzip

import pytest

from tallyworks.functions.fields import BYTE_ORDER_MARK
from tallyworks.session import session_settings
from tallyworks.sources.feeds import MOVIES, ORDERS, PEOPLE, RATINGS, SALES
from tallyworks.sources.lines import read_lines
from tallyworks.sources.tables import is_parquet, read_inferred_csv, table_path
from tests.support import (
    assert_rows,
    write_file_atomically,
    export_table_as_text,
    collect_rows,
)


@pytest.mark.parametrize(
    "feed, table",
    [
        (ORDERS, "order_lines"),
        (RATINGS, "rating_lines"),
        (PEOPLE, "people_lines"),
        (SALES, "estate_lines"),
    ],
)
def test_text_files_and_raw_line_tables_parse_identically(
    spark, sample_dir, tmp_path, feed, table
):
    text_df = feed.read(spark, export_table_as_text(sample_dir, table, tmp_path))
    assert text_df.schema == feed.schema
    assert_rows(text_df, collect_rows(feed.read(spark, table_path(sample_dir, table))))


def test_invalid_and_missing_fields_become_null_without_dropping_rows(spark, tmp_path):
    lines = ["1,2,3.5", "x,2,4.0", "", "5,6", '"7","8,9", 1e1 ,more']
    input_dir = write_file_atomically(tmp_path, "orders.csv", lines)
    expected = [(1, 2, 3.5), (None, 2, 4.0), (5, 6, None), (7, None, 10.0)]
    assert_rows(ORDERS.read(spark, input_dir), expected)


def test_column_positions_are_resolved_from_each_file_header(spark, tmp_path):
    write_file_atomically(
        tmp_path,
        "a.csv",
        [BYTE_ORDER_MARK + "userID,name,age,friends\r", "1,Ann,30,5\r"],
    )
    write_file_atomically(
        tmp_path, "b.csv", ['Friends,extra, "AGE" ,userid', "6,x,40,2"]
    )
    write_file_atomically(
        tmp_path, "c.csv", ["id,who,years,contacts", '3,"Cy, Jr.",50,7']
    )
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress(b"userID,name,age,friends\n4,Di,60,8\n")
    )
    expected = [
        (1, "Ann", 30, 5),
        (2, None, 40, 6),
        (3, "Cy, Jr.", 50, 7),
        (4, "Di", 60, 8),
    ]
    assert_rows(PEOPLE.read(spark, str(tmp_path)), expected)


def test_multi_split_file_has_one_first_line_and_preserves_line_order(spark, tmp_path):
    write_file_atomically(tmp_path, "a.txt", ["short", "file"])
    write_file_atomically(tmp_path, "b.txt", map(str, range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert_rows(
            lines_df.filter("is_first").select("raw_line"), [("short",), ("0",)]
        )
        ordered_lines = [
            line
            for (line,) in collect_rows(
                lines_df.orderBy("line_order").select("raw_line")
            )
        ]
    assert ordered_lines == ["short", "file", *map(str, range(2000))]


def test_movie_feed_decodes_latin1_and_keeps_latest_record_per_id(spark, tmp_path):
    lines = ["1|Draft", '2|"Señor" ÿ', "1|Café", "x|No id"]
    movies_df = MOVIES.read_current(
        spark, write_file_atomically(tmp_path, "movies.txt", lines, "latin-1")
    )
    assert_rows(movies_df.select("movie_id", "title"), [(1, "Café"), (2, '"Señor" ÿ')])


def test_schema_inference_handles_bom_and_crlf(spark, tmp_path):
    lines = [BYTE_ORDER_MARK + "No,Age,Who\r", '1,32,"Doe, ""J"""\r', "2,19.5,Bo\r"]
    df = read_inferred_csv(spark, write_file_atomically(tmp_path, "a.csv", lines))
    assert df.dtypes == [("No", "int"), ("Age", "double"), ("Who", "string")]
    assert_rows(df, [(1, 32.0, 'Doe, "J"'), (2, 19.5, "Bo")])


def test_is_parquet_detects_format_at_any_directory_depth(spark, tmp_path):
    parquet_dir = str(tmp_path / "table")
    text_dir = write_file_atomically(tmp_path / "texts", "a.csv", ["1,2,3"])
    ORDERS.read(spark, text_dir).write.partitionBy("item_id").parquet(parquet_dir)
    assert is_parquet(spark, parquet_dir) and is_parquet(spark, f"{parquet_dir}/*")
    assert not is_parquet(spark, text_dir) and not is_parquet(
        spark, str(tmp_path / "missing")
    )
    assert_rows(ORDERS.read(spark, parquet_dir), [(1, 2, 3.0)])

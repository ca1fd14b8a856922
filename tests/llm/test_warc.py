"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

import gzip
import json
import zlib
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.warc import (
    normalize_archives,
    build_warc_records,
    read_archives,
    write_archives,
)
from tallyworks.llm.warc_files import MAX_HEADER_BYTES, normalize_file
from tallyworks.session import session_settings
from tallyworks.sources.tables import create_small_dataframe
from tests.llm.corpus import generate_text, records
from tests.support import NO_BROADCASTS

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://example.com/a", LARGE),
    (7, "http://example.com/b", LARGE),
    (7, "http://example.com/b", LARGE),
    (None, "http://example.com/c", LARGE),
    (2, None, SMALL),
    (3, "http://example.com/\r\nWARC-Type: revisit", SMALL),
    (4, "http://example.com/ü", None),
    (
        5,
        "http://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (6, "http://example.com/long", generate_text(1, 300_000)),
]


def archive(spark, pages, output_dir):
    pages_df = create_small_dataframe(spark, pages, SCHEMA).withColumns(
        {"digest": F.lit(1), "record": F.lit(2)}
    )
    write_archives(
        build_warc_records(pages_df.coalesce(2)), str(output_dir / "whole files")
    )
    return normalize_archives(
        spark, str(output_dir / "whole files"), str(output_dir / "by récord")
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, settings
):
    with session_settings(spark, settings):
        archive(spark, PAGES, tmp_path)
    warc_records = records(read_archives(spark, str(tmp_path / "by récord")))
    responses = {
        row["record_id"]: row
        for row in warc_records
        if row["record_type"] == "response"
    }
    revisits = [
        row["fields"] for row in warc_records if row["record_type"] == "revisit"
    ]
    assert {(row.get("page-id"), row["page-refers-to"]) for row in revisits} == {
        ("1", "7"),
        (None, "7"),
    }

    def reconstruct_page(row):
        payload = responses[row["fields"].get("warc-refers-to", row["record_id"])][
            "payload"
        ]
        return row["fields"].get("page-id"), row["url"], payload.decode()

    assert Counter(map(reconstruct_page, warc_records)) == Counter(
        (page_id and str(page_id), url and url.replace("\r\n", "%0D%0A"), html or "")
        for page_id, url, html in PAGES
    )


def test_normalize_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    manifest = records(archive(spark, PAGES, tmp_path))
    assert sum(row["records"] for row in manifest) == len(PAGES)
    for row in manifest:
        source = tmp_path / "whole files" / row["source"].rpartition("/")[2]
        target = tmp_path / "by récord" / row["archive"]
        index = map(json.loads, target.with_suffix(".gz.idx").read_text().splitlines())
        members = [
            target.read_bytes()[entry["offset"] :][: entry["length"]] for entry in index
        ]
        assert b"".join(members) == target.read_bytes()
        decompressed = [zlib.decompress(member, 31) for member in members]
        assert all(record.startswith(b"WARC/1.1\r\n") for record in decompressed)
        assert b"".join(decompressed) == zlib.decompress(source.read_bytes(), 31)


def test_normalize_is_idempotent_and_supports_single_record_lookup(spark, tmp_path):
    archive(spark, PAGES, tmp_path)
    target = tmp_path / "by récord"
    first_run_files = {file.name: file.read_bytes() for file in target.iterdir()}
    normalize_archives(spark, str(tmp_path / "whole files"), str(target))
    assert {
        file.name: file.read_bytes() for file in target.iterdir()
    } == first_run_files
    (row,) = records(read_archives(spark, str(target), F.col("url").endswith("nested")))
    assert row["payload"].decode() == PAGES[-2][2] and row["http_header"].startswith(
        "HTTP/1.1 200"
    )


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    files = {
        "sound.gz": (gzip.compress(record) + gzip.compress(2 * record), 3, False),
        "short-block.gz": (gzip.compress(record + record[:-6]), 1, True),
        "short-header.gz": (gzip.compress(record + record[:20]), 1, True),
        "short-stream.gz": (gzip.compress(2 * record)[:-4], 2, True),
        "other-text.gz": (gzip.compress(record + b"hello"), 1, True),
        "plain.gz": (record, 0, True),
        "absurd-length.gz": (gzip.compress(record.replace(b"3", b"3" * 5000)), 0, True),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _, _) in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    manifest = records(
        normalize_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    outcomes = {
        r["source"].rpartition("/")[2]: (r["records"], bool(r["error"]))
        for r in manifest
    }
    assert outcomes == {name: case[1:] for name, case in files.items()}
    warc_records = records(read_archives(spark, str(tmp_path / "out")))
    assert [row["payload"] for row in warc_records] == [b"abc"] * 8


def test_parses_format_variations_from_other_crawlers(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nServer: old\n\nfirst\r\n\r\nsecond"
    header = (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: <http://example.com/>\r\n"
        b"Content-Type: Application/HTTP;\r\n\tmsgtype=response\r\nContent-Length:\r\n %d\r\n\r\n"
    )
    (tmp_path / "old.gz").write_bytes(gzip.compress(header % len(block) + block))
    normalize_archives(spark, str(tmp_path / "old.gz"), str(tmp_path / "out"))
    (row,) = records(read_archives(spark, str(tmp_path / "out")))
    assert (row["url"], row["payload"]) == (
        "http://example.com/",
        b"first\r\n\r\nsecond",
    )
    assert row["fields"]["content-type"] == "Application/HTTP; msgtype=response"


def test_reports_error_for_unterminated_header(tmp_path):
    line = b"x" * 1023 + b"\n"
    source = tmp_path / "endless.gz"
    source.write_bytes(
        gzip.compress(b"WARC/1.1\r\n" + line * (MAX_HEADER_BYTES // 1000), 1)
    )
    assert (
        normalize_file(source.as_uri(), tmp_path.as_uri(), 1)["error"]
        == "a header does not end"
    )


def test_failed_task_leaves_no_partial_output(tmp_path):
    source = tmp_path / "source.gz"
    source.write_bytes(gzip.compress(b""))
    with mock.patch("tallyworks.llm.warc_files._members", side_effect=TimeoutError):
        with pytest.raises(TimeoutError):
            normalize_file(source.as_uri(), tmp_path.as_uri(), 1)
    assert list(tmp_path.iterdir()) == [source]


def test_empty_input_produces_no_records(spark, tmp_path):
    archive(spark, [], tmp_path)
    assert read_archives(spark, str(tmp_path / "by récord")).count() == 0

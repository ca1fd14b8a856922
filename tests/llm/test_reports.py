"""Tests for the CLI and for reports on the sample tables, checked against SQL or plain Python."""

import hashlib
import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallyworks.cli import main
from tallyworks.llm import reports, reports_sql
from tallyworks.llm.cli import commands
from tallyworks.llm.pieces import DEFAULT_MODEL_NAME
from tallyworks.llm.warc import read_archives
from tallyworks.sources.tables import table_path
from tests.llm.corpus import create_docs_df
from tests.support import assert_matches_sql, assert_rows, read_rows

SQL_BY_REPORT = {
    reports.benchmark_contamination: reports_sql.BENCHMARK_CONTAMINATION,
    reports.repeated_windows: reports_sql.REPEATED_WINDOWS,
    reports.near_duplicate_groups: reports_sql.NEAR_DUPLICATE_GROUPS,
    reports.archived_pages: reports_sql.ARCHIVED_PAGES,
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(*texts):
        create_docs_df(spark, list(enumerate(texts))).write.parquet(
            table_path(str(tmp_path), "documents")
        )
        return str(tmp_path)

    return write_corpus


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), sample_dir, SQL_BY_REPORT[report])


def test_piece_digests_match_reference_tokenizer(spark, sample_dir):
    reference = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME))
    )
    token_ids_by_doc = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_rows(reports.piece_round_trip(spark, sample_dir), expected)


def test_secret_digest_excludes_randomness_based_detections(spark, corpus_of):
    # Both keys are fake test values.
    text = "é token=0000000000000000 q7Vd2LmZ9xKp4TfB8nRw1HsJ6cYe3GuA"
    pattern_spans = "assign:2:24,hex:8:24"
    expected = [
        (0, 1, 0, 1, sha256(pattern_spans), f"{pattern_spans},base62:25:57"),
        (1, 0, 0, 0, sha256(""), ""),
    ]
    assert_rows(reports.secret_spans(spark, corpus_of(text, None)), expected)


def test_kept_words_digest_normalizes_whitespace(spark, corpus_of):
    result_df = reports.repeated_windows(
        spark, corpus_of("\n a\vb  c\r\n d\x1f\t", None)
    )
    assert_rows(result_df, [(0, 4, 0, sha256("a b c  d\x1f")), (1, 0, 0, sha256(""))])


def test_kept_bytes_digest_includes_partial_utf8_characters(spark, corpus_of):
    shared_prefix = "".join(map(str, range(60)))
    result_df = reports.repeated_bytes(
        spark, corpus_of(shared_prefix + "é", shared_prefix + "è")
    )
    assert_rows(
        result_df,
        [
            (0, 112, 0, 0, sha256(shared_prefix + "é")),
            (1, 112, 111, 1, sha256(b"\xa8")),
        ],
    )


def test_line_and_quality_reports_return_one_row_per_document(spark, corpus_of):
    data_dir = corpus_of("a\nb", "c\na\nb")
    expected_lines = [(0, "a\nb", 0, [], 2), (1, "c", 2, [1, 2], 2)]
    assert_rows(reports.repeated_lines(spark, data_dir), expected_lines)
    expected_metrics = [(n, n + 2, n + 2, 0, 0, 0, True, False, 0, 0) for n in range(2)]
    assert_rows(reports.repetition_quality(spark, data_dir), expected_metrics)


@pytest.mark.parametrize(
    "line, column",
    [
        ("encode --unchecked", "ids"),
        ("find-benchmark --benchmark {data}/benchmark.parquet", "contaminated"),
        ("find-secrets", "secrets"),
        ("judge-quality", "kept"),
        ("score-toxicity --labels {data}/labels.parquet", "score"),
        ("dedup-windows", "clean_text"),
        ("dedup-bytes", "kept_bytes"),
        ("dedup-lines", "removed_lines"),
        ("dedup-near", "text"),
    ],
)
def test_cli_command_writes_output(spark, sample_dir, corpus_of, line, column):
    data_dir = corpus_of("one text")
    path_args = [
        "--input",
        table_path(data_dir, "documents"),
        "--output",
        f"{data_dir}/result",
    ]
    main([*line.format(data=sample_dir).split(), *path_args], spark, [commands])
    assert spark.read.parquet(f"{data_dir}/result").select(column).count() == 1


def test_cli_writes_and_normalizes_archives(spark, sample_dir, tmp_path):
    pages_path = table_path(sample_dir, "pages")
    raw_dir = f"{tmp_path}/a"
    normalized_dir = f"{tmp_path}/b"
    main(["write-warc", "--input", pages_path, "--output", raw_dir], spark, [commands])
    main(
        ["normalize-warc", "--input", raw_dir, "--output", normalized_dir],
        spark,
        [commands],
    )
    assert read_archives(spark, normalized_dir).count() == len(
        read_rows(sample_dir, "pages")
    )

"""Reports that run each corpus operator on the standard tables and hash long outputs.

Digests let two runs, or two implementations, be compared without storing the corpus again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.byte_dedup import remove_repeated_bytes
from tallyworks.llm.decontamination import decontaminate
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.minhash import Similarity
from tallyworks.llm.near_dedup import group_near_duplicates
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.repetition import judge_repetition
from tallyworks.llm.secret_scan import PATTERNS, scan_secrets
from tallyworks.llm.toxicity import is_held_out, train_toxicity_model
from tallyworks.llm.warc import (
    normalize_archives,
    build_warc_records,
    read_archives,
    write_archives,
)
from tallyworks.llm.warc_files import CorruptArchiveError
from tallyworks.llm.window_dedup import remove_repeated_windows
from tallyworks.sources.tables import read_table
from tallyworks.storage.scratch import new_scratch_folder, scratch_scope


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_pieces(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and its match count for each known pattern."""

    def format_spans(secrets: Column | str) -> Column:
        parts = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", parts)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERNS))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return judge_repetition(_read_documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 35-word windows and report removals per document."""
    return remove_repeated_windows(
        _read_documents(spark, data_dir), keep_spacing=False
    ).select(
        "doc_id", "n_words", "n_removed", _sha256("clean_text").alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% holdout and score every document."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by at least 85% Jaccard similarity of three-word shingles."""
    groups = group_near_duplicates(_read_documents(spark, data_dir), Similarity(3, 85))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical, "group_size"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them, and report each record as read back."""
    normalized_dir = new_scratch_folder(spark, "indexed-warc")
    with scratch_scope(spark):
        raw_dir = new_scratch_folder(spark, "warc")
        write_archives(
            build_warc_records(read_table(spark, data_dir, "pages")), raw_dir
        )
        if (
            failure := normalize_archives(spark, raw_dir, normalized_dir)
            .dropna()
            .first()
        ):
            raise CorruptArchiveError(f"{failure.source}: {failure.error}")

    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    declared_size = F.when(is_revisit, fields["page-bytes"].cast("long"))
    declared_digest = F.when(
        is_revisit, F.substring_index(fields["warc-payload-digest"], ":", -1)
    )
    return read_archives(spark, normalized_dir).select(
        fields["page-id"].cast("long").alias("page_id"),
        declared_size.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        declared_digest.otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        fields["page-refers-to"].cast("long").alias("refers_to"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows, keeping first occurrences, and report removals per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report the cleaned text and removals."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "longest_run",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)

"""Subcommands that apply one corpus operator to a Parquet table and write its full result."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyworks.cli.commands import Commands, argument, number, path, switch
from tallyworks.llm import warc
from tallyworks.llm.byte_dedup import remove_repeated_bytes
from tallyworks.llm.decontamination import decontaminate
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.minhash import Similarity
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.repetition import RepetitionRules, judge_repetition
from tallyworks.llm.secret_scan import scan_secrets
from tallyworks.llm.toxicity import train_toxicity_model
from tallyworks.llm.window_dedup import remove_repeated_windows

commands = Commands()

OUTPUT = path("--output", "a new folder for the result")
IO_ARGUMENTS = path("--input", "a Parquet table with doc_id and text"), OUTPUT


@commands.command(
    *IO_ARGUMENTS,
    argument("--model", "a model file; else the one in TOKENIZER_DIR", metavar="PATH"),
    switch("--unchecked", "skip the comparison with the sentencepiece library"),
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Add SentencePiece token IDs to each document."""
    encoded = encode_pieces(
        spark.read.parquet(args.input), args.model, not args.unchecked
    )
    encoded.drop("decoded").write.parquet(args.output)


@commands.command(
    *IO_ARGUMENTS,
    path("--benchmark", "a Parquet table with item_id and text"),
    number("--window", 13, "words in a window"),
)
def find_benchmark(spark: SparkSession, args: Namespace) -> None:
    """Flag and remove passages that match a benchmark."""
    docs, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    decontaminate(docs, benchmark, args.window).write.parquet(args.output)


@commands.command(
    *IO_ARGUMENTS,
    number("--false-rate", 0.05, "tolerated share of false random tokens"),
)
def find_secrets(spark: SparkSession, args: Namespace) -> None:
    """Flag and redact passwords, keys and tokens."""
    scan_secrets(spark.read.parquet(args.input), args.false_rate).write.parquet(
        args.output
    )


@commands.command(
    *IO_ARGUMENTS,
    number("--min-words", RepetitionRules.min_words, "words a text needs"),
)
def judge_quality(spark: SparkSession, args: Namespace) -> None:
    """Compute repetition metrics for each document and check it against the quality rules."""
    rules = RepetitionRules(min_words=args.min_words)
    judge_repetition(spark.read.parquet(args.input), rules).write.parquet(args.output)


@commands.command(
    *IO_ARGUMENTS, path("--labels", "a Parquet table with doc_id and toxic")
)
def score_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity classifier on a partially labelled corpus and score every document."""
    docs, labels = map(spark.read.parquet, (args.input, args.labels))
    train_toxicity_model(docs, labels).score(docs).write.parquet(args.output)


@commands.command(*IO_ARGUMENTS, number("--window", 35, "words in a window"))
def dedup_windows(spark: SparkSession, args: Namespace) -> None:
    """Remove every occurrence of duplicated word sequences."""
    remove_repeated_windows(spark.read.parquet(args.input), args.window).write.parquet(
        args.output
    )


@commands.command(
    *IO_ARGUMENTS, number("--min-bytes", 100, "length of the shortest repeat")
)
def dedup_bytes(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate byte sequences, keeping the first occurrence."""
    remove_repeated_bytes(spark.read.parquet(args.input), args.min_bytes).write.parquet(
        args.output
    )


@commands.command(
    *IO_ARGUMENTS, number("--min-lines", 2, "short lines that a run needs")
)
def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate runs of lines, keeping the first occurrence."""
    remove_repeated_lines(spark.read.parquet(args.input), args.min_lines).write.parquet(
        args.output
    )


@commands.command(
    *IO_ARGUMENTS,
    number("--shingle", Similarity.shingle_words, "words in a shingle"),
    number(
        "--min-percent", Similarity.min_percent, "Jaccard similarity that makes a link"
    ),
)
def dedup_near(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of near-duplicates."""
    similarity = Similarity(args.shingle, args.min_percent)
    drop_near_duplicates(spark.read.parquet(args.input), similarity).write.parquet(
        args.output
    )


@commands.command(path("--input", "a Parquet table with page_id, url and html"), OUTPUT)
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC files, using revisit records for duplicate payloads."""
    warc.write_archives(
        warc.build_warc_records(spark.read.parquet(args.input)), args.output
    )


@commands.command(path("--input", "a folder of gzipped WARC files"), OUTPUT)
def normalize_warc(spark: SparkSession, args: Namespace) -> None:
    """Rewrite WARC files with one gzip member per record and an index; list corrupt files."""
    warc.normalize_archives(spark, args.input, args.output).dropna().show(
        truncate=False
    )

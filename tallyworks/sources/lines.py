"""Line-level readers for raw input files.

Input is either text files or a Parquet table that stores such files with one row per line
(``line_id``, ``raw_line`` or ``raw_bytes``, and optionally ``file_name`` and ``line_no``).
Both are normalized to the same columns, so each feed needs only one parser:

``line_id``     line identifier, unique within a single read
``file_name``   source file of the line
``line_order``  sort key that preserves line order; text files are ordered by name
``is_first``    whether this is the first line of its file; for text, computed only on request
``raw_line``    decoded text, without the line feed
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_lookup
from tallyworks.sources.tables import (
    PARQUET_SUFFIX,
    build_file_stream_reader,
    is_parquet,
    stream_parquet,
)
from tallyworks.storage.scratch import materialize

UTF_8 = "UTF-8"
TEXT, PARQUET = "text", "parquet"
STREAM_LINE_SCHEMA = (
    "line_id bigint, file_name string, arrived_at timestamp, raw_line string"
)


def read_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8, flag_first_line: bool = True
) -> DataFrame:
    """Read lines from a file, folder, glob or Parquet table of raw lines."""
    if is_parquet(spark, path):
        return extract_table_lines(spark.read.parquet(path), path, encoding)
    return text_lines(spark.read.text(path), encoding, flag_first_line)


def has_raw_lines(df: DataFrame) -> bool:
    """Return whether a Parquet table contains raw lines rather than typed records."""
    return "raw_line" in df.columns or "raw_bytes" in df.columns


def extract_table_lines(df: DataFrame, path: str, encoding: str = UTF_8) -> DataFrame:
    """Normalize the Parquet table read from ``path`` to the standard line columns."""
    columns = df.columns
    raw_line = (
        F.col("raw_line") if "raw_line" in columns else F.decode("raw_bytes", encoding)
    )
    return df.select(
        "line_id",
        (F.col("file_name") if "file_name" in columns else F.lit(path)).alias(
            "file_name"
        ),
        F.col("line_id").alias("line_order"),
        (F.col("line_no") == 1 if "line_no" in columns else F.lit(False)).alias(
            "is_first"
        ),
        raw_line.alias("raw_line"),
    )


def text_lines(
    text_df: DataFrame, encoding: str = UTF_8, flag_first_line: bool = True
) -> DataFrame:
    """Normalize text files, read in parallel splits, to the line columns without shuffling them.

    With ``flag_first_line``, an extra pass finds the lowest ``line_id`` in each file's first split.
    """
    lines = text_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        _decode(F.col("value"), encoding).alias("raw_line"),
    )
    is_first = F.lit(False)
    if flag_first_line:
        first_splits = lines.filter(F.col("split_start") == 0).groupBy("file_name")
        first_ids_df = materialize(
            first_splits.agg(F.min("line_id").alias("first_id")), "first-lines"
        )
        lines = join_lookup(lines, first_ids_df, "file_name", "left")
        is_first = F.col("line_id").eqNullSafe(F.col("first_id"))
    line_order = F.struct("file_name", "split_start", "line_id").alias("line_order")
    return lines.select(
        "line_id", "file_name", line_order, is_first.alias("is_first"), "raw_line"
    )


def is_parquet_stream(spark: SparkSession, path: str, file_format: str | None) -> bool:
    """Return whether a source is Parquet, from ``file_format`` or, if unset, its current files."""
    if file_format not in (TEXT, PARQUET, None):
        raise ValueError(
            f"the format must be {TEXT!r} or {PARQUET!r}, not {file_format!r}"
        )
    return file_format == PARQUET if file_format else is_parquet(spark, path)


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    encoding: str = UTF_8,
    file_format: str | None = None,
) -> DataFrame:
    """Stream lines from the Parquet or text files under ``path`` as ``STREAM_LINE_SCHEMA``.

    Pass ``file_format`` if the folder may still be empty. Otherwise an empty folder is treated as
    text, and the stream fails if Parquet files arrive later.

    For text, ``arrived_at`` is the micro-batch timestamp, which is preserved on replay, so even an
    old file is never late. Streams do not support sequential IDs, so ``line_id`` is random.
    """
    if is_parquet_stream(spark, path, file_format):
        return stream_parquet(spark, path, STREAM_LINE_SCHEMA, files_per_batch)
    file_name = F.col("_metadata.file_path")
    format_error = F.raise_error(
        F.concat(F.lit("expected text, but found "), file_name)
    )
    return (
        build_file_stream_reader(spark, files_per_batch)
        .text(path)
        .filter(
            F.when(file_name.endswith(PARQUET_SUFFIX), format_error).otherwise(True)
        )
        .select(
            F.xxhash64(F.expr("uuid()")).alias("line_id"),
            file_name.alias("file_name"),
            F.current_timestamp().alias("arrived_at"),
            _decode(F.col("value"), encoding).alias("raw_line"),
        )
    )


def _decode(value: Column, encoding: str) -> Column:
    # The text source preserves a line's raw bytes regardless of their encoding.
    return value if encoding == UTF_8 else F.decode(value.cast("binary"), encoding)

"""Batch and streaming readers for Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyworks.storage.files import join_path, find_first_data_file_name, is_folder

PARQUET_SUFFIX = ".parquet"
# Metadata folder that identifies streaming file sink output, which all jobs write as Parquet.
STREAM_SINK_LOG = "_spark_metadata"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name``, which may be a file or a folder."""
    return join_path(data_dir, name + PARQUET_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from path or file suffixes, or sink metadata. Other input is read as text."""
    if join_path(path).endswith(PARQUET_SUFFIX) or is_folder(
        spark, join_path(path, STREAM_SINK_LOG)
    ):
        return True
    return (find_first_data_file_name(spark, path) or "").endswith(PARQUET_SUFFIX)


def read_inferred_csv(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from a full scan.

    Intended for exploration. One bad value can change an inferred type, so jobs declare schemas.
    """
    return spark.read.csv(
        path, sep=separator, header=True, inferSchema=True, escape='"'
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that takes the oldest ``files_per_batch`` new files, or all if unset."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a folder's existing and new files, with the given ``schema``.

    Jobs that require time-ordered input should set ``files_per_batch`` only if the files were
    written in that order.
    """
    reader = build_file_stream_reader(spark, files_per_batch).schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source accepts only folders and globs, so wrap a single file name in a glob.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")

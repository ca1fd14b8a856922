"""Read access logs as ``line_id``, ``file_name``, ``arrived_at`` and ``raw_line`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.lines import stream_lines
from tallyworks.sources.tables import is_parquet, table_path

# Default watermark delay: how far out of arrival order streaming jobs allow log lines to be.
MAX_OUT_OF_ORDER_SECONDS = 60


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or text log. For text, ``arrived_at`` is the file's modification time."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("raw_line"),
    )


def with_arrival_watermark(
    lines: DataFrame, disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS
) -> DataFrame:
    """Add a watermark on ``arrived_at`` so Spark can evict state that can no longer change."""
    return lines.withWatermark("arrived_at", f"{disorder_seconds} seconds")


def stream_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log in ``data_dir`` as one micro-batch, so file order does not matter."""
    return stream_lines(spark, table_path(data_dir, "access_log"))

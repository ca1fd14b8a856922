"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window to get map-side partial aggregation: even a heavily
    duplicated key shuffles only one row per task.
    """
    other_cols = [name for name in df.columns if name not in {*key_cols, *order_by}]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner")
    )
    return latest_df.select(*key_cols, "winner.*").select(df.columns)

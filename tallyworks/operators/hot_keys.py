"""Reuse one shuffle across several transformations without sending a hot key to a single task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import MIN_HOT_KEY_FRACTION
from tallyworks.session import get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of the average partition size.
HOT_KEY_PARTITION_FRACTION = 0.25
# Sketch counters per potential hot key, enough that no hot key is missed.
COUNTERS_PER_HOT_KEY = 8
# One task runs every step of the transform, and can sort this many rows per step without spilling.
ROWS_PER_TASK = 500_000


def apply_partitioned_by_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must process each ``key`` independently, to non-null-key rows.

    Rows are first repartitioned by ``key``, so all aggregations and windows that include it share
    one shuffle. Hot keys are transformed separately, so their rows are still partially aggregated
    before any shuffle. ``df`` is read more than once, so it should be materialized.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.filter(F.col(key).isNotNull())
    row_count, hot_keys = _find_frequent_keys(
        df, key, max(HOT_KEY_PARTITION_FRACTION / num_partitions, MIN_HOT_KEY_FRACTION)
    )
    is_hot = F.col(key).isin(hot_keys)
    non_hot_df = transform(
        df.filter(~is_hot).repartition(
            max(num_partitions, row_count // ROWS_PER_TASK), key
        )
    )
    return non_hot_df.union(transform(df.filter(is_hot))) if hot_keys else non_hot_df


def _find_frequent_keys(
    df: DataFrame, key: str, min_fraction: float
) -> tuple[int, list]:
    """Return the row count and the keys that occur in more than ``min_fraction`` of the rows.

    ``freqItems`` is unsuitable: it returns no counts, so its false positives cannot be filtered.
    """
    max_keys = round(1 / min_fraction)
    sketch_args = F.lit(max_keys), F.lit(max_keys * COUNTERS_PER_HOT_KEY)
    row_count, top_keys = df.agg(
        F.count("*"), F.call_function("approx_top_k", F.col(key), *sketch_args)
    ).first()
    return row_count, [
        value for value, count in top_keys if count > min_fraction * row_count
    ]

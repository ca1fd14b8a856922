"""Per-group percentiles computed without collecting a group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# To reach a given ``accuracy``, a sketch's top level retains this multiple of ``accuracy`` values.
RETAINED_ITEMS_FACTOR = 3


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the non-null ``count`` and approximate ``value_col`` percentile per group and ``pct``.

    Groups without values are omitted. Each task shuffles one KLL sketch per group, and the rank
    error is at most about 1 / ``accuracy``. The sketch stores 64-bit integers, so every result is
    an exact input value.
    """
    sketch = F.kll_sketch_agg_bigint(value_col, RETAINED_ITEMS_FACTOR * accuracy)
    ranks = F.lit([pct / 100 for pct in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint(sketch, ranks)
    grouped = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols)
    count = F.count("*")
    estimates_df = grouped.agg(
        count.alias("count"), F.when(count > 0, estimates).alias(value_col)
    )
    percentile_structs = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), value_col)
    return estimates_df.select(*group_cols, "count", F.inline(percentile_structs))


def summarize_integers(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``rows``, non-null ``count``, ``mean``, exact ``median`` and ``max`` for each group.

    Rows are first aggregated into a histogram, so finding the median sorts only a group's distinct
    values rather than all of its rows.
    """
    value = F.col(value_col)
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("rows"), F.count(value_col).alias("count")
    )
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("count").over(running_window)
    total_count = F.sum("count").over(full_window)
    is_middle_value = total_count.between(
        2 * (running_count - F.col("count")), 2 * running_count
    )
    value_sum = F.sum(value.cast("double") * F.col("count"))
    return (
        histogram.withColumn("middle", F.when(is_middle_value, value))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("count").alias("count"),
            F.try_divide(value_sum, F.sum("count")).alias("mean"),
            F.avg("middle").alias("median"),
            F.max(value_col).alias("max"),
        )
    )

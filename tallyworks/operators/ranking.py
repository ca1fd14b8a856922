"""Per-group and global ranking without moving all rows into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyworks.session import get_shuffle_partitions
from tallyworks.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so even a very large group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total, including the current row, for each entry in ``totals``.

    Values must be non-null integers; summing a constant 1 gives row numbers. ``order_by`` must have
    no ties. The table is range-partitioned and summed in parallel, with each partition offset by
    the sum of all preceding partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = _partition_by_range(df, num_partitions, order_by)
    range_sums = partitioned.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    sums = {row["_range"]: row for row in range_sums.collect()}

    def get_range_offset(name: str) -> Column:
        offsets = accumulate(
            (sums[i][name] if i in sums else 0 for i in range(num_partitions)),
            initial=0,
        )
        # Pass the offsets as JSON, because a list would be sent to the JVM one literal at a time.
        offsets_json = F.lit(str(list(map(int, offsets))))
        return F.from_json(offsets_json, ArrayType(range_sums.schema[name].dataType))[
            F.col("_range")
        ]

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: get_range_offset(name) + F.sum(v).over(running_window)
        for name, v in totals.items()
    }
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def with_next_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``following``, a struct of the table's next row by ``order_by``; null for the last row.

    Unlike a window partitioned by key, this spreads even a single key's rows across many tasks.
    Each range partition receives a copy of the next partition's first row.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = _partition_by_range(df, num_partitions, order_by)
    row = F.struct(*df.columns)
    first_rows = partitioned.groupBy("_range").agg(
        F.min_by(row, F.struct(*order_by)).alias("first")
    )
    previous_range = F.lag("_range").over(
        Window.partitionBy(F.lit(0)).orderBy("_range")
    )
    boundary_rows = first_rows.select(
        "first.*", previous_range.alias("_range"), F.lit(True).alias("_is_lent")
    )
    return (
        partitioned.withColumn("_is_lent", F.lit(False))
        .unionByName(boundary_rows.filter(F.col("_range").isNotNull()))
        .repartitionById(num_partitions, "_range")
        .withColumn(
            "following",
            F.lead(row).over(Window.partitionBy("_range").orderBy(*order_by)),
        )
        .filter(~F.col("_is_lent"))
        .drop("_range", "_is_lent")
    )


def _partition_by_range(
    df: DataFrame, num_partitions: int, order_by: Sequence[Column | str]
) -> DataFrame:
    partitioned = df.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream reads the same ranges.
    return materialize(partitioned, "ranges")

"""Projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    re-evaluates every split and pattern match. It cannot do so through a generator, and a
    single-element generator adds negligible overhead.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )

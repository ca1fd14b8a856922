"""Time buckets, dates and sliding windows, all independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket of ``bucket_seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(bucket_seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day of a timestamp."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows that start every ``slide_seconds``."""

    length_seconds: int = 30
    slide_seconds: int = 10

    def over(self, time_column: str) -> Column:
        """Return the ``window`` grouping column for ``time_column``."""
        return F.window(
            time_column,
            f"{self.length_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )


def window_bounds() -> list[Column]:
    """Flatten an aggregation's ``window`` struct into ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]

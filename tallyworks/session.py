"""SparkSession creation and session-level helpers for jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Applied only where neither the caller nor spark-submit sets a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few compressed megabytes take seconds to parse, so split even small inputs across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

MAX_CONCURRENT_JOBS = 6


def build_session(
    app_name: str = "tallyworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the library's defaults. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether all of the session's tasks run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot choose, with at least one per core.

    Spark's default of 200 is meant for clusters, so a local session uses it only if set explicitly.
    """
    conf_key = "spark.sql.shuffle.partitions"
    configured = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(int(configured), spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not idle the cluster.

    Results are returned in input order. Each action inherits the caller's job group and context.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

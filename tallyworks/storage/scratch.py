"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer
its true size.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import is_local
from tallyworks.storage.files import PathTracker

_scope: ContextVar[PathTracker | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a path in the shared folder. It is not cleaned up outside :func:`scratch_scope`."""
    return (_scope.get() or PathTracker(spark)).new_folder(
        get_shared_folder(spark), label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block when it exits.

    DataFrames are lazy and may depend on those folders, so write or collect them inside the block.
    """
    tracker = PathTracker(spark)
    token = _scope.set(tracker)
    try:
        yield
    finally:
        _scope.reset(token)
        tracker.remove_all_but(set())


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame backed by that table."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

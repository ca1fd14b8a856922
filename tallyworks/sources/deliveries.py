"""Exactly-once ingestion of delivered files into a store.

A store tracks ingested files in its ``loaded_files`` table. That table is committed atomically
with the data, so a job that fails midway ingests nothing and is safe to rerun. Files are
identified by path and assumed to be immutable after delivery.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_lookup
from tallyworks.sources.feeds import Feed
from tallyworks.sources.tables import is_parquet
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import Append, Change, MultiTableAppend, Store

LOADED_FILES_TABLE = "loaded_files"
QUARANTINE_TABLE = "quarantine"
VERDICT_OK = "ok"
# Columns needed to locate and repair a rejected line.
QUARANTINE_COLUMNS = ("line_id", "file_name", "raw_line", "verdict")


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows whose ``verdict`` is 'ok'."""
    return checked.filter(F.col("verdict") == VERDICT_OK)


def filter_rejected_lines(
    checked: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the quarantine columns and ``extra_columns`` of lines that failed validation."""
    return checked.filter(F.col("verdict") != VERDICT_OK).select(
        *QUARANTINE_COLUMNS, *extra_columns
    )


def rejection_columns() -> list[Column]:
    """Return the quarantine columns, with all but ``verdict`` set to null for accepted lines."""
    is_rejected = F.col("verdict") != VERDICT_OK
    lineage = (
        F.when(is_rejected, F.col(name)).alias(name) for name in QUARANTINE_COLUMNS[:-1]
    )
    return [*lineage, F.col("verdict")]


def stage_checked_lines(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize a narrow projection so that accepted and rejected lines are parsed only once."""
    return materialize(checked.select(*rejection_columns(), *columns), "checked")


@dataclass(frozen=True)
class Delivery:
    """The ``files`` not yet ingested into ``store``, and their ``lines``."""

    store: Store
    files: DataFrame
    lines: DataFrame

    def load(
        self,
        checked: DataFrame,
        table: str,
        columns: Sequence[str],
        extra_columns: Sequence[str] = (),
    ) -> Store:
        """Append accepted lines to ``table`` and quarantine the rest in a single pass.

        Quarantined rows also include ``extra_columns``.
        """
        target_table = F.when(F.col("verdict") == VERDICT_OK, table).otherwise(
            QUARANTINE_TABLE
        )
        projections = {
            table: ["line_id", *columns],
            QUARANTINE_TABLE: [*QUARANTINE_COLUMNS, *extra_columns],
        }
        self.commit({table: MultiTableAppend(checked, target_table, projections)})
        return self.store

    def commit(
        self, changes: Mapping[str, Change], rejected: DataFrame | None = None
    ) -> None:
        """Apply ``changes``, quarantine the ``rejected`` lines and mark the files as ingested."""
        audit_changes = {LOADED_FILES_TABLE: Append(self.files)}
        if rejected is not None:
            audit_changes[QUARANTINE_TABLE] = Append(rejected)
        self.store.commit({**changes, **audit_changes})


def find_new_delivery(store: Store, feed: Feed, path: str) -> Delivery:
    """Find the files under ``path`` that have not been ingested into ``store``.

    Text files older than the oldest new file are not opened, so the cost of a run is roughly
    proportional to the new data. File names stay in tables and are not collected to the driver.
    """
    spark = store.spark

    def exclude_loaded(df: DataFrame) -> DataFrame:
        if LOADED_FILES_TABLE not in store:
            return df
        return df.join(store.read(LOADED_FILES_TABLE), "file_name", "left_anti")

    if is_parquet(spark, path):
        lines = exclude_loaded(feed.lines(spark, path))
        return Delivery(store, lines.select("file_name").distinct(), lines)

    mtime = F.unix_micros("_metadata.file_modification_time")
    listing = spark.read.load(path, "binaryFile").select(
        "path", "_metadata.file_path", mtime
    )
    files = materialize(
        exclude_loaded(listing.toDF("file_name", "uri", "written_at")), "new-files"
    )
    min_mtime = F.lit(files.agg(F.min("written_at")).first()[0])
    recent_lines = feed.text_lines(spark.read.text(path).filter(mtime >= min_mtime))
    lines = join_lookup(
        recent_lines, files.select(F.col("uri").alias("file_name")), "file_name"
    )
    return Delivery(
        store, files.select("file_name"), lines.select(recent_lines.columns)
    )

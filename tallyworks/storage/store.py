"""A versioned store for a job's output: named Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails mid-write, and the job cannot read the
table it is replacing. Instead, every write goes to a new folder, and a small version manifest,
published last, lists the folders that make up each table. Readers use the latest manifest. A store
supports only one writer at a time.
"""

import json
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.latest import get_latest_per_key
from tallyworks.session import run_concurrently
from tallyworks.storage.files import (
    PathTracker,
    join_path,
    get_folder_size,
    list_names,
    read_text,
)

VERSIONS_FOLDER = "_versions"
DELETED_COLUMN = "_deleted"
PART = "part"
# Maximum number of upserts merged on read; exceeding it triggers compaction.
MAX_PENDING_UPSERTS = 8
# Appended folders are much cheaper to read, and are compacted only to keep the folder list short.
MAX_APPENDED_FOLDERS = 256
# A long-running writer retains this many of its own versions for in-flight readers.
KEPT_VERSIONS = 20


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class MultiTableAppend:
    """Append each of ``rows`` to the table named by its ``target`` value, in a single pass.

    ``columns`` maps each target table to its columns.
    """

    rows: DataFrame
    target: Column
    columns: Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Upsert:
    """Update or insert ``rows`` by ``key``, which must be unique and non-null.

    Only these rows are written, so the cost scales with the change rather than the table. A row
    whose optional ``DELETED_COLUMN`` is true is a tombstone that deletes its key.
    """

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions whose ``column`` value appears in ``rows`` or in ``values``."""

    rows: DataFrame
    column: str
    values: Sequence[str] = ()


@dataclass(frozen=True)
class SaveModel:
    """Save a fitted ``pyspark.ml`` model in its native format, replacing the named entry."""

    model: MLWritable


Change = Replace | Append | MultiTableAppend | Upsert | ReplacePartitions | SaveModel


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and folders, oldest first. With a ``key``, later folders take precedence."""

    schema: dict[str, Any]
    folders: list[str]
    key: list[str] = field(default_factory=list)


def _build_table_metadata(
    rows: DataFrame, folders: list[str], key: Sequence[str] = ()
) -> _TableMetadata:
    return _TableMetadata(rows.schema.jsonValue(), folders, list(key))


class Store:
    """A snapshot of the tables under ``root`` as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._own_paths = PathTracker(spark)
        self._recent_versions: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

        file_names = list_names(spark, join_path(self.root, VERSIONS_FOLDER))
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        if versions:
            self.version = max(versions)
            manifest = json.loads(read_text(spark, self._version_file(self.version)))
            self.notes = manifest["notes"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    @property
    def table_names(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders."""
        return [join_path(self.root, folder) for folder in self._tables[name].folders]

    def unused_folders(self) -> list[str]:
        """Return unreferenced table folders left by earlier versions and failed runs."""
        referenced = {
            tuple(f.split("/")[:2])
            for table in self._tables.values()
            for f in table.folders
        }
        return [
            join_path(self.root, name, folder)
            for name in self.table_names
            for folder in list_names(self.spark, join_path(self.root, name))
            if (name, folder) not in referenced
        ]

    def read(self, name: str, or_empty: StructType | None = None) -> DataFrame:
        """Read a table.

        If it is missing, return an empty DataFrame with the schema ``or_empty``, or raise
        ``LookupError`` if no schema is given.
        """
        if name in self._tables:
            return self._read(self._tables[name])
        if or_empty is None:
            raise LookupError(
                f"{self.root} has no table {name!r}; it has {self.table_names}"
            )
        return self._scan(or_empty, [])

    def start(self, tables: Mapping[str, DataFrame]) -> None:
        """Commit the initial version of the tables that later merges build on.

        Raise ``FileExistsError`` if already initialized, since a reset would undo those merges.
        """
        if self.version:
            raise FileExistsError(f"{self.root} has been started already")
        self.commit({name: Replace(df) for name, df in tables.items()})

    def commit(self, changes: Mapping[str, Change], **notes: Any) -> None:
        """Write ``changes``, then publish them and JSON-serializable ``notes`` as one version."""
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        tables = reduce(or_, run_concurrently(self.spark, writes), self._tables)
        notes = self.notes | notes
        manifest = {
            "notes": notes,
            "tables": {name: asdict(t) for name, t in tables.items()},
        }
        version_file = self._version_file(self.version + 1)
        self._own_paths.new_file(version_file, json.dumps(manifest))
        self.version, self.notes, self._tables = self.version + 1, notes, tables

        active_folders = {folder for name in tables for folder in self.folders(name)}
        self._recent_versions.append(active_folders | {version_file})
        self._own_paths.remove_all_but(set().union(*self._recent_versions))

    def _version_file(self, version: int) -> str:
        return join_path(self.root, VERSIONS_FOLDER, f"{version:012d}.json")

    def _write(self, name: str, change: Change) -> dict[str, _TableMetadata]:
        """Write a change to a new folder and return updated metadata for the affected tables."""
        path = self._own_paths.new_folder(
            join_path(self.root, name), f"v{self.version + 1}"
        )
        folder = join_path(name, path.rpartition("/")[2])
        match change:
            case SaveModel(model):
                model.save(path)
                return {name: _TableMetadata({}, [folder])}
            case Replace(rows):
                rows.write.parquet(path)
                return {name: _build_table_metadata(rows, [folder])}
            case Append(rows):
                rows.write.parquet(path)
                key = self._tables[name].key if name in self._tables else ()
                table = _build_table_metadata(rows, [*self._stored(name), folder], key)
                return {name: self._folded(name, table, MAX_APPENDED_FOLDERS)}
            case Upsert(rows, key):
                rows.write.parquet(path)
                table = _build_table_metadata(rows, [*self._stored(name), folder], key)
                return {name: self._folded(name, table, 1 + MAX_PENDING_UPSERTS)}
            case ReplacePartitions(rows, column, values):
                partitions = self._write_parts(
                    rows.withColumn(PART, F.col(column)), folder
                )
                replaced_values = {*partitions, *values}
                retained_folders = [
                    f
                    for f in self._stored(name)
                    if f.rpartition("=")[2] not in replaced_values
                ]
                return {
                    name: _build_table_metadata(
                        rows, [*retained_folders, *partitions.values()]
                    )
                }
            case MultiTableAppend():
                return self._distribute(change, folder)

    def _folded(
        self, name: str, table: _TableMetadata, max_folders: int
    ) -> _TableMetadata:
        """Compact the newest folders into one if the table exceeds ``max_folders``.

        A large folder is skipped until the newer folders' combined size reaches its own. If no
        folder qualifies, the last two are compacted.
        """
        if len(table.folders) <= max_folders:
            return table
        sizes = [
            get_folder_size(self.spark, join_path(self.root, folder))
            for folder in table.folders
        ]
        candidate_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start_index = next(candidate_indexes, len(sizes) - 2)
        to_compact = replace(table, folders=table.folders[start_index:])
        # Retain tombstones as long as an older folder may contain the deleted rows.
        df = self._overlaid(to_compact) if start_index else self._read(to_compact)
        compacted = self._write(name, Replace(df))[name]
        return replace(table, folders=table.folders[:start_index] + compacted.folders)

    def _distribute(
        self, change: MultiTableAppend, folder: str
    ) -> dict[str, _TableMetadata]:
        tables_by_column = defaultdict(list)
        for name, columns in change.columns.items():
            for column in columns:
                tables_by_column[column].append(name)
        masked_columns = (
            F.when(F.col(PART).isin(tables_by_column[c]), F.col(c)).alias(c)
            for c in tables_by_column
        )
        routed_df = change.rows.withColumn(PART, change.target).select(
            PART, *masked_columns
        )
        partitions = self._write_parts(routed_df, folder)
        tables = {}
        for name, columns in change.columns.items():
            new_folders = [partitions[name]] if name in partitions else []
            table = _build_table_metadata(
                change.rows.select(*columns), self._stored(name) + new_folders
            )
            tables[name] = self._folded(name, table, MAX_APPENDED_FOLDERS)
        return tables

    def _write_parts(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write ``rows`` partitioned by ``PART`` and return the folder for each partition value."""
        path = join_path(self.root, folder)
        prefix = f"{PART}="
        rows.write.partitionBy(PART).parquet(path)
        partition_names = (
            name for name in list_names(self.spark, path) if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): join_path(folder, name)
            for name in partition_names
        }

    def _stored(self, name: str) -> list[str]:
        return self._tables[name].folders if name in self._tables else []

    def _read(self, table: _TableMetadata) -> DataFrame:
        df = self._overlaid(table)
        if DELETED_COLUMN in df.columns:
            return df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(
                DELETED_COLUMN
            )
        return df

    def _overlaid(self, table: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.key or len(table.folders) == 1:
            return self._scan(schema, table.folders)
        base_df, *upsert_dfs = (
            self._scan(schema, [folder]) for folder in table.folders
        )
        sequenced_dfs = (
            df.withColumn("_upsert", F.lit(i)) for i, df in enumerate(upsert_dfs)
        )
        updates_df = reduce(DataFrame.union, sequenced_dfs)
        unchanged_df = base_df.join(updates_df, table.key, "left_anti")
        if len(upsert_dfs) > 1:
            updates_df = get_latest_per_key(updates_df, table.key, ["_upsert"])
        return unchanged_df.select(schema.names).union(updates_df.select(schema.names))

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.root, f) for f in folders)
        )

"""Sinks that run streaming queries with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.session import session_settings, get_shuffle_partitions
from tallyworks.storage.files import join_path, is_folder, publish_parquet
from tallyworks.storage.scratch import new_scratch_folder, scratch_scope
from tallyworks.storage.store import DELETED_COLUMN, Change, Store, Upsert

CHECKPOINTS_FOLDER = "_checkpoints"
POLL_SECONDS = 1

# Applied unless the session config overrides them.
STREAM_DEFAULTS = {
    # Keep state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's rows into sessions before the shuffle, not in a single task after it.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def _run_without_publishing(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Skipping it would leave its state uncommitted."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamJob:
    """A handle to one job's running ``queries``. ``read()`` returns the output published so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Return a copy of this job that also awaits and stops the queries of ``other``."""
        return replace(self, queries=[*self.queries, *other.queries])

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self

    def catch_up(self) -> "StreamJob":
        """Block until all available input is processed, and leave the queries running."""
        for query in self.queries:
            query.processAllAvailable()
        return self

    def stop(self) -> None:
        """Stop all queries. Restarting the job in the same directory resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sink:
    """The root directory for a streaming job's tables and checkpoints, plus its trigger settings.

    With ``drain``, the job processes all available input and terminates. Otherwise it runs until
    stopped, triggering a batch at most every ``interval_seconds``.
    """

    root: str
    drain: bool = False
    interval_seconds: int = 0

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Sink":
        """Create a sink in a new scratch directory for a single ``availableNow`` run."""
        return cls(new_scratch_folder(spark, label), drain=True)

    def append_files(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamJob:
        """Append finalized rows to the Parquet directory ``name`` using Spark's built-in file sink."""
        path = join_path(self.root, name)
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        reader = df.sparkSession.read.schema(df.schema)
        query = self._start(writer, df.sparkSession, name, "append")
        return StreamJob([query], lambda: reader.parquet(path).select(df.columns))

    def append_batches(
        self,
        df: DataFrame,
        name: str,
        schema: StructType,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamJob:
        """Apply ``transform`` to each batch and append the result to the Parquet directory ``name``.

        The result must match ``schema``. Use this for queries that the file sink does not support.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.append_once(name, batch_id, transform(batch_df))

        query = self.for_each_batch(df, name, "append", write_batch)
        return StreamJob(
            [query], lambda: self.read_appended(df.sparkSession, name, schema)
        )

    def append_once(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Idempotently append one batch to the Parquet directory ``name``.

        The batch's partition is published atomically, so a replay can skip the write if it exists.
        """
        batch_path = join_path(self.root, name, f"batch={batch_id}")
        if not is_folder(df.sparkSession, batch_path):
            publish_parquet(df, batch_path)

    def read_appended(
        self, spark: SparkSession, name: str, schema: StructType
    ) -> DataFrame:
        """Read all batches that :meth:`append_once` has written to ``name``."""
        path = join_path(self.root, name)
        if not is_folder(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(schema.names)

    def upsert(self, df: DataFrame, name: str, key_columns: Sequence[str]) -> StreamJob:
        """Upsert the changed rows of a streaming aggregation into table ``name`` after each batch."""
        return self.commit_batches(
            df, name, "update", lambda batch_df: Upsert(batch_df, key_columns)
        )

    def commit_batches(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        build_change: Callable[[DataFrame], Change],
    ) -> StreamJob:
        """Commit one change per batch to table ``name`` of the :class:`Store` at ``root``."""

        def read() -> DataFrame:
            store = Store(df.sparkSession, self.root)
            return store.read(name, or_empty=df.drop(DELETED_COLUMN).schema)

        query = self.update_tables(
            df, name, mode, lambda batch_df, *_: {name: build_change(batch_df)}
        )
        return StreamJob([query], read)

    def update_tables(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        build_changes: Callable[[DataFrame, int, Store], Mapping[str, Change]],
    ) -> StreamingQuery:
        """Commit the result of ``build_changes(batch_df, batch_id, store)`` for each batch.

        The batch ID is committed with the changes, keyed by the query's ``name``. If the job fails
        just after the commit and Spark replays the batch, it is detected and not applied again.
        """
        store = Store(df.sparkSession, self.root)
        batch_id_key = f"last batch of {name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = store.notes.get(batch_id_key, -1)
            if batch_id > last_batch_id:
                store.commit(
                    build_changes(batch_df, batch_id, store), **{batch_id_key: batch_id}
                )
            elif batch_id == last_batch_id:
                _run_without_publishing(batch_df)
            else:
                raise RuntimeError(
                    f"the tables in {self.root} are ahead of their checkpoint"
                )

        return self.for_each_batch(df, name, mode, commit_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``handler`` for each batch, then clean up any scratch tables it created."""
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                handler(batch_df, batch_id)

        return self._start(
            df.writeStream.foreachBatch(process_batch), spark, name, mode
        )

    def console(self, df: DataFrame, name: str, num_rows: int = 20) -> StreamingQuery:
        """Print the first ``num_rows`` rows of the complete result after each batch."""
        writer = df.writeStream.format("console").options(
            numRows=num_rows, truncate=False
        )
        return self._start(writer, df.sparkSession, name, "complete")

    def _start(
        self, writer: DataStreamWriter, spark: SparkSession, name: str, mode: str
    ) -> StreamingQuery:
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        checkpoint = join_path(self.root, CHECKPOINTS_FOLDER, name)
        writer = (
            writer.queryName(name)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in STREAM_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
        # No-data micro-batches can only emit output in append mode.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            mode == "append"
        )
        # A query copies the session config when it starts.
        with session_settings(spark, settings):
            return writer.start()

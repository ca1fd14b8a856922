"""Publish the results of a watermarked job and record its late-arriving lines.

Spark silently drops a line from any window whose state has been evicted. To track this, the job's
query also emits each line's ID, file name and arrival time, so results and late-data detection see
the same micro-batches. A line that lags earlier batches by more than the allowed delay may be
missing from the results, and is recorded in ``late_lines``. All other lines are fully counted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sources.tables import create_small_dataframe
from tallyworks.storage.scratch import materialize
from tallyworks.storage.store import (
    DELETED_COLUMN,
    Append,
    Change,
    Replace,
    Store,
    Upsert,
)
from tallyworks.streaming.sink import Sink, StreamJob

LATE_LINES = "late_lines"
NEWEST_ARRIVAL = "newest_arrival"
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class OrderedLogSink:
    """A :class:`Sink` wrapper that records ``lines`` out of order by over ``disorder_seconds``."""

    sink: Sink
    lines: DataFrame
    disorder_seconds: int

    def upsert(self, df: DataFrame, name: str, key: Sequence[str]) -> StreamJob:
        """Upsert the changed rows of an aggregation into the table ``name`` after each batch."""

        def read_output() -> DataFrame:
            store = Store(df.sparkSession, self.sink.root)
            return store.read(name, or_empty=df.drop(DELETED_COLUMN).schema)

        query = self._start(
            df, name, "update", lambda batch_df, _: {name: Upsert(batch_df, key)}
        )
        return StreamJob([query], read_output)

    def append(self, df: DataFrame, name: str) -> StreamJob:
        """Append each batch's finalized rows to the Parquet folder ``name``."""
        spark = df.sparkSession

        def publish_batch(batch_df: DataFrame, batch_id: int) -> dict[str, Change]:
            self.sink.append_once(name, batch_id, batch_df)
            return {}

        query = self._start(df, name, "append", publish_batch)
        return StreamJob(
            [query], lambda: self.sink.read_appended(spark, name, df.schema)
        )

    def _start(
        self,
        df: DataFrame,
        name: str,
        output_mode: str,
        publish_batch: Callable[[DataFrame, int], Mapping[str, Change]],
    ) -> StreamingQuery:
        max_arrival_table = f"{name}_{NEWEST_ARRIVAL}"
        line = F.col("line")
        arrival_micros = F.unix_micros("line.arrived_at")

        def process_batch(
            batch_df: DataFrame, batch_id: int, store: Store
        ) -> dict[str, Change]:
            previous_max_arrival = (
                store.read(max_arrival_table).first()[0]
                if max_arrival_table in store
                else None
            )
            lag_micros = F.lit(previous_max_arrival).cast("long") - arrival_micros
            late_line = F.when(
                lag_micros > self.disorder_seconds * MICROS_PER_SECOND, line
            ).alias("late")
            # All on-time lines share one group, which each task pre-aggregates before the shuffle.
            grouped = batch_df.groupBy(
                *df.columns, line.isNull().alias("is_result"), late_line
            )
            aggregated_df = materialize(
                grouped.agg(F.max(arrival_micros).alias("newest")), "batch"
            )
            running_max = F.greatest(F.max("newest"), F.lit(previous_max_arrival))
            max_arrival, late_count = aggregated_df.agg(
                running_max, F.count("late")
            ).first()

            changes = dict(
                publish_batch(
                    aggregated_df.filter("is_result").select(df.columns), batch_id
                )
            )
            if max_arrival != previous_max_arrival:
                changes[max_arrival_table] = Replace(
                    create_small_dataframe(
                        store.spark, [(max_arrival,)], "micros bigint"
                    )
                )
            if late_count:
                late_df = aggregated_df.filter("late IS NOT NULL").select("late.*")
                changes[LATE_LINES] = Append(late_df.withColumn("job", F.lit(name)))
            return changes

        line_metadata_df = self.lines.select(
            F.struct("line_id", "file_name", "arrived_at").alias("line")
        )
        combined_df = df.unionByName(line_metadata_df, allowMissingColumns=True)
        return self.sink.update_tables(combined_df, name, output_mode, process_batch)

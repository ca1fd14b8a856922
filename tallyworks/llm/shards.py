"""Apply NumPy and Arrow functions to DataFrames in size-bounded shards."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import list_lengths, lengths_to_offsets, group_start_mask

# Intermediate arrays can use up to 100 times the memory of the input shard.
SHARD_BYTES = 2 << 20
# Spark's default Arrow batch is much larger than a shard and is buffered twice off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SHARD_BYTES

Columns = Mapping[str, pa.Array | np.ndarray | list]
ShardFunction = Callable[[pa.RecordBatch], Columns]


def append_shard_columns(
    rows: DataFrame,
    func: ShardFunction,
    schema: str,
    *input_cols: Column | str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``func`` to each shard of ``input_cols``.

    Shard size is measured on the first input column. Non-input columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = _prepare_arrow(rows, schema)

    @F.arrow_udf(spark_schema)
    def process_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_memory_cleanup(batches):
            for shard in _split_batch(
                pa.RecordBatch.from_struct_array(batch), shard_bytes
            ):
                yield _to_record_batch(func(shard), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    result = process_shards.asNondeterministic()(F.struct(*input_cols))
    struct_col = spark_schema.names[0]
    output_cols = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return rows.withColumn(struct_col, result).withColumns(output_cols)


def map_shards(
    rows: DataFrame, func: ShardFunction, schema: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Apply ``func`` to each shard of ``rows``. Shard size is measured on the first column."""
    arrow_schema = _prepare_arrow(rows, schema)

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_cleanup(batches):
            for shard in _split_batch(batch, shard_bytes):
                yield _to_record_batch(func(shard), arrow_schema)

    return rows.mapInArrow(process_shards, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: ShardFunction,
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``func`` to shards that contain only complete groups and are sorted by ``key``.

    ``rows`` must be partitioned by the integer ``key``, and the caller must limit group sizes.
    Unlike ``applyInArrow``, this processes thousands of small groups in a single call.
    """
    arrow_schema = _prepare_arrow(rows, schema)

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_group(_with_memory_cleanup(batches), key, shard_bytes):
            yield _to_record_batch(func(shard), arrow_schema)

    return rows.sortWithinPartitions(key).mapInArrow(process_shards, schema)


def _prepare_arrow(rows: DataFrame, schema: str) -> pa.Schema:
    """Set the session's Arrow batch size limit if unset, and convert ``schema`` to Arrow."""
    conf = rows.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    return to_arrow_schema(StructType.fromDDL(schema))


def _with_memory_cleanup(batches: Iterator) -> Iterator:
    """Yield a task's batches, then release unused memory so idle workers do not retain it."""
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _split_batch(batch: pa.RecordBatch, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    column = batch.column(0)
    is_list = pa.types.is_list(column.type)
    offsets = lengths_to_offsets(
        list_lengths(column) * 4 if is_list else pc.binary_length(column).to_numpy()
    )
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + shard_bytes, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        shard_rows = max(1, shard_bytes * len(buffer) // max(1, buffer.nbytes))
        group_starts = np.flatnonzero(group_start_mask(buffer[key].to_numpy()))
        start = 0
        while (next_idx := np.searchsorted(group_starts, start + shard_rows)) < len(
            group_starts
        ):
            yield buffer.slice(start, group_starts[next_idx] - start)
            start = group_starts[next_idx]
        buffer = buffer.slice(start)
    if buffer:
        yield buffer

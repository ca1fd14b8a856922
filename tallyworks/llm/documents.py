"""Helpers for keying documents, checkpointing results and joining them back to the corpus."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.session import session_settings
from tallyworks.storage.scratch import materialize, new_scratch_folder, scratch_scope

# Composite key of two non-null integers that identifies a document and defines corpus order. It
# depends only on the row, so it is stable across task retries and rescans.
KEY = ["key_id", "key_hash"]
_MAX_ID = 2**63 - 1

_STORAGE_SETTINGS = {
    # Delete shuffle files once the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small row groups let the next step split even a few files across many tasks.
    "parquet.block.size": str(16 << 20),
}


def text_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def key_columns() -> list[Column]:
    """Derive the :data:`KEY` columns from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    key_exprs = F.coalesce(doc_id, F.lit(_MAX_ID)), F.xxhash64(doc_id.isNull(), "text")
    return [expr.alias(name) for expr, name in zip(key_exprs, KEY)]


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` (empty if null) and the :data:`KEY` columns for every row."""
    return docs.select(text_or_empty(), *key_columns())


def join_texts(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Prepend ``text`` to checkpointed ``results``, which must have one row per :data:`KEY`."""
    texts = prefilter_by_keys(keyed_texts(docs), results.select(KEY)).dropDuplicates(
        KEY
    )
    return texts.join(results, KEY).select("text", *results.columns)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join checkpointed ``results`` to ``docs`` on :data:`KEY`, adding the non-key columns."""
    temp_key_names = {name: temp_column_name(name) for name in KEY}
    result_columns = [name for name in results.columns if name not in KEY]
    keyed_docs = docs.drop(*result_columns).withColumns(
        dict(zip(temp_key_names.values(), key_columns()))
    )
    # Results grow with the corpus and have no key skew, so a plain join works at any scale.
    lookup = results.withColumnsRenamed(temp_key_names)
    return keyed_docs.join(lookup, list(temp_key_names.values()), "left").drop(
        *temp_key_names.values()
    )


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared storage so that it survives executor loss."""
    with session_settings(df.sparkSession, _STORAGE_SETTINGS):
        return materialize(df, label)


def checkpoint_with_cleanup(
    build_fn: Callable[[], DataFrame], spark: SparkSession, label: str
) -> DataFrame:
    """Checkpoint ``build_fn()`` like :func:`checkpoint_table` and delete intermediate tables."""
    checkpoint_dir = new_scratch_folder(spark, label)
    with scratch_scope(spark), session_settings(spark, _STORAGE_SETTINGS):
        df = build_fn()
        df.write.parquet(checkpoint_dir)
    return spark.read.schema(df.schema).parquet(checkpoint_dir)

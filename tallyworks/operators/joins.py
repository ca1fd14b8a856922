"""Joins that check a table's size before broadcasting it and handle heavily skewed join keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyworks.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tallyworks.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# The minimum support accepted by Spark's frequent-items sketch.
MIN_HOT_KEY_FRACTION = 1e-4
_WORD_BYTES = 8


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan ``lookup`` and return whether its size is within the session's broadcast limit."""
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = _estimate_value_bytes(F.struct(*lookup.columns), lookup.schema)
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is within the broadcast limit."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def is_within_broadcast_limit(keys: DataFrame) -> Column:
    """Return :func:`fits_broadcast` as an aggregate to observe while ``keys`` is being written."""
    limit = keys.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    total_bytes = F.sum(_estimate_value_bytes(F.struct(*keys.columns), keys.schema))
    return F.coalesce(total_bytes, F.lit(0)) <= int(limit)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Prefilter ``table`` for a later join with materialized ``keys``; unmatched rows may remain.

    If ``keys`` can be broadcast, a semi join filters the table during the scan, so merging a small
    change never shuffles a whole large table. Otherwise the table is returned unchanged. The size
    of ``keys`` is checked unless ``can_broadcast`` is given.
    """
    if can_broadcast is None:
        can_broadcast = fits_broadcast(keys)
    if can_broadcast:
        return table.join(F.broadcast(keys), keys.columns, "left_semi").select(
            table.columns
        )
    return table


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``facts`` to a ``lookup`` that has few rows per ``key``.

    A lookup within the broadcast limit is broadcast to avoid shuffling the facts. Otherwise, hot
    keys are salted across partitions and their lookup rows are replicated for each salt. The
    lookup is read twice, as are the facts in a salted join, so pass materialized tables rather
    than expensive query plans.
    """
    return make_lookup_joiner(facts, lookup, key, how)(lookup)


def make_lookup_joiner(
    facts: DataFrame, largest_lookup: DataFrame, key: str, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`join_lookup` for lookups no larger than ``largest_lookup``.

    The join strategy is chosen once, which avoids repeating the size check in a loop.
    """
    if fits_broadcast(largest_lookup):
        return lambda lookup: facts.join(F.broadcast(lookup), key, how)

    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hot_keys = facts.freqItems(
        [key], max(1 / num_partitions, MIN_HOT_KEY_FRACTION)
    ).first()[0]
    is_hot = F.col(key).isin(hot_keys) | F.col(key).isNull()
    num_salts = F.when(is_hot, num_partitions).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), num_salts))

    def join_salted(lookup: DataFrame) -> DataFrame:
        salted_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")

    return join_salted


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_value_bytes(element, data_type.elementType)
        )
        payload_bytes = F.aggregate(sizes, F.lit(0), lambda total, size: total + size)
    else:
        return F.lit(_WORD_BYTES)
    return _WORD_BYTES + F.coalesce(payload_bytes, F.lit(0))

"""Deterministic sampling and splitting based only on a key and a seed.

``rand`` and ``randomSplit`` depend on partitioning and row order, so a task retry or an extra input
file can move rows between splits. Hashing the row's key keeps assignments stable.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given key and seed."""
    hashed = F.xxhash64(F.lit(seed).cast("long"), key)
    return F.shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(1 << _DOUBLE_BITS)


def assign_split(key: Column, weights: Mapping[str, float], seed: int) -> Column:
    """Return a split name for each key, chosen with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative, and one must be positive: {weights}"
        )
    sample = uniform(key, seed)
    *splits, last_split = weights
    bounds = zip(splits, accumulate(weights.values()))
    return F.coalesce(
        *(F.when(sample < bound / total, split) for split, bound in bounds),
        F.lit(last_split),
    )

"""Movie genre flags encoded as a string for display or as a bitmask for comparison."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_COLUMNS = [f"genre{number}" for number in range(1, 20)]


def genre_string() -> Column:
    """Concatenate the genre flags in order; return null if any flag is null."""
    return F.concat(*(F.col(name).cast("string") for name in GENRE_COLUMNS))


def genres_known() -> Column:
    """Return whether all genre flags are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in GENRE_COLUMNS))


def genre_mask() -> Column:
    """Build a bitmask with bit n - 1 set if flag n is 1. Null flags are treated as 0."""
    bits = (
        F.when(F.col(name) == 1, 1 << bit).otherwise(0)
        for bit, name in enumerate(GENRE_COLUMNS)
    )
    return reduce(add, bits)


def known_genre_mask() -> Column:
    """Return :func:`genre_mask`, or null if any flag is null."""
    return F.when(genres_known(), genre_mask())


def genre_overlap(mask1: Column, mask2: Column) -> Column:
    """Count the genres shared by two bitmasks."""
    return F.bit_count(mask1.bitwiseAND(mask2))


def genre_flags(mask: Column) -> list[Column]:
    """Unpack a bitmask into one 0/1 column per genre, in order."""
    return [F.bit_get(mask, F.lit(bit)) for bit in range(len(GENRE_COLUMNS))]

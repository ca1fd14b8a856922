"""Similarity metrics computed from sums that can be aggregated in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences beyond this many decimal places are floating-point noise and are treated as ties.
SCORE_DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """Round ``score`` for ranking and threshold comparisons.

    Unlike ``round``, this does not allocate a decimal for every row.
    """
    value = F.col(score) if isinstance(score, str) else score
    return F.rint(value * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS


def snap_to_zero(score: Column) -> Column:
    """Replace scores within floating-point tolerance of zero with 0."""
    return F.when(F.abs(score) <= 10.0**-SCORE_DECIMALS, 0.0).otherwise(score)


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute cosine similarity from sums of products; return 0 if either vector has zero norm."""
    return F.coalesce(F.try_divide(sum_xy, F.sqrt(sum_xx) * F.sqrt(sum_yy)), F.lit(0.0))


def set_cosine(intersection_size: Column, size1: Column, size2: Column) -> Column:
    """Compute the cosine similarity of two non-empty sets."""
    return intersection_size / F.sqrt(size1.cast("double") * size2)


def jaccard(intersection_size: Column, size1: Column, size2: Column) -> Column:
    """Compute the Jaccard similarity of two non-empty sets."""
    return intersection_size / (size1 + size2 - intersection_size)


def scaled_covariance(
    count: Column, sum_ab: Column, sum_a: Column, sum_b: Column
) -> Column:
    """Compute the population covariance of a and b from their sums, scaled by ``count`` squared.

    Unlike ``var_pop``, this returns exactly 0 for a constant column when the sums are integers.
    """
    return count.cast("double") * sum_ab - sum_a.cast("double") * sum_b


def pearson(cov_xy: Column, cov_xx: Column, cov_yy: Column) -> Column:
    """Compute Pearson correlation from :func:`scaled_covariance`; null if x or y is constant."""
    return F.try_divide(cov_xy, F.sqrt(cov_xx * cov_yy))


def dot(vector1: Column, vector2: Column, length: int) -> Column:
    """Compute the dot product of two fixed-length arrays in double precision."""
    return sum(
        vector1[index].cast("double") * vector2[index] for index in range(length)
    )

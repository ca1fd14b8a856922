"""Set similarity join using MinHash LSH with exact verification, avoiding an all-pairs scan."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.scores import jaccard
from tallyworks.operators.pairs import generate_tiled_pairs, join_pair_details
from tallyworks.session import get_shuffle_partitions
from tallyworks.storage.scratch import materialize

# Sets are intersected in ranges of 2 ** 12 element ids to bound the size of each array.
ELEMENT_RANGE_BITS = 12
# Assumed similarity between unrelated sets, caused by popular elements they have in common.
BACKGROUND_SIMILARITY = 0.1
MIN_HASHES_PER_BAND = 4
# Probability of missing a pair whose similarity is exactly at the recall threshold.
FALSE_NEGATIVE_RATE = 0.005


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    min_size: int = 1,
    recall_threshold: float = 0.7,
) -> DataFrame:
    """Return pairs of similar sets as ``owner1`` < ``owner2``, ``shared`` and ``jaccard``.

    ``members`` must be materialized and contain distinct (``owner``, ``element``) rows. All
    returned values are exact. Identical sets are always found, and pairs with a similarity of at
    least ``recall_threshold`` are found with high probability. Identical sets are deduplicated
    before the search, so duplicates only add the cost of their output rows.
    """
    owners = materialize(
        _compute_fingerprints(members).filter(F.col("size") >= min_size), "owners"
    )
    distinct_sets = owners.groupBy("fingerprint", "size").agg(
        F.min("owner").alias("owner")
    )
    ranges = materialize(
        members.join(distinct_sets, "owner")
        .groupBy(
            "owner", "size", F.shiftright("element", ELEMENT_RANGE_BITS).alias("range")
        )
        .agg(F.collect_list("element").alias("elements")),
        "sets",
    )

    candidates = _find_candidate_pairs(
        ranges, *choose_lsh_bands(owners.count(), recall_threshold)
    )
    size_filter = (
        F.least("size1", "size2") / F.greatest("size1", "size2") >= min_jaccard
    )
    verified = _verify_candidates(candidates.filter(size_filter), ranges)
    matches = verified.filter(F.col("jaccard") >= min_jaccard)

    copies = owners.withColumnRenamed("owner", "copy").join(
        distinct_sets, ["fingerprint", "size"]
    )
    similar_pairs = join_pair_details(
        matches, ("owner1", "owner2"), copies.select("owner", "copy"), "owner"
    )
    identical_pairs = generate_tiled_pairs(owners, "fingerprint", "owner")
    return similar_pairs.select(
        F.least("copy1", "copy2").alias("owner1"),
        F.greatest("copy1", "copy2").alias("owner2"),
        "shared",
        "jaccard",
    ).union(identical_pairs.select("a.owner", "b.owner", "a.size", F.lit(1.0)))


def choose_lsh_bands(num_sets: int, recall_threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for searching ``num_sets`` sets.

    Two sets with similarity s collide in a band of n hashes with probability s ** n. Band length
    grows with the number of sets to keep random collisions at about one per set and band.
    """
    required_hashes = math.log(max(num_sets, 1), 1 / BACKGROUND_SIMILARITY)
    band_size = max(MIN_HASHES_PER_BAND, math.ceil(required_hashes))
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - recall_threshold**band_size)),
        band_size,
    )


def _compute_fingerprints(members: DataFrame) -> DataFrame:
    """Compute each set's ``size`` and an order-independent 128-bit ``fingerprint``."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), "element")).alias(half)
        for half in ("high", "low")
    ]
    return members.groupBy("owner").agg(
        F.count("*").alias("size"), F.struct(*hashes).alias("fingerprint")
    )


def _find_candidate_pairs(
    ranges: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return set pairs, with their sizes, whose MinHash signatures match in at least one band."""
    min_hashes = [
        F.min(F.xxhash64("band", F.lit(i), "element")) for i in range(hashes_per_band)
    ]
    buckets = (
        ranges.repartition(get_shuffle_partitions(ranges.sparkSession), "owner")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("element", F.explode("elements"))
        .groupBy("owner", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    pairs = generate_tiled_pairs(materialize(buckets, "buckets"), "bucket", "owner")
    columns = ("owner1", "owner2", "size1", "size2")
    return (
        pairs.select("a.owner", "b.owner", "a.size", "b.size").toDF(*columns).distinct()
    )


def _verify_candidates(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the exact intersection size (``shared``) and ``jaccard`` to the candidate pairs."""
    elements = ranges.select("owner", "range", "elements")
    return (
        candidates.join(elements.toDF("owner1", "range", "elements1"), "owner1")
        .join(elements.toDF("owner2", "range", "elements2"), ["owner2", "range"])
        .groupBy(*candidates.columns)
        .agg(F.sum(F.size(F.array_intersect("elements1", "elements2"))).alias("shared"))
        .withColumn("jaccard", jaccard(F.col("shared"), F.col("size1"), F.col("size2")))
    )

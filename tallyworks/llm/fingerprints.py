"""Find duplicates among billions of fingerprints.

One Spark row per fingerprint would be mostly overhead, so they are shuffled in packed rows at
twelve bytes per fingerprint: a 64-bit hash and its position in the source shard.

1. Each shard deduplicates its fingerprints locally and sends them to buckets, skipping the previous
   shard's duplicates. A passage found in a third of all documents is thus sent once per task.
2. Each bucket finds its duplicate hashes and returns their positions to the source shards.
3. Each shard converts those positions to ranges within its documents.

A second hash selects the bucket, and buckets have a fixed size. The collision probability per
fingerprint therefore stays near 1e-13 regardless of corpus size.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    SPANS_TYPE,
    binary_array,
    coverage_mask,
    duplicate_mask,
    unpack_binary_array,
    lengths_to_offsets,
    group_start_mask,
    spans_from_flags,
)
from tallyworks.llm.documents import KEY, checkpoint_table
from tallyworks.llm.shards import SHARD_BYTES, Columns, map_groups, map_shards
from tallyworks.session import get_shuffle_partitions

FINGERPRINTS_PER_BUCKET = 1 << 20

# Each shard emits one metadata row with no hashes. It holds the positions of local duplicates and
# a directory of the shard's documents: their keys and fingerprint counts.
_PACKED_SCHEMA = (
    "bucket int, shard long, hashes binary, places binary, directory binary"
)
_DUPLICATES_SCHEMA = "shard long, places binary, directory binary"


class Fingerprints(NamedTuple):
    """A shard's fingerprints in text order. Equal items have equal hashes and routing keys."""

    counts: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


def find_duplicate_ranges(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Fingerprints],
    fingerprints_per_byte: float,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return a checkpointed table of document keys and ``ranges`` of duplicated fingerprints.

    ``texts`` must have ``text`` and the document key. Documents without duplicates are omitted.
    ``fingerprints_per_byte`` is an estimate used only to choose the number of buckets.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    estimated_count = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ) * fingerprints_per_byte
    num_buckets = num_partitions * math.ceil(
        estimated_count / FINGERPRINTS_PER_BUCKET / num_partitions
    )
    # Sort so that shard boundaries and IDs are deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*KEY)
    indexed_texts = sorted_texts.select(
        "text", *KEY, F.monotonically_increasing_id().alias("row")
    )
    packed_rows = map_shards(
        indexed_texts,
        _FingerprintPacker(fingerprint_fn, num_buckets),
        _PACKED_SCHEMA,
        shard_bytes,
    )
    partitioned = packed_rows.repartitionById(num_partitions, "bucket")
    duplicates = (
        partitioned.groupBy("bucket")
        .applyInArrow(_find_bucket_duplicates, _DUPLICATES_SCHEMA)
        .repartition("shard")
    )
    ranges = map_groups(
        duplicates,
        "shard",
        _unpack_duplicate_ranges,
        f"key_id long, key_hash long, ranges {SPANS_TYPE}",
        0,
    )
    return checkpoint_table(ranges.filter(F.size("ranges") > 0).distinct(), "repeats")


class _FingerprintPacker:
    """Packs a task's fingerprints one shard at a time. Each task gets a fresh copy."""

    def __init__(
        self, fingerprint_fn: Callable[[pa.Array], Fingerprints], num_buckets: int
    ):
        self._fingerprint = fingerprint_fn
        self._buckets = num_buckets
        self._last_repeats = np.zeros(0, dtype=np.uint64)

    def __call__(self, shard: pa.RecordBatch) -> Columns:
        counts, hashes, routing_keys = self._fingerprint(shard["text"])
        bucket_ids = (
            (routing_keys >> np.uint64(16)) % np.uint64(self._buckets)
        ).astype(np.int64)
        local_duplicates, positions_to_send = self._count(hashes, bucket_ids)

        sorted_keys = np.sort(bucket_ids[positions_to_send] << 32 | positions_to_send)
        bucket_ids = sorted_keys >> 32
        positions = sorted_keys & 0xFFFFFFFF
        bucket_starts = np.flatnonzero(group_start_mask(bucket_ids))
        num_sent = len(positions)
        directory = np.column_stack([*(shard[name].to_numpy() for name in KEY), counts])
        return {
            "bucket": np.append(
                bucket_ids[bucket_starts], directory[0, :2].sum() % self._buckets
            ),
            "shard": np.full(len(bucket_starts) + 1, shard["row"][0].as_py()),
            "hashes": binary_array(
                np.append(bucket_starts, [num_sent, num_sent]), hashes[positions]
            ),
            "places": binary_array(
                np.append(bucket_starts, [num_sent, num_sent + len(local_duplicates)]),
                np.concatenate([positions, local_duplicates]).astype(np.uint32),
            ),
            "directory": [b""] * len(bucket_starts) + [directory.tobytes()],
        }

    def _count(
        self, hashes: np.ndarray, bucket_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of known duplicates and one position per hash still to be sent."""
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        is_first = group_start_mask(sorted_hashes, bucket_ids[order])
        bounds = (
            np.searchsorted(sorted_hashes, self._last_repeats, side)
            for side in ("left", "right")
        )
        already_sent = coverage_mask(*bounds, len(sorted_hashes))
        is_duplicate = already_sent | duplicate_mask(is_first)
        self._last_repeats = sorted_hashes[is_duplicate & is_first]
        return order[is_duplicate], order[is_first & ~already_sent]


def _find_bucket_duplicates(packed_rows: pa.Table) -> pa.Table:
    hashes, hash_offsets = unpack_binary_array(
        packed_rows["hashes"].combine_chunks(), np.uint64
    )
    positions, offsets = unpack_binary_array(
        packed_rows["places"].combine_chunks(), np.uint32
    )
    order = np.argsort(hashes)
    is_duplicate = np.empty(len(hashes), dtype=bool)
    is_duplicate[order] = duplicate_mask(group_start_mask(hashes[order]))

    output_mask = np.ones(len(positions), dtype=bool)
    output_mask[np.repeat(np.diff(hash_offsets) > 0, np.diff(offsets))] = is_duplicate
    offsets = lengths_to_offsets(output_mask)[offsets]
    duplicates = pa.table(
        [
            packed_rows["shard"],
            binary_array(offsets, positions[output_mask]),
            packed_rows["directory"],
        ],
        ["shard", "places", "directory"],
    )
    return duplicates.filter((np.diff(offsets) > 0) | (np.diff(hash_offsets) == 0))


def _unpack_duplicate_ranges(duplicates: pa.RecordBatch) -> Columns:
    key_id, key_hash, counts = (
        unpack_binary_array(duplicates["directory"], np.int64)[0].reshape(-1, 3).T
    )
    offsets = lengths_to_offsets(counts)
    is_duplicate = np.zeros(offsets[-1], dtype=bool)
    is_duplicate[unpack_binary_array(duplicates["places"], np.uint32)[0]] = True
    return {
        "key_id": key_id,
        "key_hash": key_hash,
        "ranges": spans_from_flags(is_duplicate, offsets),
    }

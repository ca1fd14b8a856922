"""MinHash sketches, similarity upper bounds and exact Jaccard checks for word shingle sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.arrays import (
    binary_array,
    list_array,
    unpack_binary_array,
    lengths_to_offsets,
    group_start_mask,
    parent_indices,
    expand_ranges,
    rolling_hashes,
)
from tallyworks.llm.fingerprints import Fingerprints
from tallyworks.llm.shards import Columns
from tallyworks.llm.words import Words

# In each LSH tree, the first ROOT_DEPTH MinHash values of a signature are hashed into a root, and
# each of the next PATH_DEPTH values contributes one byte of the path below that root.
ROOT_DEPTH, PATH_DEPTH = 5, 7
# Arbitrary odd constant for hash mixing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
PARITY_BITS_PER_SHINGLE = 4

SKETCH_SCHEMA = (
    "size long, digest string, roots array<long>, paths array<long>, parity binary"
)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching criteria and the acceptable false negative probability.

    Each text is represented by its distinct shingles of ``shingle_words`` consecutive words. A
    shorter text has a single shingle containing all of its words. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-6

    @property
    def trees(self) -> int:
        """Number of trees needed to miss a pair at the threshold with at most ``miss_chance``."""
        tree_miss_prob = max(
            self.miss_chance, 1 - (self.min_percent / 100) ** ROOT_DEPTH
        )
        return math.ceil(math.log(self.miss_chance) / math.log(tree_miss_prob))

    def shingles(self, texts: pa.Array) -> Fingerprints:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.split(pc.ascii_lower(texts))
        padded, starts, counts = self._padded(words, words.hashes()[0])
        hashes = rolling_hashes(padded, self.shingle_words, HASH_MULTIPLIER)[starts]
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = group_start_mask(hashes, parent_indices(counts))
        hashes = hashes[is_first]
        return Fingerprints(
            np.diff(lengths_to_offsets(is_first)[offsets]), hashes, hashes
        )

    def sketch(self, shard: pa.RecordBatch) -> Columns:
        """Compute the :data:`SKETCH_SCHEMA` columns for a shard. Empty sets get a null digest."""
        sizes, hashes, _ = self.shingles(shard["text"])
        offsets = lengths_to_offsets(sizes)
        signatures = _minhash_signatures(
            hashes, offsets, self.trees * (ROOT_DEPTH + PATH_DEPTH)
        )
        levels = signatures.reshape(-1, self.trees, len(sizes)).astype(
            np.uint64
        ) * np.uint64(HASH_MULTIPLIER)
        roots = np.arange(self.trees, dtype=np.uint64)[:, None]
        paths = np.zeros_like(roots)
        for level in levels[:ROOT_DEPTH]:
            roots = (roots ^ roots >> np.uint64(29)) * np.uint64(
                HASH_MULTIPLIER
            ) + level
        for level in levels[ROOT_DEPTH:]:
            paths = paths << np.uint64(8) | level >> np.uint64(56)
        list_offsets = np.arange(len(sizes) + 1) * self.trees
        sets = np.split(hashes, offsets[1:-1])
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_hexdigest(text_hashes) if len(text_hashes) else None
                for text_hashes in sets
            ],
            "roots": list_array(list_offsets, roots.T.ravel().view(np.int64)),
            "paths": list_array(list_offsets, paths.T.ravel().view(np.int64)),
            "parity": _parity_bitmaps(hashes, sizes),
        }

    def may_link(
        self, sizes: np.ndarray, parity: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of row pairs that could be near duplicates, with no false negatives.

        Each differing bit between two parity bitmaps implies a shingle present in only one set.
        """
        min_sizes = np.minimum(sizes[left], sizes[right])
        total_sizes = sizes[left] + sizes[right]
        is_candidate = self._reaches(min_sizes, total_sizes)
        distances = _hamming_distances(parity, left[is_candidate], right[is_candidate])
        is_candidate[is_candidate] = self._reaches(
            (total_sizes[is_candidate] - distances) // 2, total_sizes[is_candidate]
        )
        return is_candidate

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Check each text pair against the Jaccard threshold using full, unhashed shingle sets."""
        words = Words.split(pc.ascii_lower(pa.concat_arrays([left, right])))
        padded, starts, counts = self._padded(
            words, words.numbered()[0].astype(np.int64) + 1
        )
        shingles = padded[starts]
        for offset in range(1, self.shingle_words):
            encoded = pa.array(
                shingles << 32 | padded[starts + offset]
            ).dictionary_encode()
            shingles = encoded.indices.to_numpy().astype(np.int64)

        def count_distinct(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
            keys = np.sort(group_ids << 32 | shingles)
            return np.bincount(keys[group_start_mask(keys)] >> 32, minlength=num_groups)

        text_indices = parent_indices(counts)
        total_sizes = (
            count_distinct(text_indices, len(counts)).reshape(2, -1).sum(axis=0)
        )
        return self._reaches(
            total_sizes - count_distinct(text_indices % len(left), len(left)),
            total_sizes,
        )

    def _reaches(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.min_percent * (
            total_sizes - intersection_sizes
        )

    def _padded(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``values`` zero-padded after each text, shingle starts, and shingles per text."""
        pad_width = self.shingle_words - 1
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        text_starts = words.offsets[:-1] + pad_width * np.arange(len(counts))
        padded = np.insert(values, np.repeat(words.offsets[1:], pad_width), 0)
        return padded, expand_ranges(text_starts, counts), counts


def _minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute each set's MinHash under ``num_perm`` permutations, one row per permutation."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((num_perm, len(offsets) - 1), dtype=np.uint32)
    permuted = np.empty_like(values)
    for row in range(num_perm):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", seed=row) | 1), out=permuted
        )
        signatures[row, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
    return signatures


def _parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap of power-of-two length for each set, toggling one bit per shingle."""
    num_bits = 1 << np.ceil(
        np.log2(np.maximum(64, PARITY_BITS_PER_SHINGLE * sizes))
    ).astype(np.int64)
    offsets = lengths_to_offsets(num_bits)
    bit_indices = (hashes >> np.uint64(24)).view(np.int64) & np.repeat(
        num_bits - 1, sizes
    )
    flip_counts = np.bincount(
        np.repeat(offsets[:-1], sizes) + bit_indices, minlength=offsets[-1]
    )
    return binary_array(offsets // 8, np.packbits(flip_counts.astype(np.uint8) & 1))


def _hamming_distances(
    parity: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Hamming distances of bitmap pairs, XOR-folding the longer to match the shorter."""
    words, offsets = unpack_binary_array(parity, np.uint64)
    widths = np.diff(offsets)
    min_widths = np.minimum(widths[left], widths[right])
    distances = np.zeros(len(left), dtype=np.int64)
    for width in np.unique(widths):
        is_foldable = widths >= width
        chunks = words[np.repeat(is_foldable, widths)].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            chunks, lengths_to_offsets(widths[is_foldable] // width)[:-1]
        )
        row_indices, pair_indices = np.cumsum(is_foldable) - 1, np.flatnonzero(
            min_widths == width
        )
        for batch in np.array_split(
            pair_indices, 1 + (len(pair_indices) * width >> 16)
        ):
            left_bits, right_bits = (
                folded.take(row_indices[side[batch]], axis=0) for side in (left, right)
            )
            distances[batch] = np.bitwise_count(left_bits ^ right_bits).sum(
                axis=1, dtype=np.uint32
            )
    return distances

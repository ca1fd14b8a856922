"""A per-shard FM-index (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from tallyworks.llm.arrays import lengths_to_offsets
from tallyworks.llm.suffixes import prefix_doubling_suffix_array

# Suffix array sampling interval, in text positions.
SAMPLE_RATE = 16


class _RankBitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        words = self._words[positions >> 6]
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        rank_in_word = np.bitwise_count(words & (bit_mask - np.uint64(1)))
        return words & bit_mask != 0, self._before[positions >> 6] + rank_in_word


class _WaveletTree:
    """A pointerless wavelet tree with one bit vector per level, least significant bit first.

    Each level stably partitions the symbols by one bit, zeros first, so the leaves are sorted.
    Descending from a position therefore yields the number of smaller symbols plus the symbol's
    rank at that position. This is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left_symbols = symbols.compress(~bits)
            self._levels.append((_RankBitVector(bits), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaves, following ``symbols`` (default: the stored symbols)."""
        for level, (bit_vector, num_zeros) in enumerate(self._levels):
            stored_bits, ranks = bit_vector.read(positions)
            goes_right = stored_bits if symbols is None else symbols & (1 << level) != 0
            positions = np.where(goes_right, num_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a text of positive integers."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = prefix_doubling_suffix_array(text)
        self._size = len(text)
        self._transform = _WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the occurrence count of each phrase.

        Phrases are ranges of ``symbols``. A negative value denotes a symbol absent from the text.
        """
        cumulative_missing = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(
            cumulative_missing[starts + lengths] == cumulative_missing[starts]
        )
        row_bounds = np.zeros((2, len(starts)), dtype=np.int64)
        row_bounds[1, active] = self._size
        matched_length = 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            row_bounds[:, active] = lower, upper = self._transform.descend(
                row_bounds[:, active], symbol
            )
            active = active[(lower < upper) & (lengths[active] > matched_length)]
        return row_bounds[0], row_bounds[1] - row_bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self._is_sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
        return positions

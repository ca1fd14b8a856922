"""Vectorized word tokenization for a shard of texts, with no per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.arrays import (
    binary_array,
    binary_buffers,
    coverage_mask,
    list_array,
    lengths_to_offsets,
    parent_indices_at,
    find_runs,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
# Typical of prose; used only to size partitions.
WORDS_PER_BYTE = 1 / 6


@dataclass(frozen=True)
class Words:
    """Tokenized texts, concatenated in the ``data`` buffer with a newline after each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    # Alternating start and end byte offsets of the words in ``data``.
    edges: np.ndarray
    # Index of each text's first word.
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into words on runs of ``separators``, which must include the newline."""
        data, text_offsets = binary_buffers(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        lookup_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.tobytes().translate(lookup_table), dtype=bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        """Start offset of each word in ``data``."""
        return self.edges[::2]

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        """Return all words in order."""
        return self._at(np.arange(self.offsets[-1]))

    def _at(self, indices: np.ndarray) -> pa.StringArray:
        words_and_gaps = binary_array(np.append(self.edges, len(self.data)), self.data)
        return words_and_gaps.take(2 * indices).view(pa.string())

    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit word hashes that are stable across shards."""
        word_ids, vocabulary = self.numbered()
        vocab_bytes = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), np.uint64
        )
        return digests.reshape(-1, 2).take(word_ids, axis=0).T

    def joined_without(self, is_removed: np.ndarray) -> pa.StringArray:
        """Drop the flagged words and join each text's remaining words with single spaces."""
        kept_indices = np.flatnonzero(~is_removed)
        word_lists = list_array(
            np.searchsorted(kept_indices, self.offsets), self._at(kept_indices)
        )
        return pc.binary_join(word_lists, " ")

    def texts_without(self, is_removed: np.ndarray) -> pa.StringArray:
        """Return the texts with the flagged words and their trailing separators removed."""
        run_starts, run_ends = find_runs(is_removed, self.offsets)
        text_ends = self.text_offsets[1:] - 1
        text_indices = parent_indices_at(self.offsets, run_starts)
        starts = self.starts[run_starts]
        ends = np.minimum(
            np.append(self.starts, len(self.data))[run_ends], text_ends[text_indices]
        )
        drop_mask = coverage_mask(starts, ends, len(self.data))
        drop_mask[text_ends] = True
        lengths = np.diff(self.text_offsets) - 1
        np.subtract.at(lengths, text_indices, ends - starts)
        return binary_array(lengths_to_offsets(lengths), self.data[~drop_mask]).view(
            pa.string()
        )

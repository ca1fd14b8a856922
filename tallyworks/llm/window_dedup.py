"""Exact substring deduplication by counting hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    SPANS_TYPE,
    flags_from_spans,
    expand_ranges,
    rolling_hashes,
    spans_from_flags,
    segment_sums,
)
from tallyworks.llm.documents import keyed_texts, text_or_empty, join_results
from tallyworks.llm.fingerprints import Fingerprints, find_duplicate_ranges
from tallyworks.llm.shards import SHARD_BYTES, Columns, append_shard_columns
from tallyworks.llm.words import WORDS_PER_BYTE, Words

# Arbitrary odd numbers, one for each of a window's two polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, clean_text string"
)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    keep_spacing: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a duplicated window of ``window_words`` words.

    Words are split on ASCII whitespace and compared without normalization. All occurrences of a
    passage are removed, including the first, whether they are in different documents, the same
    document or duplicate rows. Texts shorter than one window are left unchanged.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal ranges of word indices) and
    ``clean_text``. The remaining words keep their original spacing if ``keep_spacing`` is true
    and are otherwise joined with single spaces.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    hash_fn = partial(_window_hashes, window_words)
    duplicates = find_duplicate_ranges(
        keyed_texts(docs), hash_fn, WORDS_PER_BYTE, shard_bytes
    )
    joined = join_results(docs, duplicates.withColumnRenamed("ranges", "removed_spans"))
    dedup_fn = partial(_remove_duplicate_windows, window_words, keep_spacing)
    return append_shard_columns(
        joined, dedup_fn, _RESULT_SCHEMA, text_or_empty(), "removed_spans"
    )


def _window_hashes(window_words: int, texts: pa.Array) -> Fingerprints:
    words = Words.split(texts)
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    window_starts = expand_ranges(words.offsets[:-1], window_counts)
    hashes, routing_hashes = (
        rolling_hashes(word_hashes, window_words, base)[window_starts]
        for word_hashes, base in zip(words.hashes(), HASH_BASES)
    )
    return Fingerprints(window_counts, hashes, routing_hashes)


def _remove_duplicate_windows(
    window_words: int, keep_spacing: bool, shard: pa.RecordBatch
) -> Columns:
    words = Words.split(shard["text"])
    is_removed = flags_from_spans(
        shard["removed_spans"], words.offsets, window_words - 1
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
        "removed_spans": spans_from_flags(is_removed, words.offsets),
        "clean_text": (words.texts_without if keep_spacing else words.joined_without)(
            is_removed
        ),
    }

"""Quality filters for short and highly repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    SPANS_TYPE,
    group_start_mask,
    parent_indices,
    spans_from_flags,
    segment_sums,
)
from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.shards import Columns, append_shard_columns
from tallyworks.llm.suffixes import prefix_doubling_suffix_array, permuted_lcp
from tallyworks.llm.words import Words

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"n_passage_words long, longest_repeat long, repeat_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet. A phrase is a short repeat and a passage is a long one."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 30
    max_repeat_words: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes ``rules``.

    Words are split on ASCII whitespace. A repeat is a word sequence that starts at two or more
    positions in one document; every occurrence counts, and occurrences may overlap. Documents are
    evaluated independently, without a shuffle. Adds:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, and ``n_dup_lines``
      (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words`` and ``n_passage_words``, the words inside repeated phrases and passages;
      ``repeat_spans``, the passages as word index ranges; and ``longest_repeat``, in words;
    - ``base_failed``: too few words (including empty text), or too many words in repeated phrases;
    - ``kept``: passes the base checks and the limits on passage coverage and repeat length.
    """
    metrics_df = append_shard_columns(
        docs, partial(_compute_metrics, rules), _METRICS_SCHEMA, text_or_empty()
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    repetitive = (
        100 * F.col("n_passage_words") > rules.max_passage_percent * n_words
    ) | (F.col("longest_repeat") > rules.max_repeat_words)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | repetitive)}
    )


def _compute_metrics(rules: RepetitionRules, shard: pa.RecordBatch) -> Columns:
    words = Words.split(shard["text"])
    word_ids, vocabulary = words.numbered()
    doc_idx = parent_indices(words.counts)
    repeat_lengths = _repeat_lengths(word_ids, doc_idx)
    longest_repeat = np.zeros(len(shard), dtype=repeat_lengths.dtype)
    np.maximum.at(longest_repeat, doc_idx, repeat_lengths)
    in_passage = _repeat_mask(repeat_lengths, rules.passage_words)
    is_symbol = words.data.tobytes().translate(
        bytes(code in SYMBOLS for code in range(256))
    )
    symbol_positions = np.flatnonzero(np.frombuffer(is_symbol, dtype=bool))
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(vocabulary).to_numpy()[word_ids], words.offsets
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": _count_duplicate_lines(shard["text"], words),
        "n_repeat_words": segment_sums(
            _repeat_mask(repeat_lengths, rules.phrase_words), words.offsets
        ),
        "n_passage_words": segment_sums(in_passage, words.offsets),
        "longest_repeat": longest_repeat,
        "repeat_spans": spans_from_flags(in_passage, words.offsets),
    }


def _repeat_lengths(word_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each word.

    This is the depth of the innermost LCP interval containing the word's suffix, i.e. the larger
    of its LCPs with its two neighbours in the suffix array. Each document gets a disjoint alphabet,
    so one suffix array covers the whole shard and repeats never cross document boundaries.
    """
    symbols = doc_idx << 32 | word_ids
    suffix_array = prefix_doubling_suffix_array(symbols)
    lcp_prev = permuted_lcp(symbols, suffix_array)
    lcp_next = np.zeros_like(lcp_prev)
    lcp_next[suffix_array[:-1]] = lcp_prev[suffix_array[1:]]
    return np.maximum(lcp_prev, lcp_next)


def _repeat_mask(lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words covered by any maximal repeat of at least ``min_words``."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(positions + lengths * (lengths >= min_words)) > positions
    )


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = Words.split(texts, b"\n")
    has_word = np.diff(np.searchsorted(words.starts, lines.edges))[::2] > 0
    keys = np.sort((parent_indices(lines.counts) << 32 | lines.numbered()[0])[has_word])
    return np.bincount(keys[~group_start_mask(keys)] >> 32, minlength=len(texts))

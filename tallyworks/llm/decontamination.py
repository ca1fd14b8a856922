"""Detect and remove benchmark contamination in training documents."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    SPANS_TYPE,
    coverage_mask,
    flags_from_spans,
    list_array,
    parent_indices_at,
    parent_indices,
    expand_ranges,
    spans_from_flags,
    segment_sums,
)
from tallyworks.llm.documents import (
    key_columns,
    checkpoint_table,
    text_or_empty,
    join_results,
)
from tallyworks.llm.fm_index import FmIndex
from tallyworks.llm.shards import Columns, append_shard_columns
from tallyworks.llm.words import PUNCTUATION, Words

BENCHMARK_BLOCK_BYTES = 16 << 20

# End-of-document symbol in a shard's index. Word IDs start above it.
_DOCUMENT_END = 1
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a window (word n-gram) of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and
    non-ASCII characters, with ASCII letters lowercased. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. Items without words match nothing. Items
    with a null ID still match but are omitted from ``item_ids``.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings), ``hit_spans`` (maximal
    ranges of word indices), ``clean_text`` (the text with those spans removed) and
    ``contaminated`` (true if at least one word and at least ``min_hit_percent`` of words match).

    Each shard is indexed locally and searched for every window. The benchmark is broadcast. If it
    exceeds ``block_bytes``, it is split into blocks and the corpus is scanned once per block.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_block(docs_with_hits: DataFrame, block_id: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        match_fn = partial(
            _match_benchmark_windows,
            _Windows.of(items.filter(in_block).toArrow(), window_words),
        )
        return append_shard_columns(
            docs_with_hits,
            match_fn,
            _RESULT_SCHEMA,
            text_or_empty(),
            "hit_spans",
            "item_ids",
        )

    empty_hits = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    result = match_block(docs.withColumns(empty_hits), 0)
    for block_id in range(1, num_blocks):
        hits = (
            result.filter(F.col("n_hit") > 0)
            .select(*key_columns(), *empty_hits)
            .distinct()
        )
        previous_hits = {
            name: F.coalesce(name, default) for name, default in empty_hits.items()
        }
        result = match_block(
            join_results(docs, checkpoint_table(hits, "hits")).withColumns(
                previous_hits
            ),
            block_id,
        )
    hit_count = F.col("n_hit")
    word_count = F.col("n_words")
    return result.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_hit_percent * word_count),
    )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the original words, their vocabulary IDs and the lowercased vocabulary."""
    words = Words.split(texts, PUNCTUATION)
    encoded = pc.ascii_lower(words.strings()).dictionary_encode()
    return words, encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class _Windows:
    """The windows of one benchmark block, as ranges of ``words`` with their source items."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words, word_ids, vocabulary = _tokenize(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window_words)
        window_counts = (words.counts - lengths + 1) * (lengths > 0)
        item_indices = parent_indices(window_counts)
        columns = (
            expand_ranges(words.offsets[:-1], window_counts),
            lengths[item_indices],
            item_indices,
        )
        int32_columns = (column.astype(np.int32) for column in columns)
        return cls(
            vocabulary, word_ids, *int32_columns, items["item_id"].combine_chunks()
        )


def _match_benchmark_windows(windows: _Windows, shard: pa.RecordBatch) -> Columns:
    """Match a shard against one benchmark block and merge in the hits from previous blocks."""
    words, word_ids, vocabulary = _tokenize(shard["text"])
    index = FmIndex(
        np.insert(word_ids + _DOCUMENT_END + 1, words.offsets[1:], _DOCUMENT_END)
    )
    shard_symbols = pc.add(
        pc.index_in(windows.vocabulary, vocabulary), _DOCUMENT_END + 1
    ).fill_null(-1)
    first_rows, match_counts = index.search(
        shard_symbols.to_numpy()[windows.words], windows.starts, windows.lengths
    )

    # Items often share phrases, so deduplicate the matches before locating them.
    matched_windows = np.flatnonzero(match_counts)
    phrase_keys = first_rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, first_indices, window_phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[first_indices]
    hit_phrase_ids = parent_indices(match_counts[unique_windows])
    positions = index.locate(
        expand_ranges(first_rows[unique_windows], match_counts[unique_windows])
    )
    doc_indices = parent_indices_at(
        words.offsets + np.arange(len(words.offsets)), positions
    )
    starts = positions - doc_indices

    is_hit = coverage_mask(
        starts, starts + windows.lengths[unique_windows][hit_phrase_ids], len(word_ids)
    )
    is_hit |= flags_from_spans(shard["hit_spans"], words.offsets)
    phrase_items = pa.table(
        {
            "phrase": window_phrase_ids,
            "id": windows.item_ids.take(windows.items[matched_windows]),
        }
    )
    doc_phrases = pa.table({"text": doc_indices, "phrase": hit_phrase_ids}).group_by(
        ["text", "phrase"], False
    )
    doc_items = (
        doc_phrases.aggregate([])
        .join(phrase_items, "phrase", use_threads=False)
        .select(["text", "id"])
    )
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(is_hit, words.offsets),
        "item_ids": _merge_item_ids(shard["item_ids"], doc_items),
        "hit_spans": spans_from_flags(is_hit, words.offsets),
        "clean_text": words.texts_without(is_hit),
    }


def _merge_item_ids(item_ids: pa.ListArray, new_pairs: pa.Table) -> pa.ListArray:
    existing_pairs = pa.table(
        {"text": pc.list_parent_indices(item_ids), "id": item_ids.flatten()}
    )
    grouped_pairs = (
        pa.concat_tables([existing_pairs, new_pairs])
        .drop_null()
        .group_by(["text", "id"], False)
    )
    sorted_pairs = grouped_pairs.aggregate([]).sort_by(
        [("text", "ascending"), ("id", "ascending")]
    )
    offsets = np.searchsorted(
        sorted_pairs["text"].to_numpy(), np.arange(len(item_ids) + 1)
    )
    return list_array(offsets, sorted_pairs["id"].combine_chunks())

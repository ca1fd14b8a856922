"""Exact substring deduplication using per-shard suffix arrays.

A suffix array covers only one shard, so the corpus is partitioned by content. Every window of
``min_bytes`` has an anchor (a minimizer): the minimum hash of its shorter substrings. Equal windows
have equal anchors and adjacent windows usually share one, so a text splits into overlapping
fragments that can be partitioned by anchor. Hashes are used only for routing; duplicates are
confirmed by comparing bytes.

1. Skip windows whose anchor is unique in the corpus, since they cannot have duplicates.
2. Shuffle the rest as long fragments, which have little overlap. This finds most duplicates.
3. Repartition each shard's first occurrences by their own anchors to co-locate the remaining
   duplicates.
4. Salt skewed anchors across several shards, and repeat step 3 for them with longer anchors.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    SPANS_TYPE,
    binary_array,
    binary_buffers,
    coverage_mask,
    flags_from_spans,
    lengths_to_offsets,
    group_start_mask,
    parent_indices_at,
    expand_ranges,
    rolling_hashes,
    find_runs,
    spans_from_flags,
)
from tallyworks.llm.documents import (
    KEY,
    keyed_texts,
    checkpoint_table,
    checkpoint_with_cleanup,
    text_or_empty,
    join_results,
    join_texts,
)
from tallyworks.llm.fingerprints import Fingerprints, find_duplicate_ranges
from tallyworks.llm.shards import Columns, append_shard_columns, map_groups, map_shards
from tallyworks.llm.suffixes import induced_suffix_array, permuted_lcp
from tallyworks.operators.joins import join_lookup

# Anchor length per pass, as a fraction of the window. Later passes reuse the last value.
ANCHOR_FRACTIONS = (1 / 4, 1 / 3, 3 / 4, 1)
# Approximate number of anchors between long-fragment boundaries.
ANCHORS_PER_LONG_FRAGMENT = 11
# Base of the polynomial hash used for anchors; an arbitrary odd number.
HASH_BASE = 0x9E3779B97F4A7C15
MAX_FRAGMENT_WINDOWS = 1024
SUFFIX_SHARD_BYTES = 1 << 20

# A null anchor marks a confirmed duplicate span rather than a fragment.
_FRAGMENT_SCHEMA = (
    "content binary, anchor long, key_id long, key_hash long, start int, end int"
)
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    crowd: int = 128,
    shard_bytes: int = SUFFIX_SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are treated as UTF-8. Duplicates may overlap but never cross document boundaries, and
    identical rows count as a single document. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal byte ranges), ``kept_bytes``, and ``clean_text``, where split characters become U+FFFD.

    ``crowd`` is the skew threshold: the approximate maximum number of fragments per anchor in a
    shard. Neither it nor ``shard_bytes`` affects the result.
    """
    if min_bytes < 1 or crowd < 2:
        raise ValueError("min_bytes must be at least 1, and crowd at least 2")
    find_spans = partial(_find_duplicate_spans, docs, min_bytes, crowd, shard_bytes)
    docs_with_spans = join_results(
        docs, checkpoint_with_cleanup(find_spans, docs.sparkSession, "spans")
    )
    result = append_shard_columns(
        docs_with_spans, _remove_spans, _RESULT_SCHEMA, text_or_empty(), "removed_spans"
    )
    return result.withColumn(
        "clean_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, skew_threshold: int, shard_bytes: int
) -> DataFrame:
    """Return the key and ``removed_spans`` of each document with duplicates. Spans may overlap."""
    fingerprint_fn = partial(_anchor_fingerprints, min_bytes)
    candidate_ranges = find_duplicate_ranges(
        keyed_texts(docs), fingerprint_fn, min(1, 3 / min_bytes), shard_bytes
    )
    extract_fn = partial(_extract_long_fragments, min_bytes)
    pass_output = checkpoint_table(
        map_shards(
            join_texts(candidate_ranges, docs),
            extract_fn,
            _FRAGMENT_SCHEMA,
            shard_bytes,
        ),
        "fragments",
    )

    duplicate_dfs = []
    for next_pass in count(1):
        fragments = pass_output.filter(F.col("anchor").isNotNull())
        num_salts = F.ceil(F.count("*") / skew_threshold).alias("parts")
        skewed_anchors = checkpoint_table(
            fragments.groupBy("anchor").agg(num_salts).filter("parts > 1"), "crowds"
        )
        salt = F.pmod(F.xxhash64(*KEY, "start", F.lit(next_pass)), F.col("parts"))
        is_first_pass = next_pass == 1
        group_size = F.count("*").over(Window.partitionBy("group"))
        partitioned = (
            join_lookup(fragments, skewed_anchors, "anchor", "left")
            .withColumn("is_spread", salt.isNotNull() | is_first_pass)
            .withColumn("group", F.xxhash64("anchor", salt))
            .select("content", *KEY, "start", "is_spread", "group")
            .repartition("group")
            # After the first pass, each fragment has already been checked for internal duplicates.
            .withColumn("is_alone", group_size == 1)
            .filter(F.col("is_spread") | ~F.col("is_alone"))
        )
        search_fn = partial(_search_shard, min_bytes, next_pass)
        pass_output = checkpoint_table(
            map_groups(partitioned, "group", search_fn, _FRAGMENT_SCHEMA, shard_bytes),
            "copies",
        )
        duplicate_dfs.append(pass_output.filter(F.col("anchor").isNull()))
        if not is_first_pass and skewed_anchors.isEmpty():
            break

    spans = F.collect_list(F.struct("start", "end")).alias("removed_spans")
    return reduce(DataFrame.union, duplicate_dfs).groupBy(*KEY).agg(spans)


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within the same text."""
    lengths = np.diff(offsets)
    tail_lengths = np.minimum(lengths, min_bytes - 1)
    run_lengths = np.column_stack([lengths - tail_lengths, tail_lengths]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _select_anchors(
    data: np.ndarray, min_bytes: int, pass_number: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the window positions where the anchor changes.

    A new occurrence of the same anchor counts as a change, so repeats in periodic text are found.
    """
    fraction = ANCHOR_FRACTIONS[min(pass_number, len(ANCHOR_FRACTIONS) - 1)]
    anchor_length = max(1, int(min_bytes * fraction))
    hashes = min_hashes = rolling_hashes(
        data, anchor_length, HASH_BASE + 8 * pass_number
    ).view(np.int64)
    num_candidates = min_bytes - anchor_length + 1
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    is_new_anchor = group_start_mask(min_hashes)
    is_new_anchor[1:] |= (hashes[: len(min_hashes)] == min_hashes)[:-1]
    return min_hashes, np.flatnonzero(is_new_anchor)


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first-pass anchors and the start and end of each run of windows sharing one."""
    anchors, change_positions = _select_anchors(data, min_bytes, 0)
    return anchors, *find_runs(
        _window_start_mask(offsets, min_bytes), np.append(change_positions, offsets)
    )


def _anchor_fingerprints(min_bytes: int, texts: pa.Array) -> Fingerprints:
    data, offsets = binary_buffers(texts)
    anchors, starts, _ = _anchor_runs(data, offsets, min_bytes)
    hashes = anchors[starts].view(np.uint64)
    return Fingerprints(np.diff(np.searchsorted(starts, offsets)), hashes, hashes)


def _extract_long_fragments(min_bytes: int, shard: pa.RecordBatch) -> Columns:
    data, offsets = binary_buffers(shard["text"])
    anchors, starts, ends = _anchor_runs(data, offsets, min_bytes)
    is_candidate = flags_from_spans(shard["ranges"], np.searchsorted(starts, offsets))
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    run_hashes = anchors[starts].view(np.uint64) >> np.uint64(16)
    split_points = starts[
        group_start_mask(run_hashes)
        & (run_hashes % np.uint64(ANCHORS_PER_LONG_FRAGMENT) == 0)
    ]
    full_texts = shard.append_column("start", pa.repeat(0, len(shard)))
    return _build_fragments(
        full_texts,
        coverage_mask(starts, ends, len(data)),
        split_points,
        anchors,
        min_bytes,
    )


def _search_shard(min_bytes: int, next_pass: int, shard: pa.RecordBatch) -> Columns:
    """Return a shard's duplicate spans, plus fragments that may occur earlier in other shards."""
    data, offsets = binary_buffers(shard["content"])
    is_window_start = _window_start_mask(offsets, min_bytes)
    is_duplicate = _duplicate_window_mask(
        shard, data, offsets, is_window_start, min_bytes
    )
    starts, ends = find_runs(is_duplicate, offsets)
    duplicates = _to_document_spans(shard, offsets, starts, ends + min_bytes - 1) | {
        "content": pa.repeat(b"", len(starts)),
        "anchor": pa.nulls(len(starts), pa.int64()),
    }
    is_spread = shard["is_spread"].to_numpy(zero_copy_only=False)
    if not is_spread.any():
        return duplicates
    is_unresolved = (
        is_window_start & ~is_duplicate & np.repeat(is_spread, np.diff(offsets))
    )
    anchors, _ = _select_anchors(data, min_bytes, next_pass)
    next_fragments = _build_fragments(
        shard,
        is_unresolved,
        np.flatnonzero(group_start_mask(anchors)),
        anchors,
        min_bytes,
    )
    return {
        name: pa.concat_arrays([duplicates[name], next_fragments[name]])
        for name in duplicates
    }


def _duplicate_window_mask(
    shard: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    is_window_start: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Flag the start of each window that has an earlier match in this shard, by corpus order."""
    # Separate fragments with a byte that is invalid in UTF-8, so no run extends past a fragment.
    text = np.insert(data, offsets[1:], 0xFF)
    data_indices = np.where(is_window_start, np.arange(len(data), dtype=np.int32), -1)
    data_indices = np.insert(data_indices, offsets[1:], -1)
    suffix_array = induced_suffix_array(text)
    is_new_prefix = permuted_lcp(text, suffix_array) < min_bytes

    window_starts = data_indices.take(suffix_array)
    window_ranks = np.flatnonzero(window_starts >= 0)
    window_starts = window_starts[window_ranks]
    group_starts = np.flatnonzero(
        group_start_mask(
            np.cumsum(is_new_prefix.take(suffix_array), dtype=np.int32)[window_ranks]
        )
    )
    positions = (
        np.repeat(_corpus_positions(shard) - offsets[:-1], np.diff(offsets))[
            window_starts
        ]
        + window_starts
    )
    first_positions = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(positions)),
    )
    is_duplicate = np.zeros(len(data), dtype=bool)
    is_duplicate[window_starts] = positions > first_positions
    return is_duplicate


def _corpus_positions(shard: pa.RecordBatch) -> np.ndarray:
    """Return sort keys that put the first bytes of a shard's fragments in corpus order."""
    ids, hashes = (shard[name].to_numpy() for name in KEY)
    order = np.lexsort([hashes, ids])
    doc_ranks = np.empty(len(shard), dtype=np.int64)
    doc_ranks[order] = np.cumsum(group_start_mask(ids[order], hashes[order]))
    return doc_ranks << 32 | shard["start"].to_numpy()


def _build_fragments(
    shard: pa.RecordBatch,
    window_mask: np.ndarray,
    split_points: np.ndarray,
    anchors: np.ndarray,
    min_bytes: int,
) -> dict[str, pa.Array]:
    """Split runs of selected windows at ``split_points`` into rows keyed by their first anchor."""
    data, offsets = binary_buffers(shard[0])
    starts, ends = find_runs(window_mask, np.append(split_points, offsets))
    fragment_counts = -((starts - ends) // MAX_FRAGMENT_WINDOWS)
    starts = np.repeat(starts, fragment_counts) + MAX_FRAGMENT_WINDOWS * expand_ranges(
        0, fragment_counts
    )
    ends = np.minimum(np.repeat(ends, fragment_counts), starts + MAX_FRAGMENT_WINDOWS)
    lengths = ends - starts + min_bytes - 1
    return _to_document_spans(shard, offsets, starts, starts + lengths) | {
        "content": binary_array(
            lengths_to_offsets(lengths), data[expand_ranges(starts, lengths)]
        ),
        "anchor": pa.array(anchors[starts]),
    }


def _to_document_spans(
    shard: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Convert shard-relative byte spans to spans within their source documents."""
    row_indices = parent_indices_at(offsets, starts)
    shift = (shard["start"].to_numpy() - offsets[:-1])[row_indices]
    keys = {name: shard[name].take(row_indices) for name in KEY}
    return keys | {"start": pa.array(starts + shift), "end": pa.array(ends + shift)}


def _remove_spans(shard: pa.RecordBatch) -> Columns:
    data, offsets = binary_buffers(shard["text"])
    is_removed = flags_from_spans(shard["removed_spans"], offsets)
    cumulative_removed = np.searchsorted(np.flatnonzero(is_removed), offsets)
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": spans_from_flags(is_removed, offsets),
        "kept_bytes": binary_array(offsets - cumulative_removed, data[~is_removed]),
    }

"""Suffix arrays and longest common prefixes (LCP) for a single shard.

The text is an array of non-negative integers. A suffix sorts before any longer suffix that has
it as a prefix.
"""

import numpy as np

from tallyworks.llm.arrays import (
    duplicate_mask,
    lengths_to_offsets,
    group_start_mask,
    expand_ranges,
    find_runs,
)

# Marks a slot the current pass has yet to fill. Other empty slots hold 0, which induces nothing.
_PENDING = -1
# An induction pass processes at most 2 ** _STEP_BITS slots at a time.
_STEP_BITS = 15
_STEPS = np.arange(1 << _STEP_BITS, dtype=np.int32)


def induced_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009).

    Each suffix is classified as S-type (smaller than the next suffix) or L-type (larger). The
    substrings between leftmost S-type (LMS) positions are replaced by their ranks, giving a reduced
    text of at most half the length that is sorted recursively. Two linear passes then induce the
    order of the remaining suffixes from the LMS suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    order, is_new = _sort_lms_substrings(text, lms_starts)
    if not is_new.all():
        reduced_text = np.empty(len(lms_starts), dtype=np.int32)
        reduced_text[order] = np.cumsum(is_new, dtype=np.int32) - 1
        order = induced_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_starts.take(order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. All positions in a run of equal symbols share a type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    starts, ends = find_runs(text[:-1] == text[1:], [])
    is_s_type[expand_ranges(starts, ends - starts)] = np.repeat(
        is_s_type[ends], ends - starts
    )
    return is_s_type


def _sort_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the LMS substrings and a mask of where each new rank starts.

    LMS substrings are short, so packing their symbols into one integer key resolves most of them.
    A substring sorts after a longer one that has it as a prefix, unless it is the last in the text.
    """
    sentinel = int(text.max()) + 2
    symbols = (
        np.concatenate([text, [-1, sentinel - 1]], dtype=np.int32, casting="unsafe") + 1
    )
    order = np.arange(len(lms_starts))
    is_new = np.zeros(len(lms_starts), dtype=bool)
    lms_ends = np.append(lms_starts[1:], len(text))
    slots, depth = order.copy(), 0
    while len(slots):
        tied = order[slots]
        keys = np.cumsum(is_new[slots])
        pos = lms_starts[tied] + depth
        ends = lms_ends[tied]
        for _ in range((63 - int(keys[-1]).bit_length()) // sentinel.bit_length()):
            keys <<= sentinel.bit_length()
            keys |= np.maximum(
                symbols.take(pos, mode="clip"), (pos > ends) * np.int32(sentinel)
            )
            pos += 1
            depth += 1
        sort_idx = np.argsort(keys)
        order[slots], is_new[slots] = tied[sort_idx], group_start_mask(keys[sort_idx])
        slots = slots.compress(
            duplicate_mask(is_new[slots]) & (pos <= ends + 1)[sort_idx]
        )
    return order, is_new


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted LMS suffixes.

    Suffixes are bucketed by first symbol, with L-type before S-type within each bucket.
    """
    size, n_symbols = len(text), int(text.max()) + 1
    counts = np.bincount(2 * text.astype(np.int32) + is_s_type, minlength=2 * n_symbols)
    bucket_offsets = lengths_to_offsets(counts)[::2]
    s_type_slots = np.repeat(np.tile(np.int8([0, _PENDING]), n_symbols), counts)
    # The symbol preceding each suffix, bit-shifted. A pass skips suffixes where this is negative.
    prev = (
        np.roll(text, 1).astype(np.min_scalar_type(-n_symbols << _STEP_BITS + 1))
        << _STEP_BITS
    )
    prev[0] = -1
    prev_is_s_type = np.roll(is_s_type, 1).view(np.int8)

    order = (~s_type_slots).astype(np.int32)
    lms_counts = np.bincount(text.take(sorted_lms), minlength=n_symbols)
    order[expand_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = sorted_lms
    bucket_heads = bucket_offsets[:-1].copy()
    order[bucket_heads[text[-1]]] = size - 1
    bucket_heads[text[-1]] += 1
    _induce_pass(order, prev | -prev_is_s_type, bucket_heads)
    reversed_order = (order | s_type_slots)[::-1].copy()
    _induce_pass(reversed_order, prev | (prev_is_s_type - 1), size - bucket_offsets[1:])
    return reversed_order[::-1].copy()


def _induce_pass(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` and append each suffix's predecessor to the bucket of its first symbol.

    All slots before the first pending one are final, so they are processed in one vectorised step.
    """
    last_rank = np.empty(len(bucket_heads), dtype=np.int64)
    one_based_ranks = np.arange(1, len(_STEPS) + 1)
    pos, block_size = 0, len(_STEPS)
    while pos < len(order):
        block = order[pos : pos + block_size]
        min_idx = block.argmin()
        if block[min_idx] == _PENDING:
            block = block[:min_idx]
        pos += len(block)
        block_size = min(len(_STEPS), 4 * len(block) + 1024)

        keys = prev_symbols.take(block)
        keys |= _STEPS[: len(block)]
        keys = keys.compress(keys >= 0)
        keys.sort()
        keys = keys.astype(np.int64, copy=False)
        symbols = keys >> _STEP_BITS
        ranks = one_based_ranks[: len(keys)]
        last_rank[symbols] = ranks
        np.add.at(bucket_heads, symbols, 1)
        slots = bucket_heads[symbols] - last_rank[symbols] + _STEPS[: len(keys)]
        order[slots] = block[keys & (len(_STEPS) - 1)] - 1


def prefix_doubling_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    This suits word-level text, where two or three symbols distinguish nearly all suffixes.
    """
    size = len(text)
    order = np.empty(size, dtype=np.int32)
    rank = np.zeros(size + 1, dtype=np.int64)
    slots = suffixes = np.arange(size)
    keys, prefix_length = text, 1
    while len(slots):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_group_start = group_start_mask(keys[sort_idx])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(duplicate_mask(is_group_start))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size)]
        prefix_length *= 2
    return order


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    If both suffixes are preceded by the same symbol, the value is the previous position's minus 1.
    Only the remaining (irreducible) values are computed by direct comparison
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    if not size:
        return np.zeros(0, dtype=np.int32)
    prev_suffix = np.empty(size, dtype=np.int32)
    prev_suffix[order[1:]], prev_suffix[order[0]] = order[:-1], size
    prev_symbols = np.concatenate([text[:1], text])
    is_irreducible = (prev_symbols[:-1] != prev_symbols.take(prev_suffix)) | (
        prev_suffix == 0
    )
    is_irreducible[[0, order[0]]] = True
    starts = np.flatnonzero(is_irreducible)
    ends = np.zeros(size, dtype=np.int32)
    ends[starts] = starts + common_prefix_lengths(
        text, starts, prev_suffix[starts], size
    )
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length in symbols for each pair of suffixes, capped at ``limit``.

    Compares 64-bit words, reading more words per iteration as fewer pairs remain.
    """
    padded = np.concatenate([text.view(np.uint8), np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(text.nbytes + 1, "<u8", padded, strides=(1,))
    limits = (
        np.minimum(limit, len(text) - np.maximum(left, right)).astype(np.int64)
        * text.itemsize
    )
    left, right = (side.astype(np.int64) * text.itemsize for side in (left, right))

    def count_matching_bytes(diff: np.ndarray) -> np.ndarray:
        return np.bitwise_count((diff - np.uint64(1)) & ~diff) >> 3

    lcp_bytes = count_matching_bytes(uint64_view[left] ^ uint64_view[right]).astype(
        np.int64
    )
    pairs = np.flatnonzero((lcp_bytes == 8) & (limits > 8))
    n_words = 1
    while len(pairs):
        n_words = max(2, min(2 * n_words, len(_STEPS) // len(pairs)))
        offsets = np.minimum(
            lcp_bytes[pairs] + 8 * np.arange(n_words)[:, None], limits[pairs]
        )
        diffs = uint64_view[left[pairs] + offsets] ^ uint64_view[right[pairs] + offsets]
        prefix_matches = np.logical_and.accumulate(diffs == 0, axis=0)
        counts = count_matching_bytes(diffs)
        counts[1:] *= prefix_matches[:-1]
        lcp_bytes[pairs] += counts.sum(axis=0, dtype=np.int64)
        pairs = pairs[prefix_matches[-1] & (lcp_bytes[pairs] < limits[pairs])]
    return np.minimum(lcp_bytes, limits) // text.itemsize

"""Utilities for ragged arrays stored as a flat NumPy array of values plus list offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Zero-based, half-open [start, end) index ranges.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent list index for each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of group starts: the first entry and each one where any of ``keys`` changes."""
    is_group_start = np.ones(len(keys[0]), dtype=bool)
    is_group_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_group_start


def duplicate_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of entries in groups of two or more, given a :func:`group_start_mask`."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap."""
    max_ends = np.zeros(size + 1, dtype=np.int32)
    np.maximum.at(max_ends, starts, ends.astype(np.int32))
    return np.maximum.accumulate(max_ends[:size]) > np.arange(size, dtype=np.int32)


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split before each boundary."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def spans_from_flags(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each list's maximal runs of true values as :data:`SPANS_TYPE` spans."""
    starts, ends = find_runs(mask, offsets)
    base_offsets = offsets[parent_indices_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return list_array(np.searchsorted(starts, offsets), spans)


def flags_from_spans(
    spans: pa.ListArray, offsets: np.ndarray, end_padding: int = 0
) -> np.ndarray:
    """Convert :data:`SPANS_TYPE` spans to a flat mask, extending each by ``end_padding``.

    Null lists are treated as empty.
    """
    base_offsets = np.repeat(offsets[:-1], list_lengths(spans))
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return coverage_mask(
        base_offsets + starts, base_offsets + ends + end_padding, offsets[-1]
    )


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets of an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each list of numbers into a single binary value."""
    offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`binary_array` into flat values and offsets."""
    data, offsets = binary_buffers(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def rolling_hashes(values: np.ndarray, window_size: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2 ** 64, of each sliding window of values.

    ``base`` must be odd. The rolling update is vectorized as a difference of prefix sums.
    """
    num_windows = max(0, len(values) - window_size + 1)
    prefix_sums = np.full(len(values) + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[window_size:] - prefix_sums[:num_windows]
    hashes *= np.cumprod(np.full(num_windows, base, dtype=np.uint64))
    return hashes

"""Ragged array helpers for use within a task. Lists are stored as one flat array plus ``bounds`` (their offsets)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    num_elements = bounds[-1] - bounds[0]
    if num_elements > 8 * len(bounds):
        return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # For short lists, a cumulative count of the boundaries is faster than np.repeat.
    boundary_counts = np.bincount(bounds[1:] - bounds[0], minlength=num_elements + 1)[
        :-1
    ]
    return np.cumsum(boundary_counts, out=boundary_counts)


def segment_sums(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(lengths_to_bounds(counts).take(bounds))


def group_sums(
    counts: Sequence[np.ndarray], group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum each integer or boolean array by group, in a dtype wide enough to add eight such sums without overflow."""
    max_total = max(np.abs(values).sum(dtype=np.float64) for values in counts)
    sums = np.zeros(
        (len(counts), num_groups),
        np.int32 if 8 * max_total <= np.iinfo(np.int32).max else np.int64,
    )
    for row_sums, values in zip(sums, counts):
        selection = (
            np.flatnonzero(values != 0)
            if 4 * np.count_nonzero(values) < len(values)
            else slice(None)
        )
        np.add.at(row_sums, group_ids[selection], values[selection].astype(sums.dtype))
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sort_with_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.integer]:
    """Sort 64-bit hashes with their low bits replaced by their positions. Return the result and the position mask."""
    position_mask = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~position_mask
    packed |= np.arange(len(hashes), dtype=hashes.dtype)
    packed.sort()
    return packed, position_mask


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of 64-bit hashes and the bounds of each run of equal hashes in that order."""
    # Sorting with the positions packed into the low bits is much faster than argsort and leaves few entries to re-sort.
    order, position_mask = sort_with_positions(hashes)
    order &= position_mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    is_boundary = np.ones(len(hashes) + 1, bool)
    unsorted_prefixes = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~position_mask
    )
    if len(unsorted_prefixes):
        starts = np.searchsorted(sorted_hashes, unsorted_prefixes)
        indices = concat_ranges(
            starts,
            np.searchsorted(sorted_hashes, unsorted_prefixes | position_mask, "right")
            - starts,
        )
        sorted_indices = indices.take(
            np.argsort(sorted_hashes.take(indices), kind="stable")
        )
        order[indices], sorted_hashes[indices] = order.take(
            sorted_indices
        ), sorted_hashes.take(sorted_indices)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_boundary[1:-1])
    return order, np.flatnonzero(is_boundary)


def dense_ranks(order: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, given the output of ``group_hashes``."""
    ranks = np.empty_like(order)
    increments = np.zeros_like(order)
    increments[run_bounds[1:-1]] = 1
    ranks[order] = np.cumsum(increments, out=increments)
    return ranks


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct non-negative integers and their counts, downcasting if possible for a faster sort."""
    fits_uint32 = values.max(initial=0) <= np.iinfo(np.uint32).max
    distinct, counts = np.unique(
        values.astype(np.uint32) if fits_uint32 else values, return_counts=True
    )
    return distinct.astype(np.int64, copy=False), counts


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the bounds of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each list as one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def to_strings(utf8: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return to_binary(utf8, bounds).view(pa.string())


def substrings(
    utf8: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    return to_strings(
        utf8[concat_ranges(starts, ends - starts)], lengths_to_bounds(ends - starts)
    )

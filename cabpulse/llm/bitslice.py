"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are transposed into bit planes: each word holds one bit position for a block of 64 fingerprints.
Distances from a query to a block accumulate in 64 bit-sliced counters, stored as one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cabpulse.llm import ragged

_LANES = 64
_BLOCKS_PER_BATCH = 16_384
_PLANES_BETWEEN_CHECKS = 8
# Entry n has its lowest n bits set.
_LOW_LANE_MASKS = np.array(
    [(1 << num_lanes) - 1 for num_lanes in range(_LANES + 1)], np.uint64
)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of ``planes[bit, block]`` is bit ``bit`` of fingerprint ``64 * block + lane``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        ends > starts, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch_slice in ragged.batch_slices(block_counts, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(starts[batch_slice] - 1, block_counts[batch_slice])
        block_idx = ragged.concat_ranges(
            starts[batch_slice] // _LANES, block_counts[batch_slice]
        )
        start_lane, end_lane = (
            np.clip(bound[query_idx] - block_idx * _LANES, 0, _LANES)
            for bound in (starts, ends)
        )
        match_idx, lane_masks = _within_radius(
            planes,
            fingerprints[query_idx],
            block_idx,
            _LOW_LANE_MASKS[end_lane] & ~_LOW_LANE_MASKS[start_lane],
            radius,
        )
        row, lane = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, _LANES
            )
        )
        yield query_idx[match_idx][row], block_idx[match_idx][row] * _LANES + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's selected lanes. Return the indices and lane masks of the matches."""
    # Initialize the counters so that they overflow exactly when the distance exceeds the radius.
    num_digits = max(1, radius.bit_length())
    initial_count = (1 << num_digits) - 1 - radius
    counters = [
        np.full(len(block_idx), _LOW_LANE_MASKS[_LANES * (initial_count >> digit & 1)])
        for digit in range(num_digits)
    ]
    candidate_idx = np.arange(len(block_idx))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[plane][block_idx] ^ -(queries >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder sums two planes into the lowest counter digit and produces a single carry.
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidate_idx, queries, block_idx, lane_masks = (
                candidate_idx[active],
                queries[active],
                block_idx[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return candidate_idx, lane_masks

"""Compact lossless encodings of a task's arrays, for columns that Spark stores or shuffles in large volumes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from cabpulse.llm import ragged
from cabpulse.llm.words import EncodedWords

PACKED_COUNTS_SCHEMA = "usual binary, small binary, large array<bigint>"
PACKED_KEYS_SCHEMA = "low binary, high binary"

_UNUSUAL, _TOO_LARGE = 255, -128
_COMMON_WORDS = 128
_DELTA_DTYPE = np.dtype([("low", "V6"), ("high", "<u2")])


def select_count_dtype(*counts: np.ndarray) -> type:
    """Return a narrow integer dtype that can hold these counts and the sum of any eight of them."""
    max_abs = max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in counts
    )
    return next(
        (dtype for dtype in (np.int16, np.int32) if 8 * max_abs <= np.iinfo(dtype).max),
        np.int64,
    )


@dataclass(frozen=True)
class CountPacker:
    """Packs a count matrix that has one row per range in ``usual`` and one column per key.

    A key whose counts are all in range is encoded in one byte, so the ranges may have at most 255 combinations.
    Outlier keys take one extra byte per count, and the few counts that overflow that byte are stored at full width.
    """

    usual: tuple[range, ...]

    def pack(self, counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        """Encode counts as ``PACKED_COUNTS_SCHEMA`` columns, one row per segment of keys delimited by ``bounds``."""
        codes = np.zeros(counts.shape[1], np.uint8)
        in_range = np.ones(counts.shape[1], bool)
        for values, value_range in zip(counts, self.usual):
            codes = codes * len(value_range) + (values - value_range.start).astype(
                np.uint8
            )
            in_range &= (values >= value_range.start) & (values < value_range.stop)
        outlier_indices = np.flatnonzero(~in_range)
        codes[outlier_indices] = _UNUSUAL
        outliers = counts.take(outlier_indices, axis=1).T.ravel()
        outlier_bounds = np.searchsorted(outlier_indices, bounds) * len(counts)
        small_counts = outliers.astype(np.int8)
        overflow_indices = np.flatnonzero(np.abs(outliers) >= -_TOO_LARGE)
        small_counts[overflow_indices] = _TOO_LARGE
        return {
            "usual": ragged.to_binary(codes, bounds),
            "small": ragged.to_binary(small_counts, outlier_bounds),
            "large": ragged.to_lists(
                outliers[overflow_indices].astype(np.int64),
                np.searchsorted(overflow_indices, outlier_bounds),
            ),
        }

    def unpack(self, table: pa.Table) -> np.ndarray:
        codes, small_counts = (
            ragged.from_strings(table[name].combine_chunks())[0]
            for name in ("usual", "small")
        )
        large_counts = table["large"].combine_chunks().flatten().to_numpy()
        outliers = small_counts.view(np.int8).astype(select_count_dtype(large_counts))
        outliers[outliers == _TOO_LARGE] = large_counts
        counts = np.array([*product(*self.usual)], outliers.dtype).T.take(
            codes, axis=1, mode="clip"
        )
        outlier_indices = np.flatnonzero(codes == _UNUSUAL)
        for i, values in enumerate(counts):
            values[outlier_indices] = outliers[i :: len(counts)]
        return counts


def pack_keys(keys: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode keys as ``PACKED_KEYS_SCHEMA`` columns, one row per segment delimited by ``bounds``.

    Each segment must be non-empty and sorted in ascending order. The two high bytes of each delta are nearly always
    zero, so they are stored separately to compress better.
    """
    deltas = np.diff(keys, prepend=0)
    deltas[bounds[:-1]] = keys[bounds[:-1]]
    return {
        name: ragged.to_binary(deltas.view(_DELTA_DTYPE)[name].copy(), bounds)
        for name in _DELTA_DTYPE.names
    }


def unpack_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded keys of all rows and the bounds of each row's segment."""
    (low, _), (high, bounds) = (
        ragged.from_strings(table[name].combine_chunks()) for name in _DELTA_DTYPE.names
    )
    bounds //= _DELTA_DTYPE["high"].itemsize
    deltas = np.empty(bounds[-1], _DELTA_DTYPE)
    deltas["low"], deltas["high"] = low.view(_DELTA_DTYPE["low"]), high.view(
        _DELTA_DTYPE["high"]
    )
    prefix_sums = ragged.lengths_to_bounds(deltas.view(np.int64))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def from_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, lowest first, since bytes of equal significance are similar."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        pa.compress((numbers >> 8 * i).astype(np.uint8), "zstd", asbytes=True)
        for i in range(width)
    )
    return b"".join([np.array([len(numbers), width], "<i8").tobytes(), *planes])


def unpack_numbers(value: pa.BinaryScalar, dtype: type | None = np.int64) -> np.ndarray:
    """Decompress the output of ``from_numbers``. If ``dtype`` is None, use the narrowest unsigned type that fits."""
    packed = value.as_buffer()
    length, width = np.frombuffer(packed, "<i8", 2).tolist()
    planes = pa.decompress(packed[16:], length * width, "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(width, length)
    numbers = planes[-1].astype(dtype or np.min_scalar_type((1 << 8 * width) - 1))
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers


def pack_words(words: EncodedWords) -> pa.BinaryArray:
    """Compress dictionary-encoded words, assigning the lowest codes to the most frequent.

    Words that occur only once are stored last, in order of appearance, so they need no individual codes.
    """
    frequencies = np.bincount(words.codes)
    repeated = np.flatnonzero(frequencies > 1)
    singletons = words.codes[(frequencies == 1).take(words.codes)]
    repeated = repeated[np.argsort(-frequencies[repeated])]
    codes = np.zeros(len(frequencies), np.int64)
    codes[repeated] = 1 + np.arange(len(repeated))
    utf8, bounds = ragged.from_strings(
        words.distinct.take(np.append(repeated, singletons))
    )
    codes = codes[words.codes]
    # A common word takes one integer. Other words take an integer for their block of 256 codes, plus an offset byte.
    leading = np.minimum(codes, _COMMON_WORDS + (codes >> 8))
    trailing = codes[codes >= _COMMON_WORDS] & 255
    return pa.array(
        [
            *map(
                from_numbers,
                (utf8, np.diff(bounds), leading, trailing, np.diff(words.bounds)),
            )
        ]
    )


def unpack_distinct_words(packed: pa.BinaryArray) -> pa.StringArray:
    return ragged.to_strings(
        unpack_numbers(packed[0], np.uint8),
        ragged.lengths_to_bounds(unpack_numbers(packed[1], None)),
    )


def unpack_words(packed: pa.BinaryArray) -> EncodedWords:
    vocab, (leading, trailing, lengths) = unpack_distinct_words(packed), (
        unpack_numbers(value, None) for value in packed[2:]
    )
    rare_indices = np.flatnonzero(leading >= _COMMON_WORDS)
    singleton_indices = np.flatnonzero(leading == 0)
    codes = np.subtract(leading, 1, dtype=np.int32)
    block_ids = np.subtract(leading.take(rare_indices), _COMMON_WORDS, dtype=np.int32)
    codes[rare_indices] = (block_ids << 8 | trailing) - 1
    codes[singleton_indices] = np.arange(
        len(vocab) - len(singleton_indices), len(vocab), dtype=np.int32
    )
    return EncodedWords(
        vocab, codes.astype(np.int64), ragged.lengths_to_bounds(lengths)
    )

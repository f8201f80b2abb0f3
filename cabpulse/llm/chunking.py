"""Content-defined chunking: boundaries depend on the preceding bytes, so identical passages split the same way."""

from __future__ import annotations

from hashlib import blake2b, shake_128

import numpy as np
import pyarrow as pa

_HASH_WINDOW = 32
_MIN_CHUNK_BYTES = 64
# Gear hash lookup table: one fixed pseudorandom number per byte value.
_GEAR_TABLE = np.frombuffer(shake_128(b"gear").digest(4 * 256), "<u4")


def find_chunk_bounds(
    utf8: np.ndarray, text_bounds: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries of concatenated texts. A boundary may split a word, but never a character."""
    # Vectorize the rolling hash h = 2h + gear(byte) over all positions by repeatedly doubling the window.
    rolling_hash, width = _GEAR_TABLE.take(utf8), 1
    while width < _HASH_WINDOW:
        rolling_hash[width:] += rolling_hash[:-width] << width
        width *= 2
    cut_points = np.flatnonzero(rolling_hash[:-1] < (1 << 32) // mean_bytes) + 1
    text_starts = text_bounds[np.searchsorted(text_bounds, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= _MIN_CHUNK_BYTES)
        & (utf8[cut_points] & 0xC0 != 0x80)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _MIN_CHUNK_BYTES], text_bounds
    )


def hash_chunks(chunks: pa.Array) -> pa.BinaryArray:
    """Return the 128-bit BLAKE2b digest of each chunk."""
    contents = chunks.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [blake2b(content, digest_size=16).digest() for content in contents], pa.binary()
    )

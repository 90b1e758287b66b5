"""Compact bytes for sorted sets of large numbers and for their counts.

Sets are stored by Elias-Fano: the low 32 bits of each number plain, the rest
in unary as one bit string. Counts are mostly small, so their bytes are laid
out by place value and compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOW_BITS = np.uint64(32)


def pack_sorted(values: np.ndarray, base: int) -> tuple[bytes, bytes]:
    """High and low parts of ascending unsigned numbers, none below ``base << 32``."""
    place = (values >> LOW_BITS).astype(np.int64) - base + np.arange(len(values))
    ones = np.zeros(int(place[-1]) + 1 if len(place) else 0, np.uint8)
    ones[place] = 1
    return np.packbits(ones).tobytes(), values.astype(np.uint32).tobytes()


def unpack_sorted(high: bytes, low: bytes, base: int) -> np.ndarray:
    place = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
    rest = (place - np.arange(len(place)) + base).astype(np.uint64)
    return rest << LOW_BITS | np.frombuffer(low, np.uint32)


def pack_counts(counts: np.ndarray) -> bytes:
    planes = counts.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_counts(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(n)

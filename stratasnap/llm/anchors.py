"""Deal the fixed-length windows of texts out by content, so that equal windows meet.

The anchor of a window is its run of ``size`` bytes with the lowest hash, the
first of these if several are equal. It follows from the window's bytes
alone, so equal windows have equal anchors wherever they stand. Neighbouring
windows mostly share one anchor: together they are a piece, a string a little
longer than a window.
"""

from __future__ import annotations

import numpy as np

from stratasnap.llm.words import mix, run_hashes

_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0xD1342543DE82EF95)
_PLACE = np.uint64((1 << 31) - 1)  # texts of a block lie within 2 GB


def run_of_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, by doubling the runs' length."""
    runs, length = _CODES[data], 1
    whole, covered = None, 0
    while True:
        if size & length:
            if whole is None:
                whole, covered = runs, length
            else:
                n = len(data) - covered - length + 1
                whole = runs[:n] * _power(covered) + whole[length:length + n]
                covered += length
        if covered == size:
            return mix(whole)
        n = len(runs) - length
        runs = runs[:n] * _power(length) + runs[length:]
        length *= 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_FACTOR), exponent, 1 << 64))


def lowest_of_each_run(keys: np.ndarray, size: int) -> np.ndarray:
    """The minimum of ``keys[i:i + size]`` for each ``i``."""
    length = 1
    while 2 * length <= size:
        keys = np.minimum(keys[:-length], keys[length:])
        length *= 2
    return np.minimum(keys[:len(keys) - (size - length)], keys[size - length:])


def _keys(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)


def pieces(data: np.ndarray, offsets: np.ndarray, window: int, size: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of windows, anchor and content hash of each piece.

    Text ``d`` is ``data[offsets[d]:offsets[d + 1]]``. Every window that lies
    within one text belongs to exactly one piece.
    """
    long_texts = np.flatnonzero(np.diff(offsets) >= window)
    if not len(long_texts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = run_of_bytes(data, size)
    anchor = (lowest_of_each_run(_keys(hashes), window - size + 1) & _PLACE).astype(np.int32)
    step = np.zeros(len(anchor) + 1, np.int8)
    step[offsets[long_texts]] += 1
    step[offsets[long_texts + 1] - window + 1] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
    change = step != 0
    change[1:-1] |= anchor[1:] != anchor[:-1]
    change[-1] = True
    bounds = np.flatnonzero(change)
    kept = inside[bounds[:-1]]
    start, windows = bounds[:-1][kept], np.diff(bounds)[kept]
    return (start, windows, hashes[anchor[start]],
            run_hashes(data, start, start + windows + window - 1))


def sharing_a_side(data: np.ndarray, offsets: np.ndarray, window: int, size: int) -> np.ndarray:
    """Whether each of some different pieces can have a window that another one has too.

    A window reaches beyond its anchor by half of its other bytes at least, to
    the left or to the right. So pieces with a common window agree that far on
    one side.
    """
    if len(offsets) < 2:
        return np.zeros(0, bool)
    start, end, side = offsets[:-1], offsets[1:], (window - size) // 2
    lowest = lowest_of_each_run(_keys(run_of_bytes(data, size)), window - size + 1)
    anchor = (lowest[start] & _PLACE).astype(np.int64)
    longer = run_of_bytes(data, size + side)
    shared = np.zeros(len(start), bool)
    for first, inside in ((anchor - side, anchor - side >= start),
                          (anchor, anchor + size + side <= end)):
        own = np.flatnonzero(inside)
        _, group, count = np.unique(longer[first[own]], return_inverse=True, return_counts=True)
        shared[own] |= count[group] > 1
    return shared

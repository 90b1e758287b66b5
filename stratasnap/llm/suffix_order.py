"""Suffix order of many short strings at once, built column by column.

The Burrows-Wheeler transform (BWT) of a collection is the symbol before each
of its suffixes, the suffixes being sorted. It grows by one symbol of every
string in each round, from the strings' ends to their beginnings: sorting the
transform stably by symbol tells where the suffixes that are one symbol
longer belong. The length of the prefix that each suffix shares with the one
before it is kept alongside. Both columns are read and written anew from front
to back in each round.
"""

from __future__ import annotations

import numpy as np


def _longest_shared(lcp: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``min(lcp[before + 1:at + 1])`` of each pair of places, by one pass over ``lcp``."""
    # from the last range to the first, no symbols between two ranges are read
    order = np.argsort(-before)
    bounds = np.stack([before[order] + 1, at[order] + 1], axis=1).ravel()
    found = np.empty(len(at), lcp.dtype)
    found[order] = np.minimum.reduceat(np.append(lcp, 0).astype(lcp.dtype), bounds)[::2]
    return found


def collection_order(data: np.ndarray, start: np.ndarray, end: np.ndarray, most: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """BWT and shared prefix lengths of the strings ``data[start[i]:end[i]]``.

    Symbols are bytes plus one; 0 stands before a whole string. The bytes may
    be no higher than 0xFE, as in UTF-8. Prefix lengths are counted up to
    ``most``. The first suffixes are the empty ones, in the strings' order.
    """
    size, n = end - start, len(start)
    symbols = data.astype(np.uint8) + np.uint8(1)
    kind = np.uint8 if most < 256 else np.int32
    bwt = np.where(size > 0, symbols[np.maximum(end - 1, 0)], 0).astype(np.uint8)
    lcp = np.zeros(n, kind)
    latest, owner = np.arange(n), np.arange(n)
    for length in range(1, int(size.max(initial=0)) + 1):
        tails = np.argsort(bwt, kind="stable")[np.count_nonzero(bwt == 0):]
        is_latest = np.zeros(len(bwt), bool)
        is_latest[latest] = True
        new = np.flatnonzero(is_latest[tails])
        owner = owner[np.searchsorted(latest, tails[new])]
        latest = new + n

        is_new = np.zeros(n + len(tails) + 1, bool)
        is_new[latest] = True
        after = latest[~is_new[latest + 1]] + 1
        changed = np.concatenate([latest, after[after < n + len(tails)]]) - n
        changed = changed[changed > 0]
        changed = changed[bwt[tails[changed]] == bwt[tails[changed - 1]]]
        shared = np.minimum(_longest_shared(lcp, tails[changed - 1], tails[changed]), most - 1) + 1

        old = ~is_new[:-1]
        longer, kept = size[owner] > length, (bwt, lcp)
        bwt, lcp = np.zeros(len(old), np.uint8), np.zeros(len(old), kind)
        bwt[old], lcp[old] = kept
        bwt[latest[longer]] = symbols[end[owner[longer]] - 1 - length]
        lcp[after[after < len(old)]] = 0
        lcp[changed + n] = shared
    return bwt, lcp


def repeated_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray, window: int
                     ) -> np.ndarray:
    """Whether the ``window`` bytes at each byte of each string also begin elsewhere.

    One row for each string, one column for each place up to the last of the
    longest string.
    """
    size, n = end - start, len(start)
    places = max(0, int(size.max(initial=0)) - window + 1)
    found = np.zeros((n, places), bool)
    if not places:
        return found
    bwt, lcp = collection_order(data, start, end, window)
    equal = np.append(lcp, 0) >= window
    equal = equal[:-1] | equal[1:]
    order = np.argsort(bwt, kind="stable")
    longer = np.empty(len(bwt), np.int64)
    longer[order] = np.arange(len(bwt)) - np.count_nonzero(bwt == 0) + n
    at, own = np.arange(n), np.arange(n)
    for length in range(1, int(size.max()) + 1):
        left = size[own] >= length
        own = own[left]
        at = longer[at[left]]
        if length >= window:
            found[own, size[own] - length] = equal[at]
    return found

"""Split UTF-8 text into words and hash them, as whole numpy arrays.

A table of 256 byte classes says what a word is: class 0 separates, and a
word is a longest run of bytes of one other class. All bytes above 0x7F
belong to letters, so code points are never cut. Hashes have 64 bits and are
the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CHUNK = 1 << 17
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def byte_table(words: bytes | range | list[int], value: int = 1) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(words)] = value
    return table


#: Words are what stands between blanks, tabs and line ends.
BETWEEN_SPACES = 1 - byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all code points above 0x7F.
LETTERS_DIGITS = byte_table([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: As before, and runs of punctuation are words of their own.
LETTERS_OR_MARKS = np.where((BETWEEN_SPACES == 1) & (LETTERS_DIGITS == 0), 2,
                            LETTERS_DIGITS).astype(np.uint8)
#: What stands between line feeds.
LINES = 1 - byte_table(b"\n")
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


@dataclass
class Words:
    """Words of a block of texts: word ``i`` is ``data[start[i]:end[i]]``.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``doc`` repeats
    the text's index for each word.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                fold_case: bool = False) -> Words:
    """Words of the texts ``data[offsets[d]:offsets[d + 1]]``; ``fold_case`` lowers A-Z."""
    if fold_case:
        data = LOWER_CASE[data]
    kind = classes[data]
    cut = np.ones(len(data) + 1, bool)
    if len(data):
        np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    if len(data):
        is_word = kind[bounds[:-1]] > 0
        start, end = bounds[:-1][is_word], bounds[1:][is_word]
    else:
        start = end = np.zeros(0, np.int64)
    return Words(start, end, np.searchsorted(start, offsets), run_hashes(data, start, end))


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes: a polynomial of random byte codes, then mixed."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _CHUNK, "right")))
        size = int(end[j - 1] - base)
        powers, inverses = _power_tables(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base:base + size]] * powers[:size], out=sums[1:])
        out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * inverses[start[i:j] - base]
        i = j
    return mix(out)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size > _CHUNK:
        return _powers(_FACTOR, size + 1), _powers(_INVERSE, size + 1)
    for factor in (_FACTOR, _INVERSE):
        if factor not in _POWERS:
            _POWERS[factor] = _powers(factor, _CHUNK + 1)
    return _POWERS[_FACTOR], _POWERS[_INVERSE]


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of their first word."""
    size = len(words.hash)
    if size < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(size - n + 1, np.uint64)
    for k in range(n):
        total *= np.uint64(_FACTOR)
        total += words.hash[k:size - n + 1 + k]
    last = np.repeat(words.first[1:], words.counts)[:size - n + 1]
    at = np.flatnonzero(np.arange(size - n + 1) + n <= last)
    return mix(total[at]), at


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[d]:bounds[d + 1]]`` for each text ``d``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "biu"
                                           else np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]

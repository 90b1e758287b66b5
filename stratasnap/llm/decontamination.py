"""Find benchmark passages in documents with suffix arrays, and drop those documents.

Each block of documents gets a suffix array over its words: the positions
from which a benchmark passage can start at all (the first two words stand
together in the benchmark), sorted by the words that follow. Each benchmark
suffix is binary-searched in it. Its first ``width`` words, or a shorter
item as a whole, form its window; the range of equal suffixes holds every
place where the window occurs. Occurrences that follow each other both in the
document and in the item make up the longest passages that the two share.

Documents never move: only the benchmark travels, in parts of at most
``part_bytes`` of text, one pass over the documents for each part.

Null and empty texts have no words and no hits. An item without words has no
window. Passages of an item without an id count as hits, but name no item.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import LETTERS_DIGITS, Words, split_words

MATCHES = "array<struct<item_id: string, start: bigint, length: bigint>>"


class BenchmarkWindows:
    """The distinct windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: pa.Table, width: int):
        self.width = width
        data, offsets = texts.utf8_bytes(items.column("text").combine_chunks())
        words = split_words(data, offsets, LETTERS_DIGITS, fold_case=True)
        self.vocabulary = np.unique(words.hash)
        codes = self._codes(words.hash)
        self.size = len(self.vocabulary) + 2
        doc_end = np.repeat(words.first[1:], words.counts)
        place = np.arange(len(codes))
        short = np.repeat(words.counts < width, words.counts)
        start = np.flatnonzero((place + width <= doc_end)
                               | (short & (place == np.repeat(words.first[:-1], words.counts))))
        item = words.doc[start]
        length = np.minimum(width, doc_end[start] - start)
        keys = suffix_keys(codes, doc_end, start, width)
        self.pairs = np.unique(codes[start] * self.size
                               + np.where(length > 1, codes[np.minimum(start + 1, len(codes) - 1)],
                                          0)) if len(start) else np.zeros(0, np.int64)
        # windows of equal words are one window that may belong to several items
        order = np.lexsort((start, length, keys))
        keys, length, item = keys[order], length[order], item[order]
        self.item_place = (start - words.first[words.doc[start]])[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (length[1:] != length[:-1])
        self.low, self.length = keys[new], length[new]
        self.high = _next_keys(self.low, self.length, width)
        self.item, self.item_first = item, np.append(np.flatnonzero(new), len(item))
        self.item_ids = np.array(items.column("item_id").to_pylist() + [None], object)[:-1]

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """The word's place in the vocabulary, from 1; 0 for words the benchmark lacks."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows found in a block of documents, and the word each starts at."""
        none = np.zeros(0, np.int64)
        codes = self._codes(words.hash)
        known = np.flatnonzero(codes)
        if not len(known) or not len(self.low):
            return none, none
        doc_end = np.repeat(words.first[1:], words.counts)
        follows = np.where(known + 1 < doc_end[known],
                           codes[np.minimum(known + 1, len(codes) - 1)], 0)
        first = codes[known] * self.size
        suffixes = known[np.isin(first + follows, self.pairs) | np.isin(first, self.pairs)]
        keys = suffix_keys(codes, doc_end, suffixes, self.width)
        order = np.argsort(keys, kind="stable")
        array, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high)
        found = high - low
        window = np.repeat(np.arange(len(low)), found)
        rank = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        return window, array[low[window] + rank]

    def passages(self, words: Words) -> list[list[dict]]:
        """For each document, the longest passages it shares with each item."""
        out: list[list[dict]] = [[] for _ in words.counts]
        window, at = self.search(words)
        if not len(window):
            return out
        owners = self.item_first[window + 1] - self.item_first[window]
        which = np.repeat(np.arange(len(window)), owners)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(owners) - owners, owners)
        owner = self.item_first[window[which]] + rank
        item = self.item[owner]
        start, end = at[which], at[which] + self.length[window[which]]
        doc = words.doc[start]
        shift = start - self.item_place[owner]  # equal for words that run on in both texts
        order = np.lexsort((start, shift, item, doc))
        doc, item, start, end, shift = (x[order] for x in (doc, item, start, end, shift))
        new = np.ones(len(doc), bool)
        new[1:] = ((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1])
                   | (start[1:] > end[:-1]))
        first = np.flatnonzero(new)
        last = np.maximum.reduceat(end, first)
        for d, i, s, e in zip(doc[first], item[first], start[first], last, strict=True):
            out[d].append({"item_id": self.item_ids[i], "start": int(s - words.first[d]),
                           "length": int(e - s)})
        return out


def suffix_keys(codes: np.ndarray, end: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` codes from each start as bytes that sort like the codes.

    A key stops at the end of its text and at the first unknown word.
    """
    columns = np.zeros((len(start), width), ">u4")
    alive = np.ones(len(start), bool)
    for k in range(width):
        at = start + k
        alive &= at < end[start]
        code = np.where(alive, codes[np.minimum(at, len(codes) - 1)], 0)
        alive &= code > 0
        columns[:, k] = code
    return columns.view(f"S{4 * width}").ravel()


def _next_keys(low: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """The least keys above all those that begin with the words of ``low``."""
    if not len(low):
        return low
    columns = np.frombuffer(low.tobytes(), ">u4").reshape(-1, width).copy()
    columns[np.arange(len(low)), length - 1] += 1
    return columns.view(f"S{4 * width}").ravel()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = 10,
                  part_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``n_words`` and ``passages``: item, first word and length in words."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"),
                             F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    names = []
    for k in range(parts):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(part, width))
        names.append(f"__passages_{k}")
        docs = texts.map_texts(docs, text, f"n_words bigint, {names[-1]} {MATCHES}",
                               _search(shared))
    return docs.withColumn("passages", F.concat(*names)).drop(*names)


def _search(shared) -> Callable:
    def make():
        windows = shared.value

        def compute(column: pa.Array) -> list:
            words = split_words(*texts.utf8_bytes(column), LETTERS_DIGITS, fold_case=True)
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()),
                                       ("length", pa.int64())]))
            return [words.counts.astype(np.int64), pa.array(windows.passages(words), kind)]
        return compute
    return make


def covered_words(passages: Column) -> Column:
    """Number of words in at least one passage: overlaps count once."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(
        p["start"].alias("start"), (p["start"] + p["length"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("reach"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(spans, zero, lambda done, s: F.struct(
        F.greatest(done["reach"], s["end"]).alias("reach"),
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["reach"], s["start"])))
        .alias("n")), lambda done: done["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
                        ) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns only."""
    return texts.select_rows(docs, text, lambda rows, body: find_passages(
        rows, benchmark, body, **options).filter(F.size("passages") == 0))

"""Pack tokenised documents into fixed-length training sequences by harmonic classes.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: exactly ``k``
pieces of that class fill a sequence. So each task closes sequences on its
own, by counting, whatever the other tasks do. Documents are cut into full
sequences and a remainder, and the remainder so that its pieces nearly reach
the size ``capacity / k`` of their class: at most ``slack`` tokens for each
piece are lost.

What a task has left, less than one sequence for each class, is packed in a
second step: classes first, and the last few pieces wherever they fit, the
longest first. ``TASKS_TOGETHER`` tasks share one such step, so its input
stays small at any scale.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import BETWEEN_SPACES, byte_table, run_hashes

TASKS_TOGETHER = 64
CACHED_WORDS = 400_000
MARKS = byte_table(b".,;:!?#$%&*")
KINDS = (BETWEEN_SPACES + MARKS).astype(np.uint8)
PLAIN = byte_table([*range(48, 58), *range(65, 91), *range(97, 123)]).astype(bool)
PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACE = "sequence_id bigint, offset bigint"


class WordTokenizer:
    """Tokenise blocks of texts through a cache of words.

    For tokenizers that drop white space and never join text across it or
    across the border between ASCII letters or digits and punctuation.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # plain words may skip normalisation if it only lowers their case
        self.lowers = all(self._whole([w])[0] == [t.id for t in self.model.tokenize(w.lower())]
                          for w in ("Packing", "sequences", "OF", "Xqjz"))
        self._forget()

    def _forget(self) -> None:
        self.words, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        made: list[list[int]] = [[]] * len(words)
        others = []
        for i, word in enumerate(words):
            if self.lowers and word.isascii() and word.isalpha():
                made[i] = [t.id for t in self.model.tokenize(word.lower())]
            else:
                others.append(i)
        for i, ids in zip(others, self._whole([words[i] for i in others]), strict=True):
            made[i] = ids
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        self.ids = np.append(self.ids, np.fromiter((t for ids in made for t in ids), np.uint32,
                                                   int(sizes.sum())))
        at = np.append(self.at, np.arange(len(self.first) - 1, len(self.first) - 1 + len(words)))
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))
        known = np.append(self.words, hashes)
        order = np.argsort(known, kind="stable")
        self.words, self.at = known[order], at[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids begin."""
        data, offsets = texts.utf8_bytes(column)
        kind = KINDS[data]
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = (kind[1:] != kind[:-1]) & ((kind[1:] == 0) | (kind[:-1] == 0)
                                                   | PLAIN[data[1:]] | PLAIN[data[:-1]])
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        full = kind[bounds[:-1]] > 0 if len(data) else np.zeros(0, bool)
        start, end = bounds[:-1][full], bounds[1:][full]
        hashes, first_seen, word = np.unique(run_hashes(data, start, end), return_index=True,
                                             return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self._forget()
        near = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        new = self.words[near] != hashes if len(self.words) else np.ones(len(hashes), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[start[i]:end[i]].decode() for i in first_seen[new]])
        row = self.at[np.searchsorted(self.words, hashes)][word]
        size = self.first[row + 1] - self.first[row]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[row] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


@cache
def piece_lengths(rest: int, capacity: int, slack: int) -> tuple[int, ...]:
    """Cut fewer than ``capacity`` tokens into pieces that nearly fill their class."""
    out = []
    while rest:
        k = capacity // rest
        if capacity / k - rest <= slack:
            return (*out, rest)
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return tuple(out)


def fill_classes(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Close all sequences that can be closed: the pieces used, their sequence and offset."""
    per_sequence = capacity // lengths
    order = np.argsort(per_sequence, kind="stable")
    k = per_sequence[order]
    new = np.ones(len(k), bool)
    new[1:] = k[1:] != k[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(k)))
    rank = np.arange(len(k)) - np.repeat(first, size)
    used = rank < np.repeat(size // k[first] * k[first], size)
    order, rank, k = order[used], rank[used], k[used]
    opens = rank % k == 0
    sequence = np.cumsum(opens) - 1
    before = np.cumsum(lengths[order]) - lengths[order]
    return order, sequence, before - before[opens][sequence]


def fit_longest_first(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each piece, the longest first, into the first sequence with room for it."""
    filled: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        at = next((s for s, used in enumerate(filled) if used + n <= capacity), len(filled))
        if at == len(filled):
            filled.append(0)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += n
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         capacity: int = 2048, end_id: int = 1, slack: int = 8) -> DataFrame:
    """One row for each piece of a document: where it comes from and where it goes.

    Every document ends with ``end_id``; null and empty texts are that token
    alone. ``start`` counts the document's ids before the piece, ``offset``
    the sequence's. ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian 32-bit numbers. Repeated rows are packed as often as they
    come; null keys are kept.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, {PIECE}, {PLACE}, task int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, closed = WordTokenizer(tokenizer), TaskContext.get().partitionId(), 0
        left = None
        for batch in batches:
            for block in texts.text_blocks(batch, "text"):
                pieces = _cut(block, words, capacity, end_id, slack)
                pieces = pieces if left is None else pa.concat_tables([left, pieces])
                used, sequence, offset = fill_classes(pieces.column("length").to_numpy(), capacity)
                yield from _placed(pieces.take(used), (task << 32) + closed + sequence, offset,
                                   task)
                closed += int(sequence[-1]) + 1 if len(sequence) else 0
                rest = np.ones(len(pieces), bool)
                rest[used] = False
                left = pieces.filter(pa.array(rest)).combine_chunks()
        if left is not None:
            yield from _placed(left, None, None, task)

    def finish(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        base = (1 << 62) + (int(group.column("task")[0].as_py()) // TASKS_TOGETHER << 32)
        used, sequence, offset = fill_classes(lengths, capacity)
        rest = np.ones(len(group), bool)
        rest[used] = False
        last, last_offset = fit_longest_first(lengths[rest], capacity)
        last += int(sequence[-1]) + 1 if len(sequence) else 0
        order = np.concatenate([used, np.flatnonzero(rest)])
        return pa.Table.from_batches(list(_placed(
            group.take(order).drop_columns(["sequence_id", "offset", "task"]),
            base + np.concatenate([sequence, last]), np.concatenate([offset, last_offset]), 0)))

    pieces = texts.materialise(source.mapInArrow(run, schema))
    open_pieces = pieces.filter(F.col("sequence_id").isNull())
    finished = open_pieces.groupBy(F.floor(F.col("task") / TASKS_TOGETHER)).applyInArrow(
        finish, schema)
    return pieces.filter(F.col("sequence_id").isNotNull()).unionAll(finished).drop("task")


def _cut(block: pa.RecordBatch, words: WordTokenizer, capacity: int, end_id: int, slack: int
         ) -> pa.Table:
    ids, first = words.encode(block.column("text"))
    row, start, length, crc = [], [], [], []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
        full, rest = divmod(b - a + 1, capacity)
        at = 0
        for n in (capacity,) * full + piece_lengths(rest, capacity, slack):
            row.append(i)
            start.append(at)
            length.append(n)
            crc.append(zlib.crc32(own[4 * at:4 * (at + n)]))
            at += n
    return pa.table({"doc_id": block.column("doc_id").take(pa.array(row, pa.int64())),
                     "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                     "ids_crc32": pa.array(crc, pa.int64()),
                     "doc_tokens": pa.array((np.diff(first) + 1)[row], pa.int64())})


def _placed(pieces: pa.Table, sequence: np.ndarray | None, offset: np.ndarray | None, task: int
            ) -> Iterator[pa.RecordBatch]:
    n = len(pieces)
    none = pa.nulls(n, pa.int64())
    out = pieces.append_column("sequence_id", none if sequence is None else pa.array(sequence))
    out = out.append_column("offset", none if offset is None else pa.array(offset))
    out = out.append_column("task", pa.array(np.full(n, task, np.int32)))
    yield from out.combine_chunks().to_batches()

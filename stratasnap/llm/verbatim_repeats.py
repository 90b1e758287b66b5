"""Remove long passages that occur more than once in a corpus, down to the byte.

A byte goes if any string of ``length`` bytes that covers it also begins
somewhere else, in the same text or in another. What goes is found by suffix
order:

1. The windows of ``length`` bytes are dealt out by their anchors (see
   ``anchors``), so equal windows meet, and a piece of text whose anchor
   occurs nowhere else is done with.
2. Pieces are counted. All windows of a piece that occurs twice are repeated.
3. Where different pieces share an anchor, their suffix order is built column
   by column (see ``suffix_order``), for a bounded number of pieces at a time.
   Windows that share their whole length with a neighbour in that order are
   repeated.

An anchor that very many different pieces share, such as the end of a common
notice, is dealt out once more by longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stratasnap.llm import texts
from stratasnap.llm.anchors import pieces, sharing_a_side
from stratasnap.llm.suffix_order import repeated_windows

#: Bytes of an anchor, for windows of 200 bytes.
ANCHOR_BYTES = 80
#: Pieces whose suffix order is built at once; more under one anchor are dealt out again.
PIECES_AT_ONCE = 2000
#: Up to so many ids of texts are broadcast to pick their rows; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
PLACES = "array<struct<start:int,windows:int,anchor:bigint,piece:bigint>>"


def text_id(text: Column) -> Column:
    """Equal texts have equal ids; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _cut(length: int, size: int) -> Callable:
    def run(column: pa.Array) -> list:
        data, offsets = texts.utf8_bytes(column)
        start, windows, anchor, piece = pieces(data, offsets, length, size)
        first = np.searchsorted(start, offsets).astype(np.int32)
        own = np.searchsorted(offsets, start, "right") - 1
        rows = pa.StructArray.from_arrays(
            [pa.array((start - offsets[own]).astype(np.int32)), pa.array(windows.astype(np.int32)),
             pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
            names=["start", "windows", "anchor", "piece"])
        return [pa.ListArray.from_arrays(pa.array(first), rows)]
    return run


def repeated_starts(bodies: DataFrame, length: int, size: int) -> DataFrame:
    """Runs ``first`` to ``last`` of bytes of each ``id`` at which a repeated window begins.

    ``bodies`` holds ``id`` and ``body``; rows with one id have equal bodies,
    and each row counts as a text of its own.
    """
    places = texts.map_texts(bodies, "body", f"pieces {PLACES}", lambda: _cut(length, size),
                             ["id"]).select("id", F.inline("pieces"))
    shared = places.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("piece") < F.max("piece")).alias("mixed"))
    places = texts.materialise(places.join(shared.filter("n > 1").drop("n"), "anchor"))
    known = texts.materialise(places.groupBy("anchor", "piece").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"),
        F.min(F.struct("id", "start", "windows")).alias("one")))
    copies = known.filter("n > 1").select("piece", F.lit(0).alias("first"),
                                          (F.col("one.windows") - 1).alias("last"))
    mixed = known.filter("mixed").select("anchor", "piece", "n", "one.*")
    crowded = texts.materialise(mixed.groupBy("anchor").count()
                                .filter(F.col("count") > PIECES_AT_ONCE).select("anchor"))
    runs = copies.unionAll(_compared(bodies, mixed.join(crowded, "anchor", "left_anti"), length, size))
    if not crowded.isEmpty():
        again = _bodies_of(bodies, mixed.join(crowded, "anchor", "left_semi"), length)
        runs = runs.unionAll(repeated_starts(again.select(F.col("piece").alias("id"), "body"),
                                             length, (size + length + 1) // 2))
    return places.join(runs, "piece").select(
        "id", (F.col("start") + F.col("first")).alias("first"),
        (F.col("start") + F.col("last")).alias("last"))


def _ids(some: DataFrame, key: str) -> DataFrame:
    """Distinct ids, stored; marked for broadcast while they are few."""
    found = texts.materialise(some.select(key).distinct())
    return F.broadcast(found) if found.count() <= BROADCAST_IDS else found


def _bodies_of(bodies: DataFrame, some: DataFrame, length: int) -> DataFrame:
    """``piece``, ``anchor``, ``n`` and ``body`` of pieces given by one place of each."""
    listed = some.groupBy("id").agg(F.collect_list(
        F.struct("anchor", "piece", "n", "start", "windows")).alias("places"))
    part = F.expr(f"substring(body, start + 1, windows + {length - 1})")
    # texts without such a piece stay where they are
    own = bodies.join(_ids(some, "id"), "id", "left_semi")
    return (own.select("id", F.col("body").cast("binary").alias("body")).join(listed, "id")
            .select("body", F.inline("places")).withColumn("body", part)
            .groupBy("anchor", "piece", "n").agg(F.first("body").alias("body")))


def _bytes(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return texts.utf8_bytes(
        group.column("body").combine_chunks().cast(pa.large_binary()).view(pa.large_string()))


def _compared(bodies: DataFrame, mixed: DataFrame, length: int, size: int) -> DataFrame:
    """Runs of repeated windows in pieces that occur once but share their anchor."""
    shards = max(1, math.ceil(4 * mixed.count() / PIECES_AT_ONCE))

    def compare(group: pa.Table) -> pa.Table:
        # what only copies have in common is known already
        anchor, n = group.column("anchor").to_numpy(), group.column("n").to_numpy()
        group = group.filter(pa.array(np.isin(anchor, anchor[n == 1])))
        data, offsets = _bytes(group)
        group = group.filter(pa.array(sharing_a_side(data, offsets, length, size)))
        data, offsets = _bytes(group)
        found = repeated_windows(data, offsets[:-1], offsets[1:], length)
        found &= (group.column("n").to_numpy() == 1)[:, None]
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).view(np.int8), axis=1)
        (row, first), (_, after) = np.nonzero(edge > 0), np.nonzero(edge < 0)
        return pa.table({"piece": group.column("piece").to_numpy()[row],
                         "first": first.astype(np.int32), "last": (after - 1).astype(np.int32)})

    return (_bodies_of(bodies, mixed, length)
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
            .applyInArrow(compare, "piece bigint, first int, last int"))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200,
                   anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """``docs`` with the bytes left of each text and what was removed.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (maximal removed runs, as
    ``start`` and ``end`` in bytes) and ``kept`` (the remaining bytes, which may
    begin or end within a character). Columns of these names are replaced.
    Null counts as empty text, and texts under ``length`` bytes stay whole.
    Repeated rows are copies of each other, so their long texts go entirely.
    Which row comes first never matters.
    """
    named = docs.select(*[F.col(f"`{c}`") for c in docs.columns], text_id(docs[text]).alias("__id"),
                        F.coalesce(docs[text].cast("string"), F.lit("")).alias("__body"))
    runs = repeated_starts(named.select(F.col("__id").alias("id"), F.col("__body").alias("body")),
                           length, anchor_bytes)
    spans = texts.materialise(runs.groupBy(F.col("id").alias("__own")).agg(
        F.collect_set(F.struct("first", "last")).alias("__runs")))
    same = F.col("__id") == F.col("__own")
    ids = _ids(spans, "__own")
    whole = named.join(ids, same, "left_anti").withColumn(
        "__runs", F.lit(None).cast(spans.schema["__runs"].dataType))
    cut = named.join(ids, same, "left_semi").join(spans, same).drop("__own")
    return _without(whole.unionByName(cut), docs, length)


def _without(joined: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    new = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                      *StructType.fromDDL("spans array<struct<start:bigint,end:bigint>>"),
                      StructField("kept", BinaryType())])
    taken = set(new.names)
    names = [c for c in docs.columns if c.lower() not in taken]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.text_blocks(batch, "__body"):
                rows = [_removed(body, runs, length) for body, runs in zip(
                    block.column("__body").cast(pa.large_binary()),
                    block.column("__runs"), strict=True)]
                made = [pa.array(x, f) for x, f in zip(
                    zip(*rows, strict=True),
                    (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()),
                                                                ("end", pa.int64())])),
                     pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([block.column(c) for c in names] + made,
                                                 names=names + new.names)

    source = joined.select(*[F.col(f"`{c}`") for c in names], "__body", "__runs")
    return source.mapInArrow(cut, StructType([source.schema[c] for c in names] + list(new)))


def _removed(body: pa.Scalar, runs: pa.Scalar, length: int) -> tuple:
    data = body.as_py()
    if not runs.is_valid:
        return len(data), 0, [], data
    found = np.array(sorted((r["first"], r["last"] + length) for r in runs.as_py()), np.int64)
    reach = np.maximum.accumulate(found[:, 1])
    new = np.flatnonzero(np.append(True, found[1:, 0] > reach[:-1]))
    start, end = found[new, 0], reach[np.append(new[1:], len(found)) - 1]
    gaps = zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True)
    return (len(data), int((end - start).sum()),
            [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)],
            b"".join(data[a:b] for a, b in gaps))

"""Run numpy code over the text column of a DataFrame, in blocks of bounded size.

Spark hands each task Arrow batches of rows. ``map_texts`` cuts a batch into
blocks of at most ``block_bytes`` of text (one longer text is a block of its
own), so memory in a task follows the block, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stratasnap.session import checkpoint_dir

BLOCK_BYTES = 4 << 20


def text_blocks(batch: pa.RecordBatch, text: str, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold at most ``block_bytes`` of text each."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0)
                     .to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (with the end).

    Nulls count as empty texts.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def map_texts(df: DataFrame, text: str, fields: str,
              make: Callable[[], Callable[[pa.Array], list]], keep: list[str] | None = None,
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append columns computed from the text column, without a shuffle.

    ``make()`` runs once in each task and returns a function from a block of
    texts to one array for each field of ``fields`` (a DDL string). ``keep``
    names the input columns to return (all by default); input columns with
    the name of a new field are replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    names = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    body = text if text in names and df.schema[text].dataType == StringType() else "__text"
    source = df.select(*[F.col(f"`{c}`") for c in names],
                       *([] if body == text else [F.col(f"`{text}`").cast("string").alias(body)]))
    schema = StructType([source.schema[c] for c in names] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for block in text_blocks(batch, body, block_bytes):
                made = compute(block.column(body))
                yield pa.RecordBatch.from_arrays(
                    [block.column(c) for c in names] + [pa.array(x) for x in made],
                    names=names + new.names)

    return source.mapInArrow(run, schema)


def select_rows(docs: DataFrame, text: str, judge: Callable[[DataFrame, str], DataFrame]
                ) -> DataFrame:
    """The rows that ``judge`` leaves, with exactly the columns of ``docs``.

    ``judge`` gets the rows under neutral column names and the text column's
    name, so no column of ``docs`` can clash with those it adds.
    """
    hidden = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    left = judge(hidden, f"_{docs.columns.index(text)}")
    return left.select(*hidden.columns).toDF(*docs.columns)


def in_fold(key: Column | str, parts: int, fold: int) -> Column:
    """Whether the row's key, hashed as text by CRC-32, falls into one of ``parts`` folds.

    A null key counts as empty text, so it has a fold too.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str,
                    max_rows: int) -> DataFrame:
    """Documents with their 0/1 label: at most ``max_rows``, picked by a hash of the key.

    Only the picked keys and labels travel, so no text is shuffled. A key
    with several labels counts as 1 if one of them is 1.
    """
    picked = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("__key"))
              .agg(F.max(F.col(label).cast("int")).alias("__label"))
              .orderBy(F.xxhash64("__key"), "__key").limit(max_rows))
    return docs.join(F.broadcast(picked), docs[key] == F.col("__key"), "inner")


def gather(df: DataFrame, order: str) -> dict[str, list]:
    """Columns of a small result, ordered; Arrow's own memory is given back at once."""
    columns = df.toArrow().sort_by(order).to_pydict()
    pa.default_memory_pool().release_unused()
    return columns


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later jobs read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

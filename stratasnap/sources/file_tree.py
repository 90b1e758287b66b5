"""Read and write whole trees of small files, with every file that is there.

Spark's own file sources pass over names that begin with ``_`` or ``.`` and
over empty files, but an exported tree has such files, its manifest among
them. Here tasks list and read the folders themselves. Any file system that
Arrow can open will do: a shared folder, HDFS or an object store.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
#: Folders are opened up level by level until there are so many to deal out over tasks.
FOLDERS = 200
BATCH_BYTES = 8 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as path or URI, and its path there."""
    folder = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), folder.rstrip("/")) if folder.startswith("/") \
        else fs.FileSystem.from_uri(folder)


def _entries(store: fs.FileSystem, folder: str, recursive: bool) -> list[fs.FileInfo]:
    return store.get_file_info(fs.FileSelector(folder, recursive=recursive))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row for each file below ``root``, with its path relative to it.

    The tree is listed when rows are asked for, so store the rows if it may
    change meanwhile.
    """
    store, base = open_folder(root)
    whole, level = [], [base]
    shallow = []
    while level and len(level) < FOLDERS:
        shallow += level
        level = [e.path for folder in level for e in _entries(store, folder, recursive=False)
                 if e.type == fs.FileType.Directory]
    whole = [(folder, False) for folder in shallow] + [(folder, True) for folder in level]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = open_folder(root)
        rows, size = [], 0
        for batch in batches:
            for folder in batch.to_pylist():
                for entry in _entries(own, folder["folder"], folder["recursive"]):
                    if entry.type != fs.FileType.File:
                        continue
                    with own.open_input_stream(entry.path) as file:
                        content = file.read()
                    rows.append((posixpath.relpath(entry.path, base), entry.mtime, len(content),
                                 content))
                    size += len(content)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    folders = spark.createDataFrame(whole, "folder string, recursive boolean")
    return folders.repartition(min(len(whole), FOLDERS), "folder").mapInArrow(read, FILE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), (), ())
    kinds = (pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["path", "modification_time", "length", "content"])


def _place_below(base: str, path: str) -> str:
    if not path or path.startswith("/") or {"..", ".", ""} & set(path.split("/")):
        raise ValueError(f"path {path!r} leaves its folder")
    return f"{base}/{path}"


def write_tree(files: DataFrame, root: str) -> None:
    """Write ``content`` (bytes) of each row to its ``path`` below ``root``.

    A file appears under its name only when it is complete. Unfinished ones
    lie in a folder beside ``root``, which is removed at the end, so the tree
    holds nothing else, and a task that runs again does no harm.
    """
    store, base = open_folder(root)
    unfinished = f"{base}-unfinished-{uuid.uuid4().hex}"
    store.create_dir(base)
    store.create_dir(unfinished)

    def write(rows: Iterator[Row]) -> None:
        own, _ = open_folder(root)
        for row in rows:
            target = _place_below(base, row["path"])
            own.create_dir(posixpath.dirname(target))
            part = f"{unfinished}/{uuid.uuid4().hex}"
            with own.open_output_stream(part) as file:
                file.write(bytes(row["content"]))
            own.move(part, target)

    files.select("path", "content").foreachPartition(write)
    store.delete_dir(unfinished)


def read_files(places: DataFrame, root: str) -> DataFrame:
    """``places`` with the ``content`` of the file that ``place`` names below ``root``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(root)
        for batch in batches:
            for i, place in enumerate(batch.column("place").to_pylist()):
                with store.open_input_stream(_place_below(base, place)) as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content],
                                                 names=[*batch.schema.names, "content"])

    schema = places.withColumn("content", F.lit(None).cast("binary")).schema
    return places.mapInArrow(read, schema)

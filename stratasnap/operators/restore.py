"""Read exported data scripts back into typed rows, to prove that an export can be replayed.

The scripts hold one ``INSERT`` statement in each line, as text cells never
hold a raw line break. A value is a bare word or number, a quoted text, or
N-quoted texts and ``NCHAR(n)`` terms joined by plus signs. Telling quotes
inside a text from those around it takes a scan from the left, so lines are
split in Python, in Arrow batches; types are converted by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import CRLF
from .events import Logged, to_events

NAME = r"\[((?:[^\]]|\]\])*)\]"
INSERT = re.compile(rf"INSERT INTO ({NAME}(?:\.{NAME})?) \(({NAME}(?:, {NAME})*)\) VALUES \(")
TEXT = r"'([^']*(?:''[^']*)*)'"
TERM = re.compile(rf"N{TEXT}|NCHAR\((\d+)\)")
VALUE = re.compile(rf"{TEXT}|([^\s',()]+)")
#: Lines of a data script that hold no row.
OTHER_LINES = r"^$|^--|^SET (NOCOUNT|IDENTITY_INSERT) |^DELETE FROM \[|^GO$"


def split_insert(line: str) -> tuple[str, list[str], list[str | None]] | None:
    """Target, column names and cells of an ``INSERT`` line; None if it can't be read.

    Cells are the texts as stored, numbers and hexadecimal digits as written,
    and None for the word NULL.
    """
    head = INSERT.match(line)
    if not head:
        return None
    names = [n.replace("]]", "]") for n in re.findall(NAME, head[4])]
    cells, at = [], head.end()
    while True:
        term = TERM.match(line, at)
        if term:
            parts = []
            while term:
                parts.append(chr(int(term[2])) if term[2] else term[1].replace("''", "'"))
                at = term.end()
                term = TERM.match(line, at + 3) if line.startswith(" + ", at) else None
            cells.append("".join(parts))
        else:
            value = VALUE.match(line, at)
            if not value:
                return None
            plain = value[2]
            cells.append(value[1].replace("''", "'") if plain is None
                         else None if plain == "NULL" else plain)
            at = value.end()
        if line.startswith(", ", at):
            at += 2
        elif line[at:] == ");" and len(cells) == len(names):
            return head[1], names, cells
        else:
            return None


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [split_insert(line) or (None, None, None)
                 for line in batch.column("line").to_pylist()]
        target, names, cells = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("part_no"), batch.column("line_no"), batch.column("line"),
             pa.array(target, pa.string()), pa.array(names, pa.list_(pa.string())),
             pa.array(cells, pa.list_(pa.string()))],
            names=["part_no", "line_no", "line", "target", "names", "cells"])


def _typed(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return F.unhex(F.substring(cell, 3, 2_147_483_647))
    return cell.try_cast(dtype)


def restore_rows(scripts: DataFrame, schema: T.StructType) -> Logged:
    """The rows that ``scripts`` (``part_no``, ``content``) insert, with the types of ``schema``.

    Columns are found by name; those that the scripts lack are NULL. Lines that
    can't be read, and cells that don't fit their type, are reported as ERROR
    events, never passed over in silence.
    """
    lines = scripts.select("part_no", F.posexplode(F.split("content", CRLF)).alias("line_no", "line")) \
        .filter(~F.col("line").rlike(OTHER_LINES))
    found = lines.mapInArrow(_split_lines, "part_no int, line_no int, line string, target string, "
                                           "names array<string>, cells array<string>")
    read = found.filter("target IS NOT NULL")

    def cell(name: str) -> Column:
        place = F.array_position("names", name).cast("int")
        return F.when(place > 0, F.get("cells", place - 1))

    typed = {f.name: _typed(cell(f.name), f.dataType) for f in schema}
    place = F.concat(F.lit("part "), F.col("part_no").cast("string"), F.lit(", line "),
                     (F.col("line_no") + 1).cast("string"))
    unread = to_events(found.filter("target IS NULL"), "ERROR", None, F.concat(
        F.lit("Can't read "), place, F.lit(": "), F.substring("line", 1, 200)))
    misfits = F.array_compact(F.array(*[F.when(cell(n).isNotNull() & value.isNull(), F.lit(n))
                                        for n, value in typed.items()]))
    unfit = to_events(read.withColumn("misfits", misfits).filter(F.size("misfits") > 0), "ERROR", None,
                      F.concat(F.lit("Cells don't fit their type in "), place, F.lit(": "),
                               F.array_join("misfits", ", ")))
    return Logged(read.select(*[value.alias(n) for n, value in typed.items()]),
                  unread.unionByName(unfit))

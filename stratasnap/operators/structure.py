"""Read table structure back from exported scripts, to compare it with a database.

A ``CREATE TABLE`` statement is cut at the commas between its lines. Commas in
quotes, brackets and parentheses are no such cuts, since defaults and computed
columns hold whatever their authors wrote. That takes a scan from the left,
so scripts are read in Python, in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import Logged, to_events

NAME = r"\[([^\]]*(?:\]\][^\]]*)*)\]"
CREATE = re.compile(rf"^CREATE TABLE {NAME}\.{NAME}\r\n(?=\()", re.MULTILINE)
#: What a cut must not fall into, what changes the depth, and what never ends.
MARKS = re.compile(r"'[^']*(?:''[^']*)*'|\[[^\]]*(?:\]\][^\]]*)*\]|[(),'\[]")
COMPUTED = re.compile(r"AS (.*?)( PERSISTED(?: NOT NULL)?)?", re.DOTALL)
PLAIN = re.compile(
    rf"(?P<type>{NAME}(?:\.{NAME})?(?:\([^()]*\))?)"
    r"(?P<options>(?: SPARSE| GENERATED ALWAYS AS ROW (?:START|END)| HIDDEN| IDENTITY\([^()]*\)"
    r"| ROWGUIDCOL)*) (?P<null>NOT NULL|NULL)"
    rf"(?:(?: CONSTRAINT {NAME})? DEFAULT (?P<default>.*))?", re.DOTALL)
PRIMARY_KEY = re.compile(rf"(?:CONSTRAINT {NAME} )?PRIMARY KEY \w+ \(")
OTHER_LINES = re.compile(r"CONSTRAINT \[|UNIQUE |CHECK |PERIOD FOR ")
COLUMNS = pa.schema([
    ("database_name", pa.string()), ("schema_name", pa.string()), ("table_name", pa.string()),
    ("column_no", pa.int32()), ("column_name", pa.string()), ("type_text", pa.string()),
    ("is_nullable", pa.bool_()), ("is_identity", pa.bool_()), ("default_definition", pa.string()),
    ("computed_definition", pa.string()), ("key_no", pa.int32()), ("problem", pa.string())])
SPARK_COLUMNS = ("database_name string, schema_name string, table_name string, column_no int, "
                 "column_name string, type_text string, is_nullable boolean, is_identity boolean, "
                 "default_definition string, computed_definition string, key_no int, problem string")


def _plain_name(quoted: str) -> str:
    return quoted.replace("]]", "]")


def lines_of(text: str, at: int) -> list[str] | None:
    """The lines between the parentheses that open at ``at``; None if they don't balance."""
    depth, start, lines = 0, at + 1, []
    for mark in MARKS.finditer(text, at):
        if mark[0] == "(":
            depth += 1
        elif mark[0] in ("'", "["):
            return None
        elif mark[0] in (")", ","):
            depth -= mark[0] == ")"
            if depth == 0 or (depth == 1 and mark[0] == ","):
                lines.append(text[start:mark.start()].removeprefix("\r\n    "))
                start = mark.end()
            if depth == 0:
                return [*lines[:-1], lines[-1].removesuffix("\r\n")]
    return None


def read_columns(text: str) -> tuple[str, str, list[dict]] | None:
    """Schema, name and columns of the table that a script creates; None if it can't be read."""
    create = CREATE.search(text)
    lines = lines_of(text, create.end()) if create else None
    if not lines:
        return None
    columns, key = [], {}
    for line in lines:
        name = re.match(rf"{NAME} ", line)
        if name:
            rest = line[name.end():]
            computed = COMPUTED.fullmatch(rest) if rest.startswith("AS ") else None
            plain = None if computed else PLAIN.fullmatch(rest)
            if computed:
                columns.append({"computed_definition": computed[1], "is_identity": False,
                                "is_nullable": not (computed[2] or "").endswith("NOT NULL")})
            elif plain:
                columns.append({"type_text": plain["type"], "default_definition": plain["default"],
                                "is_identity": " IDENTITY(" in plain["options"],
                                "is_nullable": plain["null"] == "NULL"})
            else:
                return None
            columns[-1] |= {"column_name": _plain_name(name[1]), "column_no": len(columns)}
        elif PRIMARY_KEY.match(line):
            for found in re.finditer(rf"{NAME} (?:ASC|DESC)", line[PRIMARY_KEY.match(line).end():]):
                key.setdefault(_plain_name(found[1]).lower(), len(key) + 1)
        elif not OTHER_LINES.match(line):
            return None
    for column in columns:
        column["key_no"] = key.get(column["column_name"].lower())
    return _plain_name(create[1]), _plain_name(create[2]), columns


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for script in batch.to_pylist():
            found = read_columns(script["content"] or "")
            own = {"database_name": script["database_name"]}
            if found:
                rows += [own | {"schema_name": found[0], "table_name": found[1]} | c for c in found[2]]
            else:
                rows.append(own | {"problem": (script["content"] or "")[:200]})
        yield pa.RecordBatch.from_pylist(rows, schema=COLUMNS)


def restore_columns(scripts: DataFrame) -> Logged:
    """Every column that the table scripts (``database_name``, ``content``) declare.

    Scripts that can't be read are reported as ERROR events.
    """
    found = scripts.select("database_name", "content").mapInArrow(_read, SPARK_COLUMNS)
    events = to_events(found.filter("problem IS NOT NULL"), "ERROR", F.col("database_name"),
                       F.concat(F.lit("Can't read the table script that begins with: "), "problem"))
    return Logged(found.filter("problem IS NULL").drop("problem"), events)

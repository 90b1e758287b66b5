"""Replay levels and synonym chains against brute-force walks on small graphs."""

from functools import lru_cache

from stratasnap.operators import graph
from stratasnap.operators.harvest import Catalog

EDGES = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 4), (6, 4), (7, 7), (8, 9), (9, 10), (10, 8),
         (10, 11)]
NODES = list(range(1, 13))


def _catalog(spark):
    objs = spark.createDataFrame(
        [("d", n, "s", f"t{n}", "U") for n in NODES],
        "database_name string, object_id long, schema_name string, object_name string, "
        "object_type string")
    fks = spark.createDataFrame(
        [("d", a, "S", f"T{b}") for a, b in EDGES] + [("d", 1, "s", "missing")],
        "database_name string, parent_object_id long, ref_schema_name string, "
        "ref_table_name string")
    empty = spark.createDataFrame([], "database_name string, object_id long")
    return Catalog(objects=objs, columns=empty, indexes=empty, foreign_keys=fks, checks=empty,
                   properties=empty, parameters=empty, types=empty, sequences=empty,
                   synonyms=empty, schemas=empty)


def _brute():
    out = {n: {b for a, b in EDGES if a == n and b != n} for n in NODES}

    def reach(n):
        seen, todo = set(), list(out[n])
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo.extend(out[x])
        return seen
    cyc = {n for n in NODES if n in reach(n)}
    bad = {n for n in NODES if n in cyc or reach(n) & cyc}

    @lru_cache(None)
    def level(n):
        return 0 if not out[n] else 1 + max(level(m) for m in out[n])
    return {n: (None if n in bad else level(n), n in cyc) for n in NODES}


def test_levels_and_cycles(spark):
    got = {r.object_id: (r.level, r.in_cycle)
           for r in graph.object_dependency_levels(_catalog(spark)).collect()}
    assert got == _brute()


def test_synonym_chains(spark):
    syn = spark.createDataFrame([
        ("d", 1, "s", "a", "[s].[b]"), ("d", 2, "s", "b", "[s].[t]"),
        ("d", 3, "s", "c", "[s].[d]"), ("d", 4, "s", "d", "[s].[c]"),
        ("d", 5, "s", "e", "[x].[y].[z]"), ("d", 6, "s", "f", "[s].[nothing]"),
        ("d", 7, "s", "g", "[s].[a]"), ("d", 8, "s", "h", "[s].[c]"),
        ("d", 9, "s", "i]]j", "[s].[k]]l]")],
        "database_name string, object_id long, schema_name string, synonym_name string, "
        "base_object_name string")
    objs = spark.createDataFrame(
        [("d", i, "s", n, "SN") for i, n in [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"),
                                              (6, "f"), (7, "g"), (8, "h"), (9, "i]j")]]
        + [("d", 20, "S", "T", "U"), ("d", 21, "s", "k]l", "V")],
        "database_name string, object_id long, schema_name string, object_name string, "
        "object_type string")
    got = {r.object_id: (r.final_target, r.final_type, r.hops, r.cyclic)
           for r in graph.synonym_chain_resolution(syn, objs).collect()}
    assert got == {
        1: ("[s].[t]", "U", 2, False), 2: ("[s].[t]", "U", 1, False),
        3: (None, None, None, True), 4: (None, None, None, True),
        5: ("[x].[y].[z]", None, 1, False), 6: ("[s].[nothing]", None, 1, False),
        7: ("[s].[t]", "U", 3, False), 8: (None, None, None, True),
        9: ("[s].[k]]l]", "V", 1, False)}

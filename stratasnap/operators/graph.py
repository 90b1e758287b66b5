"""Graph jobs over the catalog: table replay levels and synonym chains.

Both run as a few rounds of joins on the driver loop; each round's state
is checkpointed to cut lineage. The loop runs per round, never per row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .harvest import OBJ_KEY, Catalog


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fk_edges(cat: Catalog) -> DataFrame:
    """Distinct (database_name, src, dst): table src references table dst (no self edges)."""
    tables = cat.objects.filter(F.col("object_type") == "U").select(
        "database_name", F.col("object_id").alias("dst"), F.lower("schema_name").alias("_s"),
        F.lower("object_name").alias("_t"))
    refs = cat.foreign_keys.select(
        "database_name", F.col("parent_object_id").alias("src"),
        F.lower("ref_schema_name").alias("_s"), F.lower("ref_table_name").alias("_t")).distinct()
    return refs.join(tables, ["database_name", "_s", "_t"]).select("database_name", "src", "dst") \
        .filter(F.col("src") != F.col("dst")).distinct()


def object_dependency_levels(cat: Catalog) -> DataFrame:
    """Replay level per table: 0 without references, else 1 + the deepest referenced level.

    Resolved level by level; tables on or behind a foreign-key cycle never
    resolve and get NULL. ``in_cycle`` marks tables that can reach
    themselves, found by expanding reachability among the unresolved ones.
    """
    nodes = cat.objects.filter(F.col("object_type") == "U").select(*OBJ_KEY).distinct()
    edges = _cut(fk_edges(cat).join(
        nodes.withColumnRenamed("object_id", "src"), ["database_name", "src"], "left_semi"))
    out_deg = edges.groupBy("database_name", F.col("src").alias("object_id")).agg(
        F.count(F.lit(1)).alias("_deg"))
    levels = _cut(nodes.join(out_deg, OBJ_KEY, "left_anti").withColumn("level", F.lit(0)))
    frontier = levels
    while frontier.limit(1).count():
        known = levels.select("database_name", F.col("object_id").alias("dst"), "level")
        agg = edges.join(known, ["database_name", "dst"]).groupBy(
            "database_name", F.col("src").alias("object_id")).agg(
            F.count(F.lit(1)).alias("_done"), F.max("level").alias("_max"))
        ready = agg.join(out_deg, OBJ_KEY).filter(F.col("_done") == F.col("_deg")) \
            .join(levels.select(*OBJ_KEY), OBJ_KEY, "left_anti") \
            .select(*OBJ_KEY, (F.col("_max") + 1).alias("level"))
        frontier = _cut(ready)
        levels = _cut(levels.unionByName(frontier))
    unresolved = nodes.join(levels.select(*OBJ_KEY), OBJ_KEY, "left_anti")
    sub = edges.join(unresolved.withColumnRenamed("object_id", "src"), ["database_name", "src"],
                     "left_semi").join(unresolved.withColumnRenamed("object_id", "dst"),
                                       ["database_name", "dst"], "left_semi")
    reach = _cut(sub)
    while True:
        step = reach.alias("a").join(
            sub.alias("b"), (F.col("a.database_name") == F.col("b.database_name"))
            & (F.col("a.dst") == F.col("b.src"))).select(
            F.col("a.database_name").alias("database_name"), F.col("a.src").alias("src"),
            F.col("b.dst").alias("dst"))
        grown = _cut(reach.unionByName(step).distinct())
        if grown.count() == reach.count():
            break
        reach = grown
    cyclic = reach.filter(F.col("src") == F.col("dst")).select(
        "database_name", F.col("src").alias("object_id")).distinct() \
        .withColumn("in_cycle", F.lit(True))
    return nodes.join(levels, OBJ_KEY, "left").join(cyclic, OBJ_KEY, "left").select(
        *OBJ_KEY, F.col("level").cast("int"),
        F.coalesce(F.col("in_cycle"), F.lit(False)).alias("in_cycle"))


TWO_PART = r"^\[((?:[^\]]|\]\])*)\]\.\[((?:[^\]]|\]\])*)\]$"


def synonym_chain_resolution(synonyms: DataFrame, objects: DataFrame) -> DataFrame:
    """Follow synonyms pointing at synonyms to the object finally reached.

    Pointer doubling: after round k every unfinished chain has advanced
    2**k synonyms, so ceil(log2(n)) + 1 rounds decide every chain; one
    still unfinished then revisits a synonym and is cyclic.
    """
    parsed = synonyms.select(
        *OBJ_KEY, "base_object_name",
        F.regexp_extract("base_object_name", TWO_PART, 1).alias("_s"),
        F.regexp_extract("base_object_name", TWO_PART, 2).alias("_n"),
        F.col("base_object_name").rlike(TWO_PART).alias("_two"))
    parsed = parsed.withColumns({"_s": F.lower(F.replace("_s", F.lit("]]"), F.lit("]"))),
                                 "_n": F.lower(F.replace("_n", F.lit("]]"), F.lit("]")))})
    objs = objects.select("database_name", F.col("object_id").alias("_tid"),
                          F.lower("schema_name").alias("_s"), F.lower("object_name").alias("_n"),
                          F.col("object_type").alias("_ttype")) \
        .dropDuplicates(["database_name", "_s", "_n"])
    target = parsed.join(objs, ["database_name", "_s", "_n"], "left").withColumn(
        "_tid", F.when(F.col("_two"), F.col("_tid"))).withColumn(
        "_ttype", F.when(F.col("_two"), F.col("_ttype")))
    syn_ids = synonyms.select("database_name", F.col("object_id").alias("_tid"),
                              F.lit(True).alias("_is_syn"))
    t = target.join(syn_ids, ["database_name", "_tid"], "left")
    state = _cut(t.select(
        *OBJ_KEY,
        F.when(F.col("_is_syn"), F.col("_tid")).alias("p"),
        F.lit(1).alias("h"),
        (~F.coalesce(F.col("_is_syn"), F.lit(False))).alias("done"),
        F.when(~F.coalesce(F.col("_is_syn"), F.lit(False)), F.col("base_object_name"))
        .alias("final_target"),
        F.when(~F.coalesce(F.col("_is_syn"), F.lit(False)), F.col("_ttype")).alias("final_type")))
    n = max(synonyms.count(), 1)
    rounds = int(math.ceil(math.log2(n + 1))) + 1
    for _ in range(rounds):
        nxt = state.select("database_name", F.col("object_id").alias("p"),
                           F.col("p").alias("p2"), F.col("h").alias("h2"),
                           F.col("done").alias("d2"), F.col("final_target").alias("ft2"),
                           F.col("final_type").alias("fy2"))
        j = state.join(nxt, ["database_name", "p"], "left")
        live = ~F.col("done")
        state = _cut(j.select(
            *OBJ_KEY,
            F.when(live, F.col("p2")).otherwise(F.col("p")).alias("p"),
            F.when(live, F.col("h") + F.col("h2")).otherwise(F.col("h")).alias("h"),
            F.when(live, F.col("d2")).otherwise(F.col("done")).alias("done"),
            F.when(live, F.col("ft2")).otherwise(F.col("final_target")).alias("final_target"),
            F.when(live, F.col("fy2")).otherwise(F.col("final_type")).alias("final_type")))
    return state.select(
        *OBJ_KEY, F.when(F.col("done"), F.col("final_target")).alias("final_target"),
        F.when(F.col("done"), F.col("final_type")).alias("final_type"),
        F.when(F.col("done"), F.col("h")).cast("int").alias("hops"),
        (~F.col("done")).alias("cyclic"))

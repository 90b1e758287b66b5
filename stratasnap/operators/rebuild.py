"""One order over everything exported, in which a database can be built from nothing.

Structure files are sorted by path, so replaying them in file order fails:
tables reference each other and temporal tables need their history table.
Here each statement gets a phase and a gapless position. Foreign keys leave
their table's file and follow all tables, so references may form cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import CRLF
from . import ddl
from .data import number_rows
from .events import Logged, to_events
from .harvest import Catalog

HISTORY_TABLE, TABLE, FOREIGN_KEY, TABLE_DATA = 4, 5, 6, 12
PHASES = {"Schema": 1, "TableType": 2, "AliasType": 2, "Sequence": 3, "Table": TABLE, "View": 7,
          "Function": 8, "StoredProcedure": 9, "Trigger": 10, "DatabaseTrigger": 10, "Synonym": 11}
FOREIGN_KEY_SECTION = 4


def rebuild_order(cat: Catalog, objects_all: DataFrame, online: DataFrame, scripts: DataFrame
                  ) -> Logged:
    """``database_name``, ``position``, ``phase`` and the statement with its object's names.

    ``online`` holds the databases and their base paths, ``scripts`` the data
    script parts of their tables. A database with anything that can't be
    rendered gives no rows and is reported as an ERROR, since half a
    database is worse than none.
    """
    key = ["database_name", "kind", "object_key"]
    paths = ddl.assign_paths(cat, objects_all, online).result.filter("relative_path IS NOT NULL")
    history = cat.objects.filter("temporal_type = 1").select(
        "database_name", F.lit("object").alias("kind"),
        F.col("object_id").cast("string").alias("object_key"), F.lit(True).alias("is_history"))
    phase = F.element_at(F.create_map(*[F.lit(x) for pair in PHASES.items() for x in pair]),
                         F.col("object_type"))
    found = ddl.all_statements(cat, objects_all).join(paths, key).join(history, key, "left")
    structure = found.select(
        "database_name",
        F.when((F.col("object_type") == "Table") & (F.col("section") == FOREIGN_KEY_SECTION),
               FOREIGN_KEY).when(F.col("is_history"), HISTORY_TABLE).otherwise(phase).alias("phase"),
        "object_type", "schema_name", "object_name", "section", "sort_key",
        F.lit(0).alias("part_no"), "stmt")
    names = online.select("database_name", F.lower("database_name").alias("_d"))
    contents = scripts.withColumn("_d", F.lower("database_name")).drop("database_name") \
        .join(names, "_d").select(
            "database_name", F.lit(TABLE_DATA).alias("phase"), F.lit("ConfigData").alias("object_type"),
            "schema_name", F.col("table_name").alias("object_name"), F.lit(0).alias("section"),
            F.lit("").alias("sort_key"), "part_no", F.col("body").alias("stmt"))
    order = ["database_name", "phase", "schema_name", "object_name", "object_type", "section",
             "sort_key", "part_no", "stmt"]
    numbered = number_rows(structure.unionByName(contents),
                           [F.col(c).asc_nulls_first() for c in order])

    lost = numbered.filter("stmt IS NULL").select(
        "database_name", F.concat_ws(" ", "object_type", "schema_name", "object_name").alias("what")) \
        .unionByName(ddl.incomplete_lines(cat).select(
            "database_name", F.concat(F.lit("object "), F.col("object_id").cast("string"))
            .alias("what")))
    failed = lost.join(online.select("database_name"), "database_name", "left_semi") \
        .groupBy("database_name").agg(F.count("*").alias("n"), F.min("what").alias("what"))
    starts = numbered.groupBy("database_name").agg(F.min("row_no").alias("start"))
    rows = numbered.join(starts.join(failed, "database_name", "left_anti"), "database_name")
    events = to_events(failed, "ERROR", F.col("database_name"), F.concat(
        F.lit("The database can't be rebuilt: "), F.col("n").cast("string"),
        F.lit(" parts can't be scripted, such as "), F.col("what"), F.lit(".")))
    return Logged(rows.select("database_name", (F.col("row_no") - F.col("start") + 1).alias("position"),
                              "phase", "object_type", "schema_name", "object_name", "stmt"), events)


def write_rebuild_scripts(statements: DataFrame, folder: str) -> None:
    """Write one script for each database, as text files to be replayed in the order of their names.

    Lines keep their ends, and every statement is followed by a GO line. A
    database's files lie in ``<folder>/database_name=<name>/``.
    """
    ends = F.when(F.col("phase") == TABLE_DATA, "").otherwise(CRLF + "GO" + CRLF)
    (statements.repartitionByRange("database_name", "position")
     .sortWithinPartitions("database_name", "position")
     .select("database_name", F.concat("stmt", ends).alias("value"))
     .write.partitionBy("database_name").option("lineSep", CRLF).text(folder))

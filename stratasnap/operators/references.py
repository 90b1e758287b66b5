"""Find keys, indexes and foreign keys whose scripts can't be replayed.

Their statements name columns and tables. Every name is looked up in the
catalog by one anti-join, whatever kind of thing it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .harvest import Catalog

OWNER = ["database_name", "object_id", "source", "source_id"]


def broken_references(cat: Catalog) -> DataFrame:
    """One row for each index or foreign key with a name that the catalog lacks.

    Names match ignoring case. ``missing_columns`` are its own columns,
    ``missing_ref_columns`` those of the table it references; each name
    comes once, in column order and as first spelled. If several tables have
    the referenced name, the one of exactly that spelling counts.
    """
    indexes = cat.indexes.select(
        "database_name", "object_id", F.lit("index").alias("source"),
        F.col("index_id").cast("bigint").alias("source_id"), F.col("index_name").alias("source_name"),
        F.col("object_id").alias("holder"), F.lit(False).alias("is_ref"),
        F.col("index_column_id").alias("place"), "column_name")
    tables = cat.objects.filter("object_type = 'U'").select(
        F.col("database_name").alias("_d"), F.lower("schema_name").alias("_s"),
        F.lower("object_name").alias("_t"), F.col("object_id").alias("ref_id"),
        F.struct("schema_name", "object_name").alias("spelled"))
    keys = cat.foreign_keys.withColumn("wanted", F.struct(
        F.col("ref_schema_name").alias("schema_name"), F.col("ref_table_name").alias("object_name")))
    named = keys.select("database_name", "foreign_key_id", "wanted").distinct()
    found = named.join(tables, (F.col("database_name") == F.col("_d"))
                       & (F.lower("wanted.schema_name") == F.col("_s"))
                       & (F.lower("wanted.object_name") == F.col("_t")), "left") \
        .groupBy("database_name", "foreign_key_id").agg(F.min_by("ref_id", F.struct(
            F.col("spelled") != F.col("wanted"), "ref_id")).alias("ref_id"))
    linked = keys.join(found, ["database_name", "foreign_key_id"]).select(
        "database_name", F.col("parent_object_id").alias("object_id"),
        F.lit("foreign_key").alias("source"), F.col("foreign_key_id").cast("bigint").alias("source_id"),
        F.col("foreign_key_name").alias("source_name"), "ref_id", F.col("column_ordinal").alias("place"),
        F.inline(F.array(
            F.struct(F.col("parent_object_id").alias("holder"), F.lit(False).alias("is_ref"),
                     F.col("parent_column_name").alias("column_name")),
            F.struct(F.col("ref_id").alias("holder"), F.lit(True).alias("is_ref"),
                     F.col("ref_column_name").alias("column_name")))))
    uses = indexes.unionByName(linked.drop("ref_id")).filter(
        "holder IS NOT NULL AND column_name IS NOT NULL")
    known = cat.columns.select("database_name", F.col("object_id").alias("holder"),
                               F.lower("column_name").alias("_name"))
    missing = uses.withColumn("_name", F.lower("column_name")) \
        .join(known, ["database_name", "holder", "_name"], "left_anti") \
        .groupBy(*OWNER, "source_name", "is_ref", "_name").agg(
            F.min(F.struct("place", "column_name")).alias("first")) \
        .groupBy(*OWNER, "source_name").agg(*[F.transform(F.sort_array(F.collect_list(
            F.when(F.col("is_ref") == side, F.col("first")))), lambda x: x["column_name"]).alias(name)
            for side, name in ((False, "missing_columns"), (True, "missing_ref_columns"))])
    targets = linked.groupBy(*OWNER, "source_name").agg(
        F.max(F.col("ref_id").isNotNull()).alias("ref_table_found"))
    empty = F.array().cast("array<string>")
    return missing.join(targets, [*OWNER, "source_name"], "full_outer").filter(
        "missing_columns IS NOT NULL OR NOT ref_table_found").select(
        "database_name", "object_id", "source", "source_id", "source_name",
        F.coalesce("missing_columns", empty).alias("missing_columns"), "ref_table_found",
        F.coalesce("missing_ref_columns", empty).alias("missing_ref_columns"))

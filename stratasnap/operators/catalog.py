"""Machine-readable catalog: nested records, catalog.jsonl and database.json.

Each child list (columns, key, foreign keys, parameters) is one grouped
aggregate keyed by ``(database_name, object_id)``; the records are left
joins on that key, so every join meets the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import CRLF, clean_file_name
from ..functions.types import column_type_text
from .harvest import OBJ_KEY, Catalog

RECORD_TYPES = {"U": ("Table", 0, "Tables/"), "V": ("View", 1, "Views/"),
                "P": ("StoredProcedure", 2, "StoredProcedures/"),
                "FN": ("ScalarFunction", 3, "Functions/"),
                "IF": ("InlineTableFunction", 3, "Functions/"),
                "TF": ("TableFunction", 3, "Functions/")}
DESCRIPTION = "MS_Description"


def _sorted_list(df: DataFrame, order: list[str], fields: list[Column], name: str
                 ) -> DataFrame:
    s = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                 F.struct(*fields).alias("v"))
    return df.groupBy(*OBJ_KEY).agg(
        F.transform(F.array_sort(F.collect_list(s)), lambda x: x["v"]).alias(name))


def _true_or_null(c: Column) -> Column:
    return F.when(c, F.lit(True))


def catalog_records(cat: Catalog, configured: DataFrame | None = None) -> DataFrame:
    """One nested record per table, view, procedure and function.

    ``configured`` lists ``(database_name, object_id)`` of tables with an
    active data export spec; their records name the data script file.
    """
    t = F.col("object_type")
    objs = cat.objects.filter(t.isin(*RECORD_TYPES))
    label = F.lit(None).cast("string")
    rank = F.lit(None).cast("int")
    folder = F.lit(None).cast("string")
    for k, (lab, r, f) in RECORD_TYPES.items():
        label = F.when(t == k, F.lit(lab)).otherwise(label)
        rank = F.when(t == k, F.lit(r)).otherwise(rank)
        folder = F.when(t == k, F.lit(f)).otherwise(folder)
    base_name = F.concat(F.col("schema_name"), F.lit("."), F.col("object_name"))
    objs = objs.select(*OBJ_KEY, "schema_name", "object_name", label.alias("type"),
                       rank.alias("type_rank"),
                       F.concat(folder, clean_file_name(base_name), F.lit(".sql")).alias("file"),
                       F.concat(F.lit("ConfigData/"), clean_file_name(base_name), F.lit(".sql"))
                       .alias("_cfg"))
    props = cat.properties.filter(F.col("property_name") == DESCRIPTION).select(
        "database_name", F.col("major_id").alias("object_id"), "minor_id", "property_value")
    obj_desc = props.filter(F.col("minor_id") == 0).groupBy(*OBJ_KEY).agg(
        F.min("property_value").alias("description"))
    col_desc = props.filter(F.col("minor_id") > 0).groupBy(
        *OBJ_KEY, F.col("minor_id").alias("column_id")).agg(
        F.min("property_value").alias("_cdesc"))
    cols = cat.columns.join(col_desc, OBJ_KEY + ["column_id"], "left")
    columns = _sorted_list(cols, ["column_id"], [
        F.col("column_name").alias("name"),
        column_type_text("type_name", "type_schema_name", "is_user_defined_type", "max_length",
                         "precision", "scale").alias("type"),
        F.col("is_nullable").alias("nullable"),
        _true_or_null(F.col("is_identity")).alias("identity"),
        F.when(F.col("is_computed"), F.col("computed_definition")).alias("computed"),
        F.col("default_definition").alias("default"),
        F.col("_cdesc").alias("description")], "columns")
    pk = cat.indexes.filter(F.col("is_primary_key") & (F.col("key_ordinal") > 0))
    primary = pk.groupBy(*OBJ_KEY).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("key_ordinal", "column_name"))),
        lambda x: x["column_name"]).alias("primaryKey"))
    fk = cat.foreign_keys.groupBy(
        "database_name", F.col("parent_object_id").alias("object_id"), "foreign_key_name",
        "ref_schema_name", "ref_table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_ordinal", "parent_column_name"))),
                    lambda x: x["parent_column_name"]).alias("_pc"),
        F.transform(F.array_sort(F.collect_list(F.struct("column_ordinal", "ref_column_name"))),
                    lambda x: x["ref_column_name"]).alias("_rc"))
    fks = _sorted_list(fk, ["foreign_key_name"], [
        F.col("foreign_key_name").alias("name"), F.col("_pc").alias("columns"),
        F.concat(F.col("ref_schema_name"), F.lit("."), F.col("ref_table_name"))
        .alias("referencedTable"), F.col("_rc").alias("referencedColumns")], "foreignKeys")
    params = _sorted_list(cat.parameters, ["parameter_id"], [
        F.col("parameter_name").alias("name"),
        column_type_text("type_name", "type_schema_name", "is_user_defined_type", "max_length",
                         "precision", "scale").alias("type"),
        _true_or_null(F.col("is_output")).alias("output")], "parameters")
    j = objs.join(obj_desc, OBJ_KEY, "left").join(columns, OBJ_KEY, "left") \
        .join(primary, OBJ_KEY, "left").join(fks, OBJ_KEY, "left").join(params, OBJ_KEY, "left")
    if configured is not None:
        j = j.join(configured.select(*OBJ_KEY).distinct().withColumn("_has_cfg", F.lit(True)),
                   OBJ_KEY, "left")
        cfg = F.when(F.col("_has_cfg") & (F.col("type") == "Table"), F.col("_cfg"))
    else:
        cfg = F.lit(None).cast("string")

    def nonempty(c: str) -> Column:
        return F.when(F.size(F.col(c)) > 0, F.col(c))

    record = F.struct(
        F.col("type"), F.col("schema_name").alias("schema"), F.col("object_name").alias("name"),
        F.col("file"), F.col("description"), cfg.alias("configData"),
        nonempty("columns").alias("columns"), nonempty("primaryKey").alias("primaryKey"),
        nonempty("foreignKeys").alias("foreignKeys"), nonempty("parameters").alias("parameters"))
    return j.select(*OBJ_KEY, "type", "type_rank", "schema_name", "object_name",
                    record.alias("record"))


def catalog_jsonl(records: DataFrame, targets: DataFrame) -> DataFrame:
    """One ``catalog.jsonl`` per database with records, lines in type, schema, name order."""
    lines = records.select(
        "database_name", "type_rank", F.lower("schema_name").alias("_sl"), "schema_name",
        F.lower("object_name").alias("_nl"), "object_name",
        F.to_json("record").alias("_line"))
    per_db = lines.groupBy("database_name").agg(F.array_sort(F.collect_list(F.struct(
        "type_rank", "_sl", "schema_name", "_nl", "object_name", "_line"))).alias("_rows"))
    j = per_db.join(targets.select("database_name", "base_path"), "database_name")
    content = F.array_join(F.transform("_rows", lambda r: F.concat(r["_line"], F.lit(CRLF))), "")
    return j.select(F.concat("base_path", F.lit("catalog.jsonl")).alias("relative_path"),
                    F.col("database_name").alias("scope"), F.lit("Catalog").alias("object_type"),
                    F.lit(None).cast("string").alias("schema_name"),
                    F.lit("catalog").alias("object_name"), content.alias("content"))


def render_database_info(databases: DataFrame, targets: DataFrame, server_label: str
                         ) -> DataFrame:
    """``database.json`` of every online target; NULL fields are left out."""
    online = targets.filter(F.col("availability") == "online")
    j = online.join(databases.select("database_name", "compatibility_level", "collation_name"),
                    "database_name")
    doc = F.to_json(F.struct(
        F.col("database_name").alias("database"), F.col("environment"),
        F.lit(server_label).alias("server"),
        F.col("compatibility_level").cast("int").alias("compatibilityLevel"),
        F.col("collation_name").alias("collation")))
    return j.select("database_name",
                    F.concat("base_path", F.lit("database.json")).alias("relative_path"),
                    F.concat(doc, F.lit(CRLF)).alias("content"))

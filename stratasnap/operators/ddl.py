"""DDL generation: statements per object, file paths and assembled files.

Module, default, check and filter text is opaque: copied, never parsed.
Every statement carries ``(database_name, kind, object_key, section,
sort_key)`` so files can be assembled by one grouped, ordered join; the
kind separates id spaces (objects, schemas, types).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    CRLF, batch_safe_literal, clean_file_name, header, n_literal, ordered_join, q, qq,
    trim_module,
)
from ..functions.types import column_type_text, system_type_text
from ..session import store, store_all
from .events import Logged, to_events
from .harvest import OBJ_KEY, Catalog

MODULE_TYPES = ("V", "P", "FN", "IF", "TF", "TR", "DT")
UNREADABLE = "-- Definition not readable (encrypted or no permission to view it)."
LEVEL1_TYPE = {"U": "TABLE", "V": "VIEW", "P": "PROCEDURE", "FN": "FUNCTION", "IF": "FUNCTION",
               "TF": "FUNCTION"}
ACTIONS = {"CASCADE": "CASCADE", "SET_NULL": "SET NULL", "SET_DEFAULT": "SET DEFAULT"}

FOLDERS = {"U": ("Tables/", "Table"), "V": ("Views/", "View"),
           "P": ("StoredProcedures/", "StoredProcedure"), "FN": ("Functions/", "Function"),
           "IF": ("Functions/", "Function"), "TF": ("Functions/", "Function")}


def _names(cat: Catalog) -> DataFrame:
    return cat.objects.select(*OBJ_KEY, "schema_name", "object_name", "object_type")


def _parents(objects_all: DataFrame) -> DataFrame:
    """Lookup of any object's schema and name, to resolve trigger and check parents."""
    return objects_all.select(
        "database_name", F.col("object_id").alias("parent_object_id"),
        F.col("schema_name").alias("parent_schema"), F.col("object_name").alias("parent_name"),
        F.col("object_type").alias("parent_type"),
    ).dropDuplicates(["database_name", "parent_object_id"])


def _when_true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _rendered_once(render: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Read what ``store_rendered`` has stored for this function, if it has."""
    @wraps(render)
    def read_or_render(cat: Catalog, *others: DataFrame) -> DataFrame:
        stored = (cat.rendered or {}).get(render.__name__)
        return render(cat, *others) if stored is None else stored
    return read_or_render


@_rendered_once
def render_column_defs(cat: Catalog) -> DataFrame:
    """Definition line of every column of user tables and table types."""
    owners = cat.objects.filter(F.col("object_type") == "U").select(*OBJ_KEY).unionByName(
        cat.types.filter("is_table_type").select(
            "database_name", F.col("table_object_id").alias("object_id")))
    cols = cat.columns.join(owners.hint("shuffle_hash"), OBJ_KEY, "left_semi")
    nullability = F.when(F.col("is_nullable"), F.lit(" NULL")).otherwise(F.lit(" NOT NULL"))
    default = F.when(
        F.col("default_definition").isNotNull(),
        F.concat(
            F.when(~_when_true("default_is_system_named") & F.col("default_name").isNotNull(),
                   F.concat(F.lit(" CONSTRAINT "), q("default_name"))).otherwise(F.lit("")),
            F.lit(" DEFAULT "), F.col("default_definition"))).otherwise(F.lit(""))
    computed = F.concat(
        F.lit("AS "), F.col("computed_definition"),
        F.when(_when_true("is_persisted"),
               F.concat(F.lit(" PERSISTED"),
                        F.when(~F.col("is_nullable"), F.lit(" NOT NULL")).otherwise(F.lit(""))))
        .otherwise(F.lit("")))
    plain = F.concat(
        column_type_text("type_name", "type_schema_name", "is_user_defined_type", "max_length",
                         "precision", "scale"),
        F.when(F.col("is_sparse"), F.lit(" SPARSE")).otherwise(F.lit("")),
        F.when(F.col("generated_always_type") == 1, F.lit(" GENERATED ALWAYS AS ROW START"))
        .when(F.col("generated_always_type") == 2, F.lit(" GENERATED ALWAYS AS ROW END"))
        .otherwise(F.lit("")),
        F.when(F.col("is_hidden"), F.lit(" HIDDEN")).otherwise(F.lit("")),
        F.when(F.col("is_identity"), F.concat(F.lit(" IDENTITY("), F.col("seed_value"),
                                               F.lit(","), F.col("increment_value"), F.lit(")")))
        .otherwise(F.lit("")),
        F.when(F.col("is_rowguidcol"), F.lit(" ROWGUIDCOL")).otherwise(F.lit("")),
        nullability, default)
    line = F.concat(q("column_name"), F.lit(" "),
                    F.when(F.col("is_computed"), computed).otherwise(plain))
    return cols.select("database_name", "object_id", "column_id", line.alias("line"))


def render_periods(cat: Catalog) -> DataFrame:
    """``PERIOD FOR SYSTEM_TIME`` of system-versioned tables having both period columns."""
    tables = cat.objects.filter((F.col("object_type") == "U") & (F.col("temporal_type") == 2)) \
        .select(*OBJ_KEY)
    gen = cat.columns.filter(F.col("generated_always_type").isin(1, 2)).groupBy(*OBJ_KEY).agg(
        F.min(F.when(F.col("generated_always_type") == 1, F.col("column_name"))).alias("_s"),
        F.min(F.when(F.col("generated_always_type") == 2, F.col("column_name"))).alias("_e"))
    return tables.join(gen, OBJ_KEY).filter(F.col("_s").isNotNull() & F.col("_e").isNotNull()) \
        .select(*OBJ_KEY, F.concat(F.lit("PERIOD FOR SYSTEM_TIME ("), q("_s"), F.lit(", "),
                                   q("_e"), F.lit(")")).alias("line"))


def _key_list(is_key: Column, order: Column, text: Column) -> Column:
    return ordered_join(F.when(is_key, text), [order], ", ")


@_rendered_once
def render_key_constraints(cat: Catalog) -> DataFrame:
    """Primary key and unique constraint lines of tables and table types."""
    owners = cat.objects.filter(F.col("object_type").isin("U", "TT")).select(*OBJ_KEY)
    idx = cat.indexes.filter(F.col("is_primary_key") | F.col("is_unique_constraint")) \
        .join(owners, OBJ_KEY, "left_semi")
    col_text = F.concat(q("column_name"), F.when(F.col("is_descending"), F.lit(" DESC"))
                        .otherwise(F.lit(" ASC")))
    g = idx.groupBy(*OBJ_KEY, "index_id", "index_name", "index_type", "is_primary_key",
                    "is_system_named", "ignore_dup_key").agg(
        _key_list(F.col("key_ordinal") > 0, F.col("key_ordinal"), col_text).alias("_keys"))
    line = F.concat(
        F.when(_when_true("is_system_named"), F.lit(""))
        .otherwise(F.concat(F.lit("CONSTRAINT "), q("index_name"), F.lit(" "))),
        F.when(F.col("is_primary_key"), F.lit("PRIMARY KEY ")).otherwise(F.lit("UNIQUE ")),
        F.when(F.col("index_type") == 1, F.lit("CLUSTERED")).otherwise(F.lit("NONCLUSTERED")),
        F.lit(" ("), F.col("_keys"), F.lit(")"),
        F.when(F.col("ignore_dup_key"), F.lit(" WITH (IGNORE_DUP_KEY = ON)")).otherwise(F.lit("")))
    return g.select(*OBJ_KEY, "index_id",
                    F.when(F.col("is_primary_key"), 0).otherwise(1).alias("sort_rank"),
                    "index_name", line.alias("line"))


@_rendered_once
def render_checks(cat: Catalog) -> DataFrame:
    """Inline CHECK lines, and NOCHECK statements for disabled user-named checks."""
    parents = _names(cat).withColumnRenamed("object_id", "parent_object_id")
    j = cat.checks.join(parents, ["database_name", "parent_object_id"], "left")
    line = F.concat(
        F.when(_when_true("is_system_named"), F.lit(""))
        .otherwise(F.concat(F.lit("CONSTRAINT "), q("constraint_name"), F.lit(" "))),
        F.lit("CHECK "), F.col("definition"))
    nocheck = F.when(
        _when_true("is_disabled") & ~_when_true("is_system_named") & (F.col("object_type") == "U"),
        F.concat(F.lit("ALTER TABLE "), q("schema_name"), F.lit("."), q("object_name"),
                 F.lit(" NOCHECK CONSTRAINT "), q("constraint_name")))
    return j.select("database_name", "constraint_id", "parent_object_id", "constraint_name",
                    line.alias("line"), nocheck.alias("nocheck_stmt"))


@_rendered_once
def table_bodies(cat: Catalog) -> DataFrame:
    """``(database_name, object_id, body)`` of tables and table types with body lines."""
    cols = render_column_defs(cat).select(
        *OBJ_KEY, F.lit(0).alias("s"), F.col("column_id").alias("k1"),
        F.lit("").alias("k2"), "line")
    periods = render_periods(cat).select(*OBJ_KEY, F.lit(1).alias("s"), F.lit(0).alias("k1"),
                                         F.lit("").alias("k2"), "line")
    keys = render_key_constraints(cat).select(
        *OBJ_KEY, F.lit(2).alias("s"), F.col("sort_rank").alias("k1"),
        F.coalesce(F.col("index_name"), F.lit("")).alias("k2"), "line")
    checks = render_checks(cat).select(
        "database_name", F.col("parent_object_id").alias("object_id"), F.lit(3).alias("s"),
        F.lit(0).alias("k1"), F.coalesce(F.col("constraint_name"), F.lit("")).alias("k2"),
        "line")
    # Dealt out anew by object id alone: each kind of line is sorted and joined in tasks of
    # its own, where an equal partitioning would join all kinds into the same tasks.
    dealt = [kind.filter(F.col("line").isNotNull()).repartition(cat.parts, "object_id")
             for kind in (cols, periods, keys, checks)]
    body = reduce(DataFrame.unionByName, dealt).groupBy(*OBJ_KEY).agg(
        ordered_join(F.concat(F.lit("    "), F.col("line")),
                     [F.col("s"), F.col("k1"), F.col("k2")], "," + CRLF).alias("_lines"))
    return body.select(*OBJ_KEY, F.concat(F.lit("(" + CRLF), F.col("_lines"),
                                          F.lit(CRLF + ")")).alias("body"))


def _ansi(c: str) -> Column:
    return F.when(F.col(c) == F.lit(False), F.lit("SET ANSI_NULLS OFF")) \
        .otherwise(F.lit("SET ANSI_NULLS ON"))


def _qi(c: str) -> Column:
    return F.when(F.col(c) == F.lit(False), F.lit("SET QUOTED_IDENTIFIER OFF")) \
        .otherwise(F.lit("SET QUOTED_IDENTIFIER ON"))


def render_tables(cat: Catalog) -> DataFrame:
    """``CREATE TABLE`` with its body and system-versioning clause."""
    tables = cat.objects.filter(F.col("object_type") == "U")
    j = tables.join(table_bodies(cat), OBJ_KEY)
    versioning = F.when(
        (F.col("temporal_type") == 2) & F.col("history_table_name").isNotNull(),
        F.concat(F.lit(CRLF + "WITH (SYSTEM_VERSIONING = ON (HISTORY_TABLE = "),
                 q("history_schema_name"), F.lit("."), q("history_table_name"), F.lit("))")))
    create = F.concat(F.lit("CREATE TABLE "), q("schema_name"), F.lit("."), q("object_name"),
                      F.lit(CRLF), F.col("body"), F.coalesce(versioning, F.lit("")))
    return j.select(*OBJ_KEY, _ansi("uses_ansi_nulls").alias("ansi_stmt"),
                    create.alias("create_stmt"))


@_rendered_once
def render_indexes(cat: Catalog) -> DataFrame:
    """``CREATE INDEX`` for non-constraint indexes of tables and views."""
    owners = _names(cat).filter(F.col("object_type").isin("U", "V"))
    idx = cat.indexes.filter(~F.col("is_primary_key") & ~F.col("is_unique_constraint")) \
        .join(owners.select(*OBJ_KEY), OBJ_KEY, "left_semi")
    key_text = F.concat(q("column_name"), F.when(F.col("is_descending"), F.lit(" DESC"))
                        .otherwise(F.lit(" ASC")))
    g = idx.groupBy(*OBJ_KEY, "index_id", "index_name", "index_type", "is_unique",
                    "filter_definition", "ignore_dup_key").agg(
        _key_list(F.col("key_ordinal") > 0, F.col("key_ordinal"), key_text).alias("_keys"),
        _key_list(_when_true("is_included"), F.col("index_column_id"), q("column_name"))
        .alias("_incl"),
        _key_list(F.col("column_name").isNotNull(), F.col("index_column_id"), q("column_name"))
        .alias("_all"))
    j = g.join(owners, OBJ_KEY)
    table = F.concat(q("schema_name"), F.lit("."), q("object_name"))
    rowstore = F.concat(
        F.lit("CREATE "), F.when(F.col("is_unique"), F.lit("UNIQUE ")).otherwise(F.lit("")),
        F.when(F.col("index_type") == 1, F.lit("CLUSTERED")).otherwise(F.lit("NONCLUSTERED")),
        F.lit(" INDEX "), q("index_name"), F.lit(" ON "), table, F.lit(" ("), F.col("_keys"),
        F.lit(")"),
        F.when(F.col("_incl") != "", F.concat(F.lit(" INCLUDE ("), F.col("_incl"), F.lit(")")))
        .otherwise(F.lit("")),
        F.when(F.col("filter_definition").isNotNull(),
               F.concat(F.lit(" WHERE "), F.col("filter_definition"))).otherwise(F.lit("")),
        F.when(F.col("ignore_dup_key"), F.lit(" WITH (IGNORE_DUP_KEY = ON)")).otherwise(F.lit("")))
    stmt = (
        F.when(F.col("index_type").isin(1, 2), rowstore)
        .when(F.col("index_type") == 5,
              F.concat(F.lit("CREATE CLUSTERED COLUMNSTORE INDEX "), q("index_name"),
                       F.lit(" ON "), table))
        .when(F.col("index_type") == 6,
              F.concat(F.lit("CREATE NONCLUSTERED COLUMNSTORE INDEX "), q("index_name"),
                       F.lit(" ON "), table, F.lit(" ("), F.col("_all"), F.lit(")")))
        .otherwise(F.concat(F.lit("-- Index "), q("index_name"), F.lit(" of type "),
                            F.col("index_type").cast("string"), F.lit(" is not scripted.")))
    )
    return j.select(*OBJ_KEY, "index_id", "index_name", F.col("index_type").cast("smallint"),
                    stmt.alias("stmt"))


@_rendered_once
def render_foreign_keys(cat: Catalog) -> DataFrame:
    """``ALTER TABLE ... FOREIGN KEY`` with trust, actions and disabled state."""
    g = cat.foreign_keys.groupBy(
        "database_name", "foreign_key_id", "parent_object_id", "foreign_key_name",
        "is_system_named", "ref_schema_name", "ref_table_name", "delete_action",
        "update_action", "is_disabled", "is_not_trusted").agg(
        ordered_join(q("parent_column_name"), [F.col("column_ordinal")], ", ").alias("_pc"),
        ordered_join(q("ref_column_name"), [F.col("column_ordinal")], ", ").alias("_rc"))
    parents = _names(cat).withColumnRenamed("object_id", "parent_object_id")
    j = g.join(parents, ["database_name", "parent_object_id"], "left")
    table = F.concat(q("schema_name"), F.lit("."), q("object_name"))

    def action(c: str, word: str) -> Column:
        e = F.lit("")
        for k, v in ACTIONS.items():
            e = F.when(F.col(c) == k, F.lit(f" ON {word} {v}")).otherwise(e)
        return e

    user_named = ~_when_true("is_system_named")
    stmt = F.concat(
        F.lit("ALTER TABLE "), table,
        F.when(_when_true("is_not_trusted"), F.lit(" WITH NOCHECK")).otherwise(F.lit(" WITH CHECK")),
        F.lit(" ADD "),
        F.when(user_named, F.concat(F.lit("CONSTRAINT "), q("foreign_key_name"), F.lit(" ")))
        .otherwise(F.lit("")),
        F.lit("FOREIGN KEY ("), F.col("_pc"), F.lit(")" + CRLF + "    REFERENCES "),
        q("ref_schema_name"), F.lit("."), q("ref_table_name"), F.lit(" ("), F.col("_rc"),
        F.lit(")"), action("delete_action", "DELETE"), action("update_action", "UPDATE"),
        F.when(_when_true("is_disabled") & user_named,
               F.concat(F.lit(";" + CRLF + "ALTER TABLE "), table,
                        F.lit(" NOCHECK CONSTRAINT "), q("foreign_key_name")))
        .otherwise(F.lit("")))
    return j.select("database_name", "foreign_key_id", "parent_object_id", "foreign_key_name",
                    stmt.alias("stmt"))


@_rendered_once
def render_properties(cat: Catalog, objects_all: DataFrame) -> DataFrame:
    """One ``sp_addextendedproperty`` call per property of an object, column or trigger."""
    owners = _names(cat).filter(F.col("object_type").isin(*LEVEL1_TYPE, "TR")) \
        .withColumnRenamed("object_id", "major_id")
    props = cat.properties.join(owners, ["database_name", "major_id"])
    col_names = cat.columns.select(
        "database_name", F.col("object_id").alias("major_id"),
        F.col("column_id").alias("minor_id"), "column_name")
    props = props.join(col_names, ["database_name", "major_id", "minor_id"], "left").filter(
        (F.col("minor_id") == 0) | F.col("column_name").isNotNull())
    trig_parent = cat.objects.filter(F.col("object_type") == "TR").select(
        "database_name", F.col("object_id").alias("major_id"), "parent_object_id")
    props = props.join(trig_parent, ["database_name", "major_id"], "left") \
        .join(_parents(objects_all), ["database_name", "parent_object_id"], "left")
    level1 = F.lit(None).cast("string")
    for t, word in LEVEL1_TYPE.items():
        level1 = F.when(F.col("object_type") == t, F.lit(word)).otherwise(level1)
    schema_part = F.concat(F.lit(", @level0type = N'SCHEMA', @level0name = "))
    trig = F.concat(schema_part, n_literal("parent_schema"),
                    F.lit(", @level1type = N'TABLE', @level1name = "), n_literal("parent_name"),
                    F.lit(", @level2type = N'TRIGGER', @level2name = "), n_literal("object_name"))
    other = F.concat(
        schema_part, n_literal("schema_name"), F.lit(", @level1type = N'"), level1,
        F.lit("', @level1name = "), n_literal("object_name"),
        F.when(F.col("minor_id") > 0,
               F.concat(F.lit(", @level2type = N'COLUMN', @level2name = "),
                        n_literal("column_name"))).otherwise(F.lit("")))
    stmt = F.concat(
        F.lit("EXEC sys.sp_addextendedproperty @name = "), n_literal("property_name"),
        F.lit(", @value = "), batch_safe_literal("property_value"),
        F.when(F.col("object_type") == "TR", trig).otherwise(other), F.lit(";"))
    sort_key = F.concat(F.lpad(F.col("minor_id").cast("string"), 6, "0"), F.lit("|"),
                        F.col("property_name"))
    return props.select("database_name", "major_id", "minor_id", "property_name",
                        sort_key.alias("sort_key"), stmt.alias("stmt"))


def render_modules(cat: Catalog) -> DataFrame:
    """Session settings and trimmed definitions of views, routines and triggers."""
    mods = cat.objects.filter(F.col("object_type").isin(*MODULE_TYPES))
    return mods.select(
        *OBJ_KEY, "object_type", _ansi("uses_ansi_nulls").alias("ansi_stmt"),
        _qi("uses_quoted_identifier").alias("qi_stmt"),
        F.coalesce(trim_module("definition"), F.lit(UNREADABLE)).alias("definition_stmt"))


def render_trigger_states(cat: Catalog, objects_all: DataFrame) -> DataFrame:
    """``DISABLE TRIGGER`` for disabled table and database triggers."""
    trig = cat.objects.filter(F.col("object_type").isin("TR", "DT") & _when_true("is_disabled"))
    j = trig.join(_parents(objects_all), ["database_name", "parent_object_id"], "left")
    stmt = F.when(
        F.col("object_type") == "DT",
        F.concat(F.lit("DISABLE TRIGGER "), q("object_name"), F.lit(" ON DATABASE")),
    ).otherwise(F.when(
        F.col("parent_name").isNotNull(),
        F.concat(F.lit("DISABLE TRIGGER "), qq("schema_name", "object_name"), F.lit(" ON "),
                 qq("parent_schema", "parent_name"))))
    return j.select(*OBJ_KEY, stmt.alias("stmt"))


def render_schemas(cat: Catalog) -> DataFrame:
    stmt = F.concat(F.lit("CREATE SCHEMA "), q("schema_name"),
                    F.when(F.col("owner_name").isNotNull(),
                           F.concat(F.lit(" AUTHORIZATION "), q("owner_name")))
                    .otherwise(F.lit("")))
    return cat.schemas.select("database_name", "schema_id", "schema_name", stmt.alias("stmt"))


def render_types(cat: Catalog) -> DataFrame:
    """``CREATE TYPE`` for alias types and table types."""
    bodies = table_bodies(cat).withColumnRenamed("object_id", "table_object_id")
    j = cat.types.join(bodies, ["database_name", "table_object_id"], "left")
    head = F.concat(F.lit("CREATE TYPE "), q("schema_name"), F.lit("."), q("type_name"))
    alias = F.concat(head, F.lit(" FROM "),
                     system_type_text("base_type_name", "max_length", "precision", "scale"),
                     F.when(F.col("is_nullable") == F.lit(True), F.lit(" NULL"))
                     .otherwise(F.lit(" NOT NULL")))
    table = F.concat(head, F.lit(" AS TABLE" + CRLF), F.coalesce(F.col("body"), F.lit("()")))
    return j.select("database_name", "schema_name", "type_name",
                    F.when(F.col("is_table_type"), table).otherwise(alias).alias("stmt"))


def render_sequences(cat: Catalog) -> DataFrame:
    s = F.col
    type_text = F.concat(q("type_name"), F.when(
        F.lower("type_name").isin("decimal", "numeric"),
        F.concat(F.lit("("), s("precision").cast("string"), F.lit(","),
                 s("scale").cast("string"), F.lit(")"))).otherwise(F.lit("")))
    cache = F.when(~_when_true("is_cached"), F.lit("    NO CACHE")) \
        .when(s("cache_size").isNull(), F.lit("    CACHE")) \
        .otherwise(F.concat(F.lit("    CACHE "), s("cache_size").cast("string")))
    stmt = F.concat_ws(
        CRLF,
        F.concat(F.lit("CREATE SEQUENCE "), q("schema_name"), F.lit("."), q("sequence_name"),
                 F.lit(" AS "), type_text),
        F.concat(F.lit("    START WITH "), s("start_value")),
        F.concat(F.lit("    INCREMENT BY "), s("increment_value")),
        F.concat(F.lit("    MINVALUE "), s("minimum_value")),
        F.concat(F.lit("    MAXVALUE "), s("maximum_value")),
        F.when(_when_true("is_cycling"), F.lit("    CYCLE")).otherwise(F.lit("    NO CYCLE")),
        cache)
    return cat.sequences.select("database_name", "object_id", stmt.alias("stmt"))


def render_synonyms(cat: Catalog) -> DataFrame:
    stmt = F.concat(F.lit("CREATE SYNONYM "), q("schema_name"), F.lit("."), q("synonym_name"),
                    F.lit(" FOR "), F.col("base_object_name"))
    return cat.synonyms.select("database_name", "object_id", stmt.alias("stmt"))


# --- paths and files -----------------------------------------------------------------------

def _file_of(schema: Column, name: Column) -> Column:
    return F.concat(clean_file_name(F.concat(schema, F.lit("."), name)), F.lit(".sql"))


def scripted_objects(cat: Catalog, objects_all: DataFrame) -> DataFrame:
    """Every scripted object with its kind, key, type label and file below the base path."""
    objs = cat.objects.join(_parents(objects_all), ["database_name", "parent_object_id"], "left")
    t = F.col("object_type")
    folder = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for k, (f, lab) in FOLDERS.items():
        folder = F.when(t == k, F.lit(f)).otherwise(folder)
        label = F.when(t == k, F.lit(lab)).otherwise(label)
    obj_file = (
        F.when(t == "TR", F.concat(F.lit("Triggers/"), clean_file_name(F.concat(
            F.col("parent_schema"), F.lit("."), F.col("parent_name"), F.lit("."),
            F.col("object_name"))), F.lit(".sql")))
        .when(t == "DT", F.concat(F.lit("Triggers/"),
                                  clean_file_name(F.concat(F.lit("DB_"), F.col("object_name"))),
                                  F.lit(".sql")))
        .otherwise(F.concat(folder, _file_of(F.col("schema_name"), F.col("object_name"))))
    )
    label = F.when(t == "TR", F.lit("Trigger")).when(t == "DT", F.lit("DatabaseTrigger")) \
        .otherwise(label)
    objects = objs.filter(t.isin(*FOLDERS, "TR", "DT")).select(
        "database_name", F.lit("object").alias("kind"),
        F.col("object_id").cast("string").alias("object_key"), label.alias("object_type"),
        F.when(t == "DT", F.lit(None).cast("string")).otherwise(F.col("schema_name"))
        .alias("schema_name"), "object_name", obj_file.alias("file"), t.alias("source_type"))
    schemas = cat.schemas.select(
        "database_name", F.lit("schema").alias("kind"),
        F.col("schema_id").cast("string").alias("object_key"), F.lit("Schema").alias("object_type"),
        F.lit(None).cast("string").alias("schema_name"),
        F.col("schema_name").alias("object_name"),
        F.concat(F.lit("Schemas/"), clean_file_name("schema_name"), F.lit(".sql")).alias("file"),
        F.lit("SCHEMA").alias("source_type"))
    types = cat.types.select(
        "database_name", F.lit("type").alias("kind"),
        F.concat(F.col("schema_name"), F.lit("."), F.col("type_name")).alias("object_key"),
        F.when(F.col("is_table_type"), "TableType").otherwise("AliasType").alias("object_type"),
        "schema_name", F.col("type_name").alias("object_name"),
        F.concat(F.lit("Types/"), _file_of(F.col("schema_name"), F.col("type_name")))
        .alias("file"), F.lit("TYPE").alias("source_type"))
    seqs = cat.sequences.select(
        "database_name", F.lit("object").alias("kind"),
        F.col("object_id").cast("string").alias("object_key"),
        F.lit("Sequence").alias("object_type"), "schema_name",
        F.col("sequence_name").alias("object_name"),
        F.concat(F.lit("Sequences/"), _file_of(F.col("schema_name"), F.col("sequence_name")))
        .alias("file"), F.lit("SO").alias("source_type"))
    syns = cat.synonyms.select(
        "database_name", F.lit("object").alias("kind"),
        F.col("object_id").cast("string").alias("object_key"),
        F.lit("Synonym").alias("object_type"), "schema_name",
        F.col("synonym_name").alias("object_name"),
        F.concat(F.lit("Synonyms/"), _file_of(F.col("schema_name"), F.col("synonym_name")))
        .alias("file"), F.lit("SN").alias("source_type"))
    return objects.unionByName(schemas).unionByName(types).unionByName(seqs).unionByName(syns)


def assign_paths(cat: Catalog, objects_all: DataFrame, targets: DataFrame) -> Logged:
    """File paths of every scripted object under its database's base path.

    ``targets`` are the online active targets (``database_name``,
    ``base_path``). Two objects whose paths are equal ignoring case fail
    their database's scope; they are reported as ERROR events. Paths are
    stored once, since events and files both read them.
    """
    objs = scripted_objects(cat, objects_all).join(
        targets.select("database_name", "base_path"), "database_name")
    paths = store(objs.withColumn("relative_path", F.concat(F.col("base_path"), F.col("file"))))
    collisions = path_collisions(paths)
    events = to_events(
        collisions, "ERROR", F.col("database_name"),
        F.concat(F.lit("Path collision at "), F.col("path_lower"), F.lit(": "),
                 F.array_join(F.col("objects"), ", ")))
    nameless = to_events(
        paths.filter(F.col("relative_path").isNull()), "ERROR", F.col("database_name"),
        F.concat_ws(" ", F.lit("No file path for"), F.col("object_type"),
                    F.coalesce("object_name", F.lit("(no name)"))))
    return Logged(paths, events.unionByName(nameless))


def path_collisions(paths: DataFrame) -> DataFrame:
    """Lower-cased paths held by two or more objects in one database."""
    label = F.concat(F.col("object_type"), F.lit(":"), F.coalesce(F.col("schema_name"), F.lit("")),
                     F.lit("."), F.col("object_name"))
    return paths.filter(F.col("relative_path").isNotNull()).groupBy(
        "database_name", F.lower("relative_path").alias("path_lower")).agg(
        F.count(F.lit(1)).alias("n_objects"), F.sort_array(F.collect_list(label)).alias("objects")
    ).filter(F.col("n_objects") >= 2)


def store_rendered(cat: Catalog, objects_all: DataFrame) -> Catalog:
    """The catalog with its lines and statements stored, for steps that read them several times."""
    lines = store_all({f.__name__: f(cat) for f in (
        render_column_defs, render_key_constraints, render_checks, render_indexes,
        render_foreign_keys)} | {"render_properties": render_properties(cat, objects_all)})
    cat = replace(cat, rendered=lines)
    return replace(cat, rendered=lines | store_all({"table_bodies": table_bodies(cat)}))


def _broken(df: DataFrame, part: str, text: str = "stmt", key: str = "object_id") -> DataFrame:
    return df.filter(F.col(text).isNull()).select(
        "database_name", F.col(key).alias("object_id"), F.lit(part).alias("part"))


def incomplete_lines(cat: Catalog) -> DataFrame:
    """Objects with a column, key or check line that came out NULL: ``part`` tells which."""
    return _broken(render_column_defs(cat), "column", "line") \
        .unionByName(_broken(render_key_constraints(cat), "key", "line")) \
        .unionByName(_broken(render_checks(cat), "check", "line", "parent_object_id"))


def incomplete_objects(cat: Catalog, objects_all: DataFrame) -> Logged:
    """Objects with a line or statement that came out NULL, so that their script would lack it."""
    found = incomplete_lines(cat) \
        .unionByName(_broken(render_indexes(cat), "index")) \
        .unionByName(_broken(render_foreign_keys(cat), "foreign key", key="parent_object_id")) \
        .unionByName(_broken(render_properties(cat, objects_all), "property", key="major_id")) \
        .distinct()
    return Logged(found, to_events(
        found, "ERROR", F.col("database_name"),
        F.concat(F.lit("Object "), F.col("object_id").cast("string"), F.lit(" has a "),
                 F.col("part"), F.lit(" that can't be scripted."))))


def failed_scopes(*events: DataFrame) -> DataFrame:
    """``scope``: the databases with an ERROR among the events."""
    found = events[0]
    for more in events[1:]:
        found = found.unionByName(more)
    return found.filter((F.col("log_level") == "ERROR") & F.col("database_name").isNotNull()) \
        .select(F.col("database_name").alias("scope")).distinct()


def statements(cat: Catalog, objects_all: DataFrame) -> DataFrame:
    """``(database_name, kind, object_key, section, sort_key, stmt)`` of every file."""
    return all_statements(cat, objects_all).filter(F.col("stmt").isNotNull())


def all_statements(cat: Catalog, objects_all: DataFrame) -> DataFrame:
    """As ``statements``, with a NULL ``stmt`` where a statement can't be rendered."""
    def obj(df: DataFrame, section: int | Column, sort_key: Column, stmt: str = "stmt",
            key: str = "object_id") -> DataFrame:
        place = F.lit(section) if isinstance(section, int) else section
        return df.select("database_name", F.lit("object").alias("kind"),
                         F.col(key).cast("string").alias("object_key"),
                         place.alias("section"), sort_key.alias("sort_key"),
                         F.col(stmt).alias("stmt"))

    empty = F.lit("")
    is_table = F.col("object_type") == "U"
    tables = render_tables(cat)
    mods = render_modules(cat)
    idx = render_indexes(cat).join(_names(cat).select(*OBJ_KEY, "object_type"), OBJ_KEY)
    props = render_properties(cat, objects_all).join(
        _names(cat).select("database_name", F.col("object_id").alias("major_id"), "object_type"),
        ["database_name", "major_id"])
    checks = render_checks(cat).filter(F.col("nocheck_stmt").isNotNull())
    def several(df: DataFrame, stmts: list[tuple[int, str]]) -> DataFrame:
        """Several statements of one row in one pass: no union branch per statement."""
        arr = F.array(*[F.struct(F.lit(sec).alias("section"), empty.alias("sort_key"),
                                 F.col(c).alias("stmt")) for sec, c in stmts])
        return df.select("database_name", F.lit("object").alias("kind"),
                         F.col("object_id").cast("string").alias("object_key"), F.inline(arr))

    parts = [
        several(tables.withColumn("qi", F.lit("SET QUOTED_IDENTIFIER ON")),
                [(0, "ansi_stmt"), (1, "qi"), (2, "create_stmt")]),
        obj(idx, F.when(is_table, 3).otherwise(4), F.coalesce("index_name", empty)),
        obj(render_foreign_keys(cat), 4, F.coalesce("foreign_key_name", empty),
            key="parent_object_id"),
        obj(checks, 5, F.coalesce("constraint_name", empty), "nocheck_stmt",
            key="parent_object_id"),
        obj(props, F.when(is_table, 6).otherwise(5), F.col("sort_key"), key="major_id"),
        several(mods, [(0, "ansi_stmt"), (1, "qi_stmt"), (2, "definition_stmt")]),
        obj(render_trigger_states(cat, objects_all), 3, empty),
        obj(render_sequences(cat), 0, empty),
        obj(render_synonyms(cat), 0, empty),
        render_schemas(cat).select(
            "database_name", F.lit("schema").alias("kind"),
            F.col("schema_id").cast("string").alias("object_key"), F.lit(0).alias("section"),
            empty.alias("sort_key"), "stmt"),
        render_types(cat).select(
            "database_name", F.lit("type").alias("kind"),
            F.concat(F.col("schema_name"), F.lit("."), F.col("type_name")).alias("object_key"),
            F.lit(0).alias("section"), empty.alias("sort_key"), "stmt"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assemble_files(paths: DataFrame, stmts: DataFrame) -> DataFrame:
    """Header plus statements in (section, sort key) order, each followed by ``GO``.

    Objects that share a path have a row each; ``path_collisions`` tells which.
    """
    key = ["database_name", "kind", "object_key"]
    paths = paths.filter(F.col("relative_path").isNotNull())
    per_file = stmts.groupBy(*key).agg(
        ordered_join(F.concat(F.col("stmt"), F.lit(CRLF + "GO" + CRLF)),
                     [F.col("section"), F.col("sort_key")], CRLF).alias("body"))
    j = paths.join(per_file, key)
    name = F.when(F.col("schema_name").isNull(), q("object_name")).otherwise(
        F.concat(q("schema_name"), F.lit("."), q("object_name")))
    return j.select("database_name", "relative_path", "object_type", "schema_name",
                    "object_name", "body",
                    F.concat(header(F.col("object_type"), name), F.col("body")).alias("content"))

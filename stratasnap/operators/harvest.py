"""Catalog harvest: normalised relations from raw catalog dumps.

The raw dumps hold one row per object (with its parameters, properties,
sequence and synonym facts nested), one row per column, one row per index
(key and included columns as arrays) and one row per constraint. A dump
may have been taken twice, so exact repeats occur; every relation here
keeps one row per key.

All joins key on ``(database_name, object_id)``; object ids repeat across
databases. Deduplicating on exactly that key lets later joins on it reuse
the same hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_all

OBJ_KEY = ["database_name", "object_id"]

# Object types whose structure is exported.
USER_OBJECT_TYPES = ("U", "V", "P", "FN", "IF", "TF", "TR", "TT")
#: Rows of the largest dump that one task sorts and groups.
ROWS_PER_TASK = 50_000
# Property that marks objects installed by database tools, not by users.
TOOL_PROPERTY = "microsoft_database_tools_support"

COLUMN_OWNER_TYPES = ("U", "V", "IF", "TF", "TT")
INDEX_OWNER_TYPES = ("U", "V", "TT")
ROUTINE_TYPES = ("P", "FN", "IF", "TF")


def _is_tool_object() -> Column:
    hit = F.exists(
        F.col("properties"),
        lambda p: (p["minor_id"] == 0) & (F.lower(p["name"]) == TOOL_PROPERTY),
    )
    return F.coalesce(hit, F.lit(False))


def _user_filter() -> Column:
    return (~F.col("is_ms_shipped")) & F.col("object_type").isin(*USER_OBJECT_TYPES) \
        & ~_is_tool_object()


def _once(df: DataFrame, key: list[str]) -> DataFrame:
    """One row for each key. Ranking wide rows costs far less than aggregating all their columns."""
    repeats = Window.partitionBy(*key).orderBy(*key)
    return df.withColumn("_repeat", F.row_number().over(repeats)) \
        .filter(F.col("_repeat") == 1).drop("_repeat")


def kept_objects(objects: DataFrame, *columns: str) -> DataFrame:
    """Objects kept by ``select_user_objects`` with the named extra columns, once each."""
    cols = list(dict.fromkeys(OBJ_KEY + ["object_type", *columns]))
    return _once(objects.filter(_user_filter()).select(*cols), OBJ_KEY)


def select_user_objects(objects: DataFrame) -> DataFrame:
    """Non-shipped tables, views, routines, triggers and table types, minus tool objects."""
    return kept_objects(objects).select(*OBJ_KEY, "object_type")


def _owners(objects: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Keys of the kept objects of these types, for semi-joins: repeats don't matter there.

    The keys of a partition fit in a hash table, which spares sorting the wide rows they select.
    """
    return objects.filter(_user_filter() & F.col("object_type").isin(*types)) \
        .select(*OBJ_KEY).hint("shuffle_hash")


def harvest_schemas(objects: DataFrame) -> DataFrame:
    """User schemas (ids 5..16383) with their owner, one row per database and schema id."""
    return (
        objects.filter(F.col("schema_id").between(5, 16383))
        .groupBy("database_name", "schema_id")
        .agg(F.max("schema_name").alias("schema_name"), F.max("schema_owner").alias("owner_name"))
        .select("database_name", F.col("schema_id").cast("int"), "schema_name", "owner_name")
    )


def harvest_objects(objects: DataFrame) -> DataFrame:
    """Selected user objects plus database triggers, with module text and flags."""
    wanted = objects.filter(
        _user_filter() | ((F.col("object_type") == "DT") & ~F.col("is_ms_shipped"))
    )
    base = _once(wanted.select(
        *OBJ_KEY, "schema_name", "object_name", "object_type", "parent_object_id", "definition",
        "uses_ansi_nulls", "uses_quoted_identifier", "is_disabled", "temporal_type",
        "history_object_id",
    ), OBJ_KEY)
    names = _once(objects.select(
        "database_name", F.col("object_id").alias("history_object_id"),
        F.col("schema_name").alias("history_schema_name"),
        F.col("object_name").alias("history_table_name"),
    ), ["database_name", "history_object_id"])
    history = (
        base.filter(F.col("history_object_id").isNotNull())
        .select(*OBJ_KEY, "history_object_id")
        .join(names, ["database_name", "history_object_id"])
        .select(*OBJ_KEY, "history_schema_name", "history_table_name")
    )
    t = F.col("object_type")
    return base.join(history, OBJ_KEY, "left").select(
        "database_name", "object_id", "schema_name", "object_name", "object_type",
        F.when(F.col("parent_object_id") != 0, F.col("parent_object_id"))
        .cast("bigint").alias("parent_object_id"),
        "definition", "uses_ansi_nulls", "uses_quoted_identifier",
        F.when(t.isin("TR", "DT"), F.col("is_disabled")).alias("is_disabled"),
        F.when(t == "U", F.col("temporal_type")).cast("smallint").alias("temporal_type"),
        "history_schema_name", "history_table_name",
    )


COLUMN_FIELDS = [
    "database_name", "object_id", "column_id", "column_name", "type_name", "type_schema_name",
    "is_user_defined_type", "system_type_name", "max_length", "precision", "scale",
    "is_nullable", "is_identity", "seed_value", "increment_value", "is_computed",
    "computed_definition", "is_persisted", "is_sparse", "is_rowguidcol",
    "generated_always_type", "is_hidden", "default_name", "default_definition",
    "default_is_system_named",
]


def harvest_columns(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns of selected tables, views, table functions and table types, once each."""
    owners = _owners(objects, COLUMN_OWNER_TYPES)
    joined = columns.join(owners, OBJ_KEY, "left_semi")
    return (
        _once(joined, OBJ_KEY + ["column_id"])
        .withColumn("is_persisted",
                    F.when(F.col("is_computed"), F.col("is_persisted")).cast("boolean"))
        .select(*COLUMN_FIELDS)
    )


INDEX_FIELDS = [
    "database_name", "object_id", "index_id", "index_name", "index_type", "is_unique",
    "is_primary_key", "is_unique_constraint", "is_system_named", "filter_definition",
    "ignore_dup_key",
]


def harvest_indexes(objects: DataFrame, indexes: DataFrame) -> DataFrame:
    """Real indexes (no heaps, no hypothetical ones), one row per index column."""
    owners = _owners(objects, INDEX_OWNER_TYPES)
    real = indexes.filter((F.col("index_type") != 0) & ~F.col("is_hypothetical")) \
        .join(owners, OBJ_KEY, "left_semi")
    keys = F.coalesce(F.col("key_columns"), F.array().cast("array<string>"))
    incl = F.coalesce(F.col("included_columns"), F.array().cast("array<string>"))
    n_keys = F.size(keys)
    entry = "struct<index_column_id:int,key_ordinal:int,column_name:string," \
            "is_descending:boolean,is_included:boolean>"
    key_rows = F.transform(keys, lambda c, i: F.struct(
        (i + 1).alias("index_column_id"), (i + 1).alias("key_ordinal"), c.alias("column_name"),
        F.coalesce(F.get(F.col("key_descending"), i), F.lit(False)).alias("is_descending"),
        F.lit(False).alias("is_included")))
    incl_rows = F.transform(incl, lambda c, i: F.struct(
        (n_keys + i + 1).alias("index_column_id"), F.lit(0).alias("key_ordinal"),
        c.alias("column_name"), F.lit(False).alias("is_descending"),
        F.lit(True).alias("is_included")))
    parts = F.concat(key_rows.cast(f"array<{entry}>"), incl_rows.cast(f"array<{entry}>"))
    return (
        real.select(*INDEX_FIELDS, F.explode_outer(parts).alias("c"))
        .select(*INDEX_FIELDS, "c.index_column_id", "c.key_ordinal", "c.column_name",
                "c.is_descending", "c.is_included")
    )


def harvest_foreign_keys(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Foreign keys of selected tables, one row per column pair."""
    owners = _owners(objects, ("U",)) \
        .withColumnRenamed("object_id", "parent_object_id")
    fks = constraints.filter(F.col("constraint_type") == "F") \
        .join(owners, ["database_name", "parent_object_id"], "left_semi")
    return fks.select(
        "database_name", F.col("constraint_id").alias("foreign_key_id"), "parent_object_id",
        F.col("constraint_name").alias("foreign_key_name"), "is_system_named",
        "ref_schema_name", "ref_table_name", "delete_action", "update_action", "is_disabled",
        "is_not_trusted", F.posexplode("parent_columns").alias("pos", "parent_column_name"),
        "ref_columns",
    ).select(
        "database_name", "foreign_key_id", "parent_object_id", "foreign_key_name",
        "is_system_named", "ref_schema_name", "ref_table_name", "delete_action",
        "update_action", "is_disabled", "is_not_trusted",
        (F.col("pos") + 1).cast("int").alias("column_ordinal"), "parent_column_name",
        F.get(F.col("ref_columns"), F.col("pos")).alias("ref_column_name"),
    )


def harvest_checks(objects: DataFrame, constraints: DataFrame) -> DataFrame:
    """Check constraints of selected tables and table types."""
    owners = _owners(objects, ("U", "TT")) \
        .withColumnRenamed("object_id", "parent_object_id")
    return (
        constraints.filter(F.col("constraint_type") == "C")
        .join(owners, ["database_name", "parent_object_id"], "left_semi")
        .select("database_name", "constraint_id", "parent_object_id", "constraint_name",
                "is_system_named", F.col("check_definition").alias("definition"),
                "is_disabled")
    )


def harvest_properties(objects: DataFrame) -> DataFrame:
    """Object and column properties of selected objects (not table types)."""
    owners = kept_objects(objects.filter((F.col("object_type") != "TT")
                                         & (F.size("properties") > 0)), "properties")
    return (
        owners.select("database_name", F.col("object_id").alias("major_id"),
                      F.explode("properties").alias("p"))
        .select("database_name", "major_id", F.col("p.minor_id").cast("int").alias("minor_id"),
                F.col("p.name").alias("property_name"),
                F.substring(F.col("p.value"), 1, 4000).alias("property_value"))
    )


def harvest_parameters(objects: DataFrame) -> DataFrame:
    """Typed parameters of selected procedures and functions, without return values."""
    owners = kept_objects(objects.filter(F.col("object_type").isin(*ROUTINE_TYPES)), "parameters")
    return (
        owners.select(*OBJ_KEY, F.explode("parameters").alias("p"))
        .filter(F.col("p.parameter_id") > 0)
        .select("database_name", "object_id", F.col("p.parameter_id").cast("int")
                .alias("parameter_id"), F.col("p.name").alias("parameter_name"),
                "p.type_name", "p.type_schema_name", "p.is_user_defined_type",
                "p.max_length", "p.precision", "p.scale", "p.is_output")
    )


def harvest_types(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Table types (from objects) and alias types (from the columns that use them)."""
    table_types = kept_objects(objects.filter(F.col("object_type") == "TT"), "schema_name",
                               "object_name")
    tt = table_types.select(
        "database_name", "schema_name", F.col("object_name").alias("type_name"),
        F.lit(True).alias("is_table_type"), F.col("object_id").alias("table_object_id"),
        F.lit(None).cast("string").alias("base_type_name"),
        F.lit(-1).cast("smallint").alias("max_length"),
        F.lit(0).cast("smallint").alias("precision"), F.lit(0).cast("smallint").alias("scale"),
        F.lit(False).alias("is_nullable"),
    )
    tt_names = objects.filter(F.col("object_type") == "TT").select(
        "database_name", F.lower("schema_name").alias("s_l"),
        F.lower("object_name").alias("t_l")).distinct()
    alias = (
        columns.filter(F.col("is_user_defined_type"))
        .groupBy("database_name", "type_schema_name", "type_name")
        .agg(F.min("system_type_name").alias("base_type_name"),
             F.min("max_length").alias("max_length"), F.min("precision").alias("precision"),
             F.min("scale").alias("scale"))
        .withColumn("s_l", F.lower("type_schema_name")).withColumn("t_l", F.lower("type_name"))
        .join(tt_names, ["database_name", "s_l", "t_l"], "left_anti")
        .select("database_name", F.col("type_schema_name").alias("schema_name"), "type_name",
                F.lit(False).alias("is_table_type"),
                F.lit(None).cast("bigint").alias("table_object_id"), "base_type_name",
                F.col("max_length").cast("smallint"), F.col("precision").cast("smallint"),
                F.col("scale").cast("smallint"), F.lit(None).cast("boolean").alias("is_nullable"))
    )
    return tt.unionByName(alias)


def harvest_sequences(objects: DataFrame) -> DataFrame:
    """User sequences with bounds kept as the stored text."""
    return (
        objects.filter((F.col("object_type") == "SO") & ~F.col("is_ms_shipped"))
        .select(*OBJ_KEY, "schema_name", "object_name", "sequence")
        .dropDuplicates(OBJ_KEY)
        .select("database_name", "object_id", "schema_name",
                F.col("object_name").alias("sequence_name"), "sequence.type_name",
                "sequence.precision", "sequence.scale", "sequence.start_value",
                F.col("sequence.increment").alias("increment_value"), "sequence.minimum_value",
                "sequence.maximum_value", "sequence.is_cycling", "sequence.is_cached",
                "sequence.cache_size")
    )


def harvest_synonyms(objects: DataFrame) -> DataFrame:
    """User synonyms with the stored text of their targets."""
    return (
        objects.filter((F.col("object_type") == "SN") & ~F.col("is_ms_shipped"))
        .select(*OBJ_KEY, "schema_name", "object_name", "synonym_target")
        .dropDuplicates(OBJ_KEY)
        .select("database_name", "object_id", "schema_name",
                F.col("object_name").alias("synonym_name"),
                F.col("synonym_target").alias("base_object_name"))
    )


@dataclass
class Catalog:
    """The normalised catalog relations of one or more databases.

    ``parts``: into how many partitions work on whole objects is dealt, so
    that a task's share doesn't grow with the catalog. ``rendered``: lines and
    statements already rendered from these relations, by the name of their function.
    """

    objects: DataFrame
    columns: DataFrame
    indexes: DataFrame
    foreign_keys: DataFrame
    checks: DataFrame
    properties: DataFrame
    parameters: DataFrame
    types: DataFrame
    sequences: DataFrame
    synonyms: DataFrame
    schemas: DataFrame
    parts: int = 1
    rendered: dict[str, DataFrame] | None = None

    def relations(self) -> dict[str, DataFrame]:
        return {name: df for name, df in self.__dict__.items() if name not in ("parts", "rendered")}

    def store(self) -> "Catalog":
        """Write every relation once; a whole export reads them many times."""
        return Catalog(**store_all(self.relations()), parts=self.parts)


def restrict_to(df: DataFrame, databases: DataFrame | None) -> DataFrame:
    """Keep rows of the listed databases (a DataFrame with ``database_name``)."""
    if databases is None:
        return df
    return df.join(databases.select("database_name").distinct(), "database_name", "left_semi")


def harvest_catalog(objects: DataFrame, columns: DataFrame, indexes: DataFrame,
                    constraints: DataFrame, databases: DataFrame | None = None) -> Catalog:
    """All catalog relations, optionally restricted to the given databases.

    The dumps are dealt out by object before repeats are dropped, for each
    relation in as many partitions as the rows it reads need. Adaptive execution
    would merge partitions by their compressed size, which is tiny for catalogs.
    """
    needed = [1 + d.count() // ROWS_PER_TASK for d in (objects, columns, indexes, constraints)]
    objects, columns, indexes, constraints = (
        restrict_to(d, databases) for d in (objects, columns, indexes, constraints))

    def dealt(other: DataFrame, parts: int, owner: str = "object_id") -> tuple[DataFrame, DataFrame]:
        parts = max(needed[0], parts)
        return (objects.repartition(parts, *OBJ_KEY),
                other.repartition(parts, "database_name", owner))

    with_columns = dealt(columns, needed[1])
    with_constraints = dealt(constraints, needed[3], "parent_object_id")
    alone = objects.repartition(needed[0], *OBJ_KEY)
    return Catalog(
        objects=harvest_objects(alone),
        columns=harvest_columns(*with_columns),
        indexes=harvest_indexes(*dealt(indexes, needed[2])),
        foreign_keys=harvest_foreign_keys(*with_constraints),
        checks=harvest_checks(*with_constraints),
        properties=harvest_properties(alone),
        parameters=harvest_parameters(alone),
        types=harvest_types(*with_columns),
        sequences=harvest_sequences(alone),
        synonyms=harvest_synonyms(alone),
        schemas=harvest_schemas(alone),
        parts=max(needed),
    )

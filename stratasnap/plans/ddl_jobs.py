"""Jobs that render structure scripts from the catalog dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import config, ddl, harvest, rebuild, references
from ..operators.harvest import Catalog
from ..operators.snapshot import hash_content
from ..sources.tables import Tables
from .data_jobs import config_table_scripts


def full_catalog(t: Tables) -> Catalog:
    """Catalog relations of every database in the dumps."""
    return harvest.harvest_catalog(t.catalog_objects, t.catalog_columns, t.catalog_indexes,
                                   t.catalog_constraints)


def target_catalog(t: Tables, default_env: str = config.DEFAULT_ENV):
    """Catalog relations and targets of the active online databases."""
    online = config.online_targets(t.export_databases, default_env)
    cat = harvest.harvest_catalog(t.catalog_objects, t.catalog_columns, t.catalog_indexes,
                                  t.catalog_constraints, online).store()
    return cat, online


def _cat(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return full_catalog(t), t


def render_column_defs(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_column_defs(_cat(spark, root)[0])


def render_periods(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_periods(_cat(spark, root)[0])


def render_key_constraints(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_key_constraints(_cat(spark, root)[0])


def render_checks(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_checks(_cat(spark, root)[0])


def render_tables(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_tables(_cat(spark, root)[0])


def render_indexes(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_indexes(_cat(spark, root)[0])


def render_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_foreign_keys(_cat(spark, root)[0])


def render_properties(spark: SparkSession, root: str) -> DataFrame:
    cat, t = _cat(spark, root)
    return ddl.render_properties(cat, t.catalog_objects)


def render_modules(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_modules(_cat(spark, root)[0])


def render_trigger_states(spark: SparkSession, root: str) -> DataFrame:
    cat, t = _cat(spark, root)
    return ddl.render_trigger_states(cat, t.catalog_objects)


def render_schemas(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_schemas(_cat(spark, root)[0])


def render_types(spark: SparkSession, root: str) -> DataFrame:
    """``CREATE TYPE`` statements; of all objects, only table types have a part in them."""
    t = Tables(spark, root)
    table_types = t.catalog_objects.filter(F.col("object_type") == "TT")
    return ddl.render_types(harvest.harvest_catalog(
        table_types, t.catalog_columns, t.catalog_indexes, t.catalog_constraints))


def render_sequences(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_sequences(_cat(spark, root)[0])


def render_synonyms(spark: SparkSession, root: str) -> DataFrame:
    return ddl.render_synonyms(_cat(spark, root)[0])


def _paths(t: Tables):
    cat, online = target_catalog(t)
    return cat, ddl.assign_paths(cat, t.catalog_objects, online)


def assign_paths(spark: SparkSession, root: str) -> DataFrame:
    _, logged = _paths(Tables(spark, root))
    return logged.result.select("database_name", "object_type", "schema_name", "object_name",
                                "relative_path")


def path_collisions(spark: SparkSession, root: str) -> DataFrame:
    _, logged = _paths(Tables(spark, root))
    return ddl.path_collisions(logged.result)


def file_counts_by_database(spark: SparkSession, root: str) -> DataFrame:
    _, logged = _paths(Tables(spark, root))
    return logged.result.groupBy("database_name", "object_type").agg(
        F.count_distinct(F.lower("relative_path")).alias("n_files"))


def ddl_files(t: Tables) -> DataFrame:
    """Assembled structure files of the active online databases."""
    cat, logged = _paths(t)
    return ddl.assemble_files(logged.result, ddl.statements(cat, t.catalog_objects))


def assemble_files(spark: SparkSession, root: str) -> DataFrame:
    return ddl_files(Tables(spark, root)).select(
        "database_name", "relative_path", "object_type", "schema_name", "object_name", "body",
        "content")


def generate_ddl_files(spark: SparkSession, root: str) -> DataFrame:
    """Structure files as snapshot rows, with the SHA-256 of their content.

    A database with clashing paths, or with an object that can't be scripted
    in full, gives no files: half a database would look like a deletion.
    """
    t = Tables(spark, root)
    cat, logged = _paths(t)
    failed = ddl.failed_scopes(logged.events,
                               ddl.incomplete_objects(cat, t.catalog_objects).events)
    paths = logged.result.join(failed, logged.result["database_name"] == failed["scope"],
                               "left_anti")
    files = ddl.assemble_files(paths, ddl.statements(cat, t.catalog_objects)).select(
        "relative_path", F.col("database_name").alias("scope"), "object_type", "schema_name",
        "object_name", "content")
    return hash_content(files)


def cross_database_table_variants(spark: SparkSession, root: str) -> DataFrame:
    cat = full_catalog(Tables(spark, root)).store()
    tables = ddl.render_tables(cat).join(
        cat.objects.select(*harvest.OBJ_KEY, "schema_name", "object_name"), harvest.OBJ_KEY)
    return tables.groupBy(F.lower("schema_name").alias("schema_name_lower"),
                          F.lower("object_name").alias("table_name_lower")).agg(
        F.count_distinct("database_name").alias("n_databases"),
        F.count_distinct("create_stmt").alias("n_variants"),
    ).filter(F.col("n_databases") >= 2)


def rebuild_database(spark: SparkSession, root: str) -> DataFrame:
    """All statements and table data of each online database, in an order that rebuilds it."""
    t = Tables(spark, root)
    cat, online = target_catalog(t)
    return rebuild.rebuild_order(cat, t.catalog_objects, online, config_table_scripts(t).result).result


def find_broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Keys, indexes and foreign keys whose scripts name something that the catalog lacks."""
    return references.broken_references(full_catalog(Tables(spark, root)))

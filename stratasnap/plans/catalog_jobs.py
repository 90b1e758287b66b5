"""Jobs over the catalog dumps and the configuration tables.

Each function takes a Spark session and the folder that holds the input
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import config, harvest
from ..sources.tables import Tables


def select_user_objects(spark: SparkSession, root: str) -> DataFrame:
    return harvest.select_user_objects(Tables(spark, root).catalog_objects)


def harvest_schemas(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_schemas(Tables(spark, root).catalog_objects)


def harvest_objects(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_objects(Tables(spark, root).catalog_objects)


def harvest_columns(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return harvest.harvest_columns(t.catalog_objects, t.catalog_columns)


def harvest_indexes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return harvest.harvest_indexes(t.catalog_objects, t.catalog_indexes)


def harvest_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return harvest.harvest_foreign_keys(t.catalog_objects, t.catalog_constraints)


def harvest_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return harvest.harvest_checks(t.catalog_objects, t.catalog_constraints)


def harvest_properties(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_properties(Tables(spark, root).catalog_objects)


def harvest_parameters(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_parameters(Tables(spark, root).catalog_objects)


def harvest_types(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return harvest.harvest_types(t.catalog_objects, t.catalog_columns)


def harvest_sequences(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_sequences(Tables(spark, root).catalog_objects)


def harvest_synonyms(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_synonyms(Tables(spark, root).catalog_objects)


def online_catalog(t: Tables, default_env: str = config.DEFAULT_ENV) -> harvest.Catalog:
    """The catalog relations of the active online targets."""
    online = config.online_targets(t.export_databases, default_env)
    return harvest.harvest_catalog(t.catalog_objects, t.catalog_columns, t.catalog_indexes,
                                   t.catalog_constraints, online)


def harvest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every normalised relation per active online database."""
    cat = online_catalog(Tables(spark, root))
    out = None
    for name, df in cat.relations().items():
        counted = df.groupBy("database_name").agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("relation"), "database_name", "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def resolve_targets(spark: SparkSession, root: str) -> DataFrame:
    return config.resolve_targets(Tables(spark, root).export_databases).result


def count_active_config(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return config.count_active_config(export_databases=t.export_databases,
                                      export_table_specs=t.export_table_specs)

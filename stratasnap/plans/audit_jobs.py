"""Jobs over the run and log tables, the snapshot inventory and catalog graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, graph
from ..sources.tables import Tables
from .ddl_jobs import full_catalog


def format_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return audit.format_log_lines(Tables(spark, root).export_log)


def summarize_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.summarize_runs(t.export_runs, t.export_log)


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.latest_runs(t.export_runs, t.export_log)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    return audit.snapshot_inventory(Tables(spark, root).snapshot_files)


def content_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audit.content_size_quantiles(Tables(spark, root).snapshot_files)


def object_dependency_levels(spark: SparkSession, root: str) -> DataFrame:
    return graph.object_dependency_levels(full_catalog(Tables(spark, root)))


def synonym_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cat = full_catalog(t)
    return graph.synonym_chain_resolution(cat.synonyms, t.catalog_objects)

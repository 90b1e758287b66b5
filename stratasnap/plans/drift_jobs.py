"""Jobs comparing the stored snapshot with the published tree and environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, snapshot
from ..sources.tables import Tables

DEFAULT_ENV = "PROD"
SERVER_LABEL = "node-kestrel-01"


def scan_published_tree(spark: SparkSession, root: str) -> DataFrame:
    return drift.scan_published_tree(Tables(spark, root).published_files)


def managed_folders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.managed_folders(t.snapshot_files, t.published_files)


def diff_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.diff_snapshot(t.snapshot_files, t.published_files)


def drift_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.drift_check(t.snapshot_files, t.published_files)


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.drift_report(drift.drift_check(t.snapshot_files, t.published_files)).result


def drift_summary_by_folder(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drift.drift_summary_by_folder(t.snapshot_files, t.published_files)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The publish plan: what a publish would write, leave and delete (writes nothing)."""
    t = Tables(spark, root)
    return drift.publish_actions(t.snapshot_files, t.published_files)


def republish_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """The tree a resumed publish ends with, whatever point the earlier run stopped at."""
    t = Tables(spark, root)
    return drift.final_tree(t.snapshot_files, t.published_files)


def compare_environments(spark: SparkSession, root: str) -> DataFrame:
    return drift.compare_environments(Tables(spark, root).snapshot_files)


def hash_content(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.hash_content(Tables(spark, root).snapshot_files).select(
        "relative_path", "hash_utf16", "hash_utf8")


def prune_inactive_scopes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snapshot.prune_inactive_scopes(t.snapshot_files, t.export_databases).result.select(
        "relative_path", "scope", "object_type", "run_id")


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.build_manifest(Tables(spark, root).snapshot_files, DEFAULT_ENV, SERVER_LABEL)

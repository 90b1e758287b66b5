"""The nightly export: build the hashed snapshot, then publish or check drift.

Every active database is exported in the same few Spark jobs: structure
files, data scripts, catalog files and agent jobs. Each of them is stored
once, so counting, comparing and publishing read files instead of rendering
them again. Predictable failures (path
collisions, unknown configured columns) become per-scope outcomes instead
of failing the whole job: a failed, missing or offline database keeps its
previous rows and run id.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import header, qq
from ..operators import (
    catalog, config, data, ddl, drift, harvest, jobs, snapshot, stored_rows,
)
from ..operators.events import EVENT_SCHEMA, Logged, union_events
from ..session import checkpoint_dir, store, store_all
from ..sources.tables import Tables, table_path
from .data_jobs import export_table, table_layout

FILE_COLUMNS = ["relative_path", "scope", "object_type", "schema_name", "object_name", "content"]
MODES = ("Export", "DriftCheck", "Off")

TableReader = Callable[[str, str, str], "DataFrame | None"]


@dataclass
class ExportSettings:
    default_env: str = "PROD"
    server_label: str = "node-kestrel-01"
    mode: str = "Export"
    max_rows: object = data.DEFAULT_MAX_ROWS
    job_patterns: tuple = jobs.DEFAULT_PATTERNS


def stored_settings(t: Tables) -> ExportSettings:
    """Settings of a run from ``export_settings`` and the active job name patterns.

    Keys and the mode are read ignoring case; settings that are missing or
    blank keep their defaults. Both tables are lists kept by hand.
    """
    given = {r.setting_key.lower(): r.setting_value for r in
             t.export_settings.select("setting_key", "setting_value").collect() if r.setting_value}
    usual = ExportSettings()
    mode = given.get("exportmode", usual.mode)
    patterns = t.export_job_patterns.filter("is_active").select("job_name_pattern").collect()
    return ExportSettings(
        default_env=given.get("environment", usual.default_env),
        server_label=given.get("serverlabel", usual.server_label),
        mode={m.lower(): m for m in MODES}.get(mode.lower(), mode),
        max_rows=given.get("configdatamaxrows", usual.max_rows),
        job_patterns=tuple(sorted(r.job_name_pattern for r in patterns)))


def parquet_table_reader(spark: SparkSession, tables: dict[tuple[str, str, str], str]
                         ) -> TableReader:
    """Reader of configured user tables stored as Parquet, keyed ignoring case."""
    keyed = {tuple(p.lower() for p in k): v for k, v in tables.items()}

    def read(database: str, schema: str, table: str):
        path = keyed.get((database.lower(), schema.lower(), table.lower()))
        return spark.read.parquet(path) if path else None
    return read


def _events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@dataclass
class ExportBuild:
    fresh: DataFrame
    succeeded: DataFrame
    events: DataFrame


def build_export(t: Tables, reader: TableReader, settings: ExportSettings) -> ExportBuild:
    """All fresh snapshot rows of this run, the scopes that succeeded, and the log events.

    Rows and events are stored once; both may be read any number of times.
    """
    targets = config.resolve_targets(t.export_databases, settings.default_env)
    online = store(targets.result.filter(F.col("availability") == "online"))
    cat = harvest.harvest_catalog(t.catalog_objects, t.catalog_columns, t.catalog_indexes,
                                  t.catalog_constraints, online).store()
    cat = ddl.store_rendered(cat, t.catalog_objects)
    paths = ddl.assign_paths(cat, t.catalog_objects, online)
    incomplete = ddl.incomplete_objects(cat, t.catalog_objects)
    scanned = store(data.scan_tables(t.export_table_specs, online, t.catalog_objects).result)
    items = data.explode_column_lists(t.export_table_specs)
    columns = store(data.configured_columns(scanned, cat.columns))
    problems = data.validate_table_specs(scanned, items, columns)
    kept = store_all({"problems": problems.result, "events": union_events(
        targets.events, paths.events, incomplete.events, data.missing_tables(scanned),
        problems.events)})
    failed = kept["problems"].filter(F.col("problem") == "unknown_column") \
        .select(F.col("database_name").alias("scope")) \
        .unionByName(ddl.failed_scopes(kept["events"])).distinct()
    data_files, data_events, others = _data_files(t, cat, reader, scanned, online, failed, settings)
    failed = failed.unionByName(ddl.failed_scopes(data_events)).distinct()
    stored = _stored_table_files(t, others, items, columns, cat.indexes, kept["problems"], online)
    recs = catalog.catalog_records(cat, scanned.filter("found").select("database_name", "object_id"))
    info = catalog.render_database_info(t.export_databases, online, settings.server_label).select(
        "relative_path", F.col("database_name").alias("scope"),
        F.lit("DatabaseInfo").alias("object_type"),
        F.lit(None).cast("string").alias("schema_name"),
        F.col("database_name").alias("object_name"), "content")
    job_files = jobs.export_agent_jobs(t.agent_jobs, targets.result, settings.default_env,
                                       settings.server_label, settings.job_patterns)
    fail_events = failed.select(
        F.lit("ERROR").alias("log_level"), F.lit("T-SQL").alias("source"),
        F.col("scope").alias("database_name"),
        F.lit("Export of this database failed; its previous snapshot is kept.").alias("message"))
    parts = store_all({
        "structure": ddl.assemble_files(paths.result, ddl.statements(cat, t.catalog_objects)).select(
            "relative_path", F.col("database_name").alias("scope"), "object_type", "schema_name",
            "object_name", "content"),
        "typed tables": data_files, "stored tables": stored.result,
        "catalogs": catalog.catalog_jsonl(recs, online).unionByName(info),
        "jobs": job_files.result.select(*FILE_COLUMNS),
        "events": union_events(data_events, stored.events, fail_events)})
    events = kept["events"].unionByName(parts.pop("events"))
    succeeded = online.select(F.col("database_name").alias("scope")) \
        .join(failed, "scope", "left_anti") \
        .unionByName(t.spark.range(1).select(F.lit(snapshot.SERVER_SCOPE).alias("scope")))
    return ExportBuild(reduce(DataFrame.unionByName, parts.values()), succeeded, events)


def _data_files(t: Tables, cat: harvest.Catalog, reader: TableReader, scanned: DataFrame, online: DataFrame,
                failed: DataFrame, settings: ExportSettings):
    """Data scripts of configured tables with a source of their own, and the other specs.

    Only found, active specs of databases that have not failed count.
    Tables above the row cap are written in parts of that many rows. A table
    that can't be exported is an ERROR of its database, not of the run.
    The list of configured tables is configuration, so it is collected;
    each table's rows are exported by their own distributed plan.
    """
    spark = t.spark
    todo = scanned.filter("found").join(
        failed.withColumnRenamed("scope", "database_name"), "database_name", "left_anti") \
        .join(online.select("database_name", "base_path"), "database_name").collect()
    files = spark.createDataFrame([], ", ".join(f"{c} string" for c in FILE_COLUMNS))
    events, others = [], []
    for spec in todo:
        df = reader(spec.database_name, spec.schema_name, spec.table_name)
        if df is None:
            others.append((spec.database_name, spec.schema_name, spec.table_name))
            continue
        try:
            layout = table_layout(t, spec.database_name, spec.schema_name, spec.table_name, cat)
            out = export_table(df, layout, spec.base_path, spec.database_name, settings.max_rows,
                               split_above_cap=True)
        except ValueError as problem:
            events.append(("ERROR", "T-SQL", spec.database_name, str(problem)))
            continue
        files = files.unionByName(out.result.select(
            "relative_path", "scope", "object_type",
            F.lit(spec.schema_name).alias("schema_name"),
            F.lit(spec.table_name).alias("object_name"), "content"))
        events.extend(tuple(r) for r in out.events.collect())
    names = spark.createDataFrame(others, ", ".join(f"{c} string" for c in data.SPEC_KEY))
    return files, _events(spark, events), scanned.join(names, data.SPEC_KEY, "left_semi")


def _stored_table_files(t: Tables, scanned: DataFrame, items: DataFrame, columns: DataFrame,
                        indexes: DataFrame, problems: DataFrame, online: DataFrame) -> Logged:
    """Data scripts of the tables whose rows are stored together as text cells."""
    layouts = stored_rows.script_layouts(scanned, items, columns, indexes, problems)
    checkpoint_dir(t.spark)
    parts = stored_rows.table_scripts(t.user_table_rows, layouts.result.checkpoint(), online)
    return Logged(parts.select(
        "relative_path", F.col("database_name").alias("scope"),
        F.lit("ConfigData").alias("object_type"), "schema_name",
        F.col("table_name").alias("object_name"),
        F.concat(header("ConfigData", qq("schema_name", "table_name")), "body").alias("content")),
        layouts.events)


def export_snapshot_with(t: Tables, reader: TableReader, settings: ExportSettings,
                         run_id: int) -> Logged:
    """The new snapshot: succeeded scopes replaced, inactive ones pruned, manifest rebuilt."""
    if settings.mode not in MODES:
        raise ValueError(f"unknown export mode {settings.mode!r}")
    previous = t.snapshot_files
    if settings.mode == "Off":
        return Logged(snapshot.hash_content(previous),
                      _events(t.spark, [("INFO", "T-SQL", None, "Export mode is Off.")]))
    built = build_export(t, reader, settings)
    fresh = built.fresh.withColumn("run_id", F.lit(run_id).cast("bigint"))
    kept = previous.filter(F.col("object_type") != "Manifest").select(*FILE_COLUMNS, "run_id")
    merged = snapshot.replace_scopes(kept, fresh, built.succeeded)
    pruned = snapshot.prune_inactive_scopes(merged, t.export_databases)
    manifest = snapshot.build_manifest(pruned.result, settings.default_env,
                                       settings.server_label).select(
        "relative_path", F.lit(snapshot.SERVER_SCOPE).alias("scope"),
        F.lit("Manifest").alias("object_type"), F.lit(None).cast("string").alias("schema_name"),
        F.lit("manifest").alias("object_name"), "content",
        F.lit(run_id).cast("bigint").alias("run_id"))
    result = snapshot.hash_content(pruned.result.unionByName(manifest))
    return Logged(result, union_events(built.events, pruned.events))


def next_run_id(t: Tables) -> int:
    row = t.export_runs.agg(F.max("run_id").alias("m")).collect()[0]
    return (row.m or 0) + 1


def default_reader(t: Tables) -> TableReader:
    """The configured user table available next to the input tables."""
    return parquet_table_reader(t.spark, {("ref_core", "cfg", "param_values"):
                                          table_path(t.root, "param_values")})


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_snapshot_with(t, default_reader(t), stored_settings(t), next_run_id(t)).result


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def nightly_export_cycle(spark: SparkSession, root: str, mode: str | None = None) -> DataFrame:
    """Export, then plan the publish (Export) or check drift (DriftCheck); one run row.

    ``mode`` replaces the one in the stored settings.
    A failed export is not published, so its row has no publish counts. The
    status comes from the run's own events (ERROR: Failed, WARN: Warning, else
    Succeeded; Off: Skipped).
    """
    t = Tables(spark, root)
    settings = stored_settings(t)
    mode = mode or settings.mode
    settings = replace(settings, mode=mode)
    run_id = next_run_id(t)
    out = export_snapshot_with(t, default_reader(t), settings, run_id)
    new = store(out.result)
    counts = out.events.agg(F.count_if(F.col("log_level") == "WARN").alias("warning_count"),
                            F.count_if(F.col("log_level") == "ERROR").alias("error_count"))
    files = new.agg(F.count(F.lit(1)).alias("file_count"))
    failed = mode != "Off" and counts.first().error_count > 0
    if mode == "Export" and not failed:
        acts = drift.publish_actions(new, t.published_files)
        tail = acts.agg(*[F.count_if(F.col("action") == a).alias(a)
                          for a in ("written", "unchanged", "deleted")]) \
            .withColumn("findings", F.lit(None).cast("bigint"))
    elif mode == "DriftCheck":
        found = drift.drift_check(new, t.published_files)
        tail = found.agg(F.count_if(F.col("status") != "unchanged").alias("findings")).select(
            *[F.lit(None).cast("bigint").alias(a) for a in ("written", "unchanged", "deleted")],
            "findings")
    else:
        tail = spark.range(1).select(
            *[F.lit(None).cast("bigint").alias(a)
              for a in ("written", "unchanged", "deleted", "findings")])
    j = _one(counts).join(_one(files), "_one").join(_one(tail), "_one")
    status = F.when(F.lit(mode == "Off"), "Skipped").when(F.col("error_count") > 0, "Failed") \
        .when(F.col("warning_count") > 0, "Warning").otherwise("Succeeded")
    return j.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(mode).alias("export_mode"),
                    status.alias("status"), F.col("file_count").cast("bigint"),
                    F.col("warning_count").cast("bigint"), F.col("error_count").cast("bigint"),
                    F.col("written").cast("bigint"), F.col("unchanged").cast("bigint"),
                    F.col("deleted").cast("bigint"), F.col("findings").cast("bigint"))

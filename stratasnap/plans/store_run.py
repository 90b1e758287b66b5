"""Store an export run: snapshot version, log rows, run row and, if allowed, the published tree."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import audit, drift, snapshot
from ..operators.events import Logged
from .export import ExportSettings


@dataclass
class RunFolders:
    """Where runs are stored; each folder only ever gains files."""

    snapshots: str
    log: str
    runs: str
    trees: str


def run_status(events: DataFrame, mode: str) -> str:
    """Skipped (mode Off), Failed (any ERROR), Warning (any WARN) or Succeeded."""
    if mode == "Off":
        return "Skipped"
    levels = {row.log_level for row in events.select("log_level").distinct().collect()}
    return "Failed" if "ERROR" in levels else "Warning" if "WARN" in levels else "Succeeded"


def store_run(out: Logged, log: DataFrame, published: DataFrame, folders: RunFolders,
              settings: ExportSettings, run_id: int, started_at: datetime, started_by: str) -> str:
    """Store what ``export_snapshot_with`` returned and give back the run's status.

    ``log`` is the log so far, whose ids are continued. The snapshot is stored
    for failed runs too, since failed databases keep their previous files in
    it. Only a run in mode Export that succeeded, with or without warnings, is
    published; mode DriftCheck logs the differences; mode Off stores its log
    and run rows only. The run row comes last, so a run that was stopped has
    none.
    """
    spark = log.sparkSession
    events = out.events.persist()
    status = run_status(events, settings.mode)
    log = _append(log, events, run_id, folders.log)
    if settings.mode != "Off":
        files = spark.read.parquet(
            snapshot.write_snapshot_version(out.result, folders.snapshots, run_id))
        if settings.mode == "DriftCheck":
            report = drift.drift_report(drift.drift_check(files, published))
            _append(log, report.events, run_id, folders.log)
        elif status != "Failed":
            done = drift.publish_snapshot(files, published, folders.trees, f"run-{run_id}", status)
            _append(log, done.events, run_id, folders.log)
    events.unpersist()
    spark.createDataFrame(
        [(run_id, started_at, settings.mode, settings.default_env, settings.server_label,
          started_by)],
        "run_id bigint, started_at timestamp_ntz, export_mode string, environment string, "
        "server_label string, started_by string",
    ).withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(folders.runs)
    return status


def _append(log: DataFrame, events: DataFrame, run_id: int, path: str) -> DataFrame:
    """Append events to the stored log; return the log with them."""
    rows = audit.append_log(
        log, events.withColumns({"run_id": F.lit(run_id), "logged_at": F.localtimestamp()}),
        ["log_level", "source", "database_name", "message"])
    audit.write_log(rows, path)
    return log.select(*audit.LOG_COLUMNS).unionByName(rows)

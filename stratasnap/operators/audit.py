"""Run audit: the append-only log, run summaries and snapshot inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import SOURCE_JOB

MESSAGE_LIMIT = 4000
LOG_COLUMNS = ["log_id", "run_id", "logged_at", "log_level", "source", "database_name", "message"]


def append_log(log: DataFrame, events: DataFrame, order: list[str]) -> DataFrame:
    """New log rows with ids consecutive after the current maximum, messages capped.

    ``events`` carries ``run_id, logged_at, log_level, source,
    database_name, message``; ``order`` must order the events totally.
    Ids come from the distributed row numbering, so a large batch of
    events is never funnelled through one partition.
    """
    from .data import number_rows

    start = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("_max")).withColumn(
        "_one", F.lit(1))
    numbered = number_rows(events, [F.col(c).asc_nulls_first() for c in order], "_n") \
        .withColumn("_one", F.lit(1))
    return numbered.join(F.broadcast(start), "_one").select(
        (F.col("_max") + F.col("_n")).cast("bigint").alias("log_id"),
        F.col("run_id").cast("bigint"), F.col("logged_at").cast("timestamp_ntz"),
        F.col("log_level").cast("string"), F.col("source").cast("string"),
        F.col("database_name").cast("string"),
        F.substring(F.col("message"), 1, MESSAGE_LIMIT).alias("message"))


def write_log(rows: DataFrame, log_path: str) -> None:
    """Append rows to the log table; existing files are never rewritten."""
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)


def format_log_lines(log: DataFrame) -> DataFrame:
    """``LEVEL: database: message`` with the message cut to 4,000 characters."""
    line = F.concat(F.col("log_level"), F.lit(": "),
                    F.coalesce(F.concat(F.col("database_name"), F.lit(": ")), F.lit("")),
                    F.substring(F.col("message"), 1, MESSAGE_LIMIT))
    return log.select("log_id", line.alias("line"))


def run_counts(log: DataFrame) -> DataFrame:
    """Warnings and errors per run from the job's own log rows (writer rows never count)."""
    return log.filter((F.col("source") == SOURCE_JOB) & F.col("run_id").isNotNull()).groupBy(
        "run_id").agg(F.count_if(F.col("log_level") == "WARN").alias("_w"),
                      F.count_if(F.col("log_level") == "ERROR").alias("_e"))


def status_from_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    j = runs.join(counts, "run_id", "left")
    off = F.col("export_mode") == "Off"
    running = F.col("finished_at").isNull()
    w = F.coalesce(F.col("_w"), F.lit(0))
    e = F.coalesce(F.col("_e"), F.lit(0))
    status = F.when(off, "Skipped").when(running, "Running").when(e > 0, "Failed") \
        .when(w > 0, "Warning").otherwise("Succeeded")
    return j.select(
        "*", status.alias("status"),
        F.when(off, F.lit(0)).when(running, F.lit(None)).otherwise(w).cast("bigint")
        .alias("warning_count"),
        F.when(off, F.lit(0)).when(running, F.lit(None)).otherwise(e).cast("bigint")
        .alias("error_count"))


def summarize_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Status and counts of each run: Skipped, Running, Failed, Warning or Succeeded."""
    return status_from_counts(runs, run_counts(log)).select(
        "run_id", "status", "warning_count", "error_count")


def latest_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Each server's latest run and whether publishing may proceed."""
    summary = summarize_runs(runs, log)
    latest = runs.groupBy("server_label").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    j = latest.join(runs.select("run_id", "started_at"), "run_id").join(
        summary.select("run_id", "status"), "run_id")
    action = F.when(F.col("status").isin("Succeeded", "Warning"), "proceed") \
        .when(F.col("status") == "Skipped", "skip").otherwise("fail")
    return j.select("server_label", "run_id", "started_at", "status", action.alias("action"))


def snapshot_inventory(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("relative_path", "object_type", "scope",
                           F.char_length("content").cast("bigint").alias("content_chars"))


def content_size_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per object type: file count, approximate p50/p90/p99 and exact max of content length.

    ``percentile_approx`` merges per-partition sketches, so no group is
    collected into one task; with ``accuracy`` 10,000 the rank error is
    at most 1/10,000 of the group size.
    """
    n = F.char_length("content")
    return snapshot.groupBy("object_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max(n).cast("bigint").alias("max_chars"),
    ).select("object_type", "n_files", F.col("_q")[0].cast("bigint").alias("p50"),
             F.col("_q")[1].cast("bigint").alias("p90"),
             F.col("_q")[2].cast("bigint").alias("p99"), "max_chars")

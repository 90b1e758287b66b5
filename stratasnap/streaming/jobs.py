"""Structured Streaming jobs: run status and daily alerts from the log, drift watch.

Each job reads a table as a file stream, keeps an aggregate in streaming
state (complete output mode, no watermark, so late rows are never
dropped) and, in ``foreachBatch``, overwrites its result table with the
full answer. Overwriting is idempotent, and offsets and state live in the
checkpoint, so a restarted query neither loses nor double counts rows.
The state is small: one entry per run, per (database, day) or per path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, drift
from ..operators.events import SOURCE_JOB
from ..session import checkpoint_dir
from ..sources.tables import table_path


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files.

    A table stored as a directory streams that directory; a table stored as
    a single file streams its folder restricted to that file name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)


def _run(agg: DataFrame, finish, checkpoint: str, output: str) -> DataFrame:
    """Run ``agg`` over all available input, writing ``finish(batch)`` to ``output``.

    Without any input no batch runs, so the result for empty input is stored
    first, unless an earlier start has left one.
    """
    spark = agg.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output)

    finish(spark.createDataFrame([], agg.schema)).write.mode("ignore").parquet(output)

    q = agg.writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(output)


def stream_locations(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh checkpoint and output folder below the shared checkpoint folder."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/checkpoint", f"{base}/result"


def log_alerts_by_day(log_stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Warnings and errors per database and calendar day of ``logged_at``."""
    agg = log_stream.filter(F.col("log_level").isin("WARN", "ERROR")).groupBy(
        "database_name", F.to_date("logged_at").alias("day")).agg(
        F.count_if(F.col("log_level") == "WARN").alias("warn_count"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_count"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("database_name", "day", F.col("warn_count").cast("bigint"),
                            F.col("error_count").cast("bigint"))

    return _run(agg, finish, checkpoint, output)


def run_status(log_stream: DataFrame, runs: DataFrame, checkpoint: str, output: str
               ) -> DataFrame:
    """Each run's status and counts, kept current as log rows arrive."""
    job_row = (F.col("source") == SOURCE_JOB)
    agg = log_stream.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count_if(job_row & (F.col("log_level") == "WARN")).alias("_w"),
        F.count_if(job_row & (F.col("log_level") == "ERROR")).alias("_e"),
        F.max("logged_at").alias("last_logged_at"))

    def finish(batch: DataFrame) -> DataFrame:
        return audit.status_from_counts(runs, batch).select(
            "run_id", "status", "warning_count", "error_count",
            F.col("last_logged_at").cast("timestamp_ntz"))

    return _run(agg, finish, checkpoint, output)


def watch_published(published_stream: DataFrame, snapshot: DataFrame, checkpoint: str,
                    output: str) -> DataFrame:
    """Drift of the published tree against the snapshot, updated as listings arrive.

    State per published path: its hash, and the text only for the manifest
    file, which is needed to know the previously managed folders.
    """
    manifests = [r.relative_path.lower() for r in
                 snapshot.filter(F.col("object_type") == "Manifest").select("relative_path")
                 .collect()]
    text = drift.decode_published(F.col("content"))
    is_manifest = F.lower("path").isin(*manifests) if manifests else F.lit(False)
    listed = published_stream.select(
        "path", "modification_time", drift.text_hash(text).alias("published_hash"),
        F.when(is_manifest, text).alias("manifest_text"))
    agg = listed.groupBy(F.lower("path").alias("_k")).agg(
        F.max_by(F.struct("path", "published_hash", "manifest_text"),
                 F.struct("modification_time", "path")).alias("f"))

    def finish(batch: DataFrame) -> DataFrame:
        pub = batch.select(F.col("f.path").alias("path"), "f.published_hash",
                           F.col("f.manifest_text").alias("text"))
        return drift.drift_check_hashed(snapshot, pub)

    return _run(agg, finish, checkpoint, output)


def stream_log_alerts_by_day(spark: SparkSession, root: str) -> DataFrame:
    cp, out = stream_locations(spark, "log-alerts")
    return log_alerts_by_day(read_table_stream(spark, root, "export_log"), cp, out)


def stream_run_status(spark: SparkSession, root: str) -> DataFrame:
    cp, out = stream_locations(spark, "run-status")
    runs = spark.read.parquet(table_path(root, "export_runs"))
    return run_status(read_table_stream(spark, root, "export_log"), runs, cp, out)


def watch_published_tree(spark: SparkSession, root: str) -> DataFrame:
    cp, out = stream_locations(spark, "published-watch")
    snapshot = spark.read.parquet(table_path(root, "snapshot_files"))
    return watch_published(read_table_stream(spark, root, "published_files"), snapshot, cp, out)

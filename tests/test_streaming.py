"""Streaming jobs end equal to their batch forms and survive a restart."""

import os

from pyspark.sql import functions as F

from stratasnap.operators import audit
from stratasnap.streaming import jobs


def _split(spark, src, folder, parts):
    df = spark.read.parquet(src)
    shuffled = df.withColumn("_p", (F.hash("log_id") % parts + parts) % parts)
    for i in range(parts):
        shuffled.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return df


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_run_status_restart_without_double_counting(spark, sf001, scratch):
    log_dir = os.path.join(scratch, "log")
    full = spark.read.parquet(f"{sf001}/export_log.parquet")
    runs = spark.read.parquet(f"{sf001}/export_runs.parquet")
    shuffled = full.withColumn("_p", (F.hash("log_id") % 3 + 3) % 3)
    cp, out = os.path.join(scratch, "cp"), os.path.join(scratch, "out")
    for i in range(3):
        shuffled.filter(F.col("_p") == i).drop("_p").write.parquet(
            os.path.join(log_dir, f"batch={i}"))
        stream = spark.readStream.schema(full.schema).option("recursiveFileLookup", "true") \
            .parquet(log_dir)
        got = jobs.run_status(stream, runs, cp, out)
    want = audit.summarize_runs(runs, full)
    cols = ["run_id", "status", "warning_count", "error_count"]
    assert _rows(got, cols) == _rows(want, cols)
    last = full.groupBy("run_id").agg(F.max("logged_at").alias("m"))
    got_last = {r.run_id: r.last_logged_at for r in got.collect()}
    for r in last.collect():
        if r.run_id is not None:
            assert got_last[r.run_id] == r.m


def test_alerts_by_day_match_batch(spark, sf001, scratch):
    from stratasnap.streaming.jobs import read_table_stream
    got = jobs.log_alerts_by_day(read_table_stream(spark, sf001, "export_log"),
                                 os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
    log = spark.read.parquet(f"{sf001}/export_log.parquet").filter(
        F.col("log_level").isin("WARN", "ERROR"))
    want = log.groupBy("database_name", F.to_date("logged_at").alias("day")).agg(
        F.count_if(F.col("log_level") == "WARN").alias("warn_count"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_count"))
    cols = ["database_name", "day", "warn_count", "error_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_watch_equals_batch_drift_check(spark, sf001):
    from stratasnap.operators import drift
    got = jobs.watch_published_tree(spark, sf001)
    snap = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    pub = spark.read.parquet(f"{sf001}/published_files.parquet")
    want = drift.drift_check(snap, pub)
    assert _rows(got, ["path", "status"]) == _rows(want, ["path", "status"])


def test_stream_without_input_has_a_result(spark, sf001, scratch):
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    schema = spark.read.parquet(f"{sf001}/export_log.parquet").schema
    runs = spark.read.parquet(f"{sf001}/export_runs.parquet")
    got = jobs.run_status(spark.readStream.schema(schema).parquet(log), runs,
                          os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
    assert got.count() == runs.count()

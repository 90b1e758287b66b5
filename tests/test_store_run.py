"""What each kind of run leaves behind: snapshot, log, run row and published tree."""

import os
from datetime import datetime

import pytest

from stratasnap.operators.events import EVENT_SCHEMA, Logged
from stratasnap.plans.export import ExportSettings
from stratasnap.plans.store_run import RunFolders, store_run


@pytest.mark.parametrize("mode, level, status, stored, published", [
    ("Export", "INFO", "Succeeded", True, True),
    ("Export", "WARN", "Warning", True, True),
    ("Export", "ERROR", "Failed", True, False),
    ("DriftCheck", "INFO", "Succeeded", True, False),
    ("Off", "INFO", "Skipped", False, False),
])
def test_stored_run(spark, scratch, mode, level, status, stored, published):
    # The files and log rows are made up for the test.
    files = spark.createDataFrame([
        ("db1/PROD/Tables/dbo.a.sql", "db1", "Table", "A\r\n"),
        ("_Server/PROD/s1/manifest.txt", "(Server)", "Manifest", "db1/PROD\r\n"),
    ], "relative_path string, scope string, object_type string, content string")
    log = spark.createDataFrame(
        [(41, 6, datetime(2026, 1, 1), "INFO", "T-SQL", None, "earlier")],
        "log_id bigint, run_id bigint, logged_at timestamp_ntz, log_level string, source string, "
        "database_name string, message string")
    events = spark.createDataFrame([(level, "T-SQL", "db1", "m")], EVENT_SCHEMA)
    tree = spark.createDataFrame([], "path string, content binary")
    at = RunFolders(*[os.path.join(scratch, name) for name in ("snapshots", "log", "runs", "trees")])

    got = store_run(Logged(files, events), log, tree, at, ExportSettings(mode=mode), 7,
                    datetime(2026, 1, 2), "tester")

    assert got == status
    assert os.path.exists(os.path.join(at.snapshots, "run=7")) == stored
    assert os.path.exists(os.path.join(at.trees, "run-7/db1/PROD/Tables/dbo.a.sql")) == published
    rows = spark.read.parquet(at.log).orderBy("log_id").collect()
    assert [r.log_id for r in rows] == list(range(42, 42 + len(rows)))
    assert (rows[0].run_id, rows[0].log_level, rows[0].message) == (7, level, "m")
    if mode == "DriftCheck":
        assert "Drift: 2 findings." in {r.message for r in rows}
    run = spark.read.parquet(at.runs).first()
    assert (run.run_id, run.export_mode, run.started_by) == (7, mode, "tester")
    assert run.finished_at is not None

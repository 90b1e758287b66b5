"""Drift states, the report and a publish that is stopped and resumed."""

import os

from pyspark.sql import functions as F

from stratasnap.operators import drift

MANIFEST = "_Server/PROD/s1/manifest.txt"


def _snapshot(spark):
    # Paths and file texts are made up for the test.
    rows = [
        ("db1/PROD/Tables/dbo.a.sql", "db1", "Table", "A\r\nx\r\n"),
        ("db1/PROD/Tables/dbo.b.sql", "db1", "Table", "B\r\n"),
        ("db1/PROD/Views/dbo.v.sql", "db1", "View", "V\r\n"),
        ("db1/PROD/_x.sql", "db1", "Table", "U\r\n"),
        (MANIFEST, "(Server)", "Manifest", "# managed\r\n# folders\r\ndb1/PROD\r\n_Server/PROD/s1\r\n"),
    ]
    return spark.createDataFrame(rows, "relative_path string, scope string, object_type string, "
                                       "content string")


def _published(spark):
    # A made-up published tree: equal, re-encoded, edited, extra and unmanaged files.
    rows = [
        ("db1/PROD/Tables/dbo.a.sql", "A\nx\n".encode()),              # LF only: unchanged
        ("DB1/PROD/TABLES/DBO.B.SQL", "﻿B\r\n".encode()),         # case and BOM: unchanged
        ("db1/PROD/Views/dbo.v.sql", "V\r\nextra\r\n".encode()),      # extra line: changed
        ("db1/PROD/Tables/dbo.old.sql", b"old"),                       # extra
        ("db1/PROD/notes.md", b"keep"),                                # other extension: ignored
        ("db2/PROD/Tables/dbo.z.sql", b"z"),                           # unmanaged folder: ignored
    ]
    return spark.createDataFrame(rows, "path string, content binary").withColumn(
        "modification_time", F.current_timestamp().cast("timestamp_ntz")).withColumn(
        "length", F.length("content").cast("bigint"))


def test_drift_states(spark):
    got = {r.path: r.status for r in drift.diff_snapshot(_snapshot(spark), _published(spark))
           .collect()}
    assert got == {
        "db1/PROD/Tables/dbo.a.sql": "unchanged", "db1/PROD/Tables/dbo.b.sql": "unchanged",
        "db1/PROD/Views/dbo.v.sql": "changed", "db1/PROD/_x.sql": "missing",
        MANIFEST: "missing", "db1/PROD/Tables/dbo.old.sql": "extra",
        "db1/PROD/notes.md": "ignored", "db2/PROD/Tables/dbo.z.sql": "ignored"}


def test_report_order_and_code(spark):
    d = drift.drift_check(_snapshot(spark), _published(spark))
    rep = drift.drift_report(d, limit=2).result.orderBy("rank").collect()
    assert [(r.rank, r.status, r.path) for r in rep] == [
        (1, "missing", MANIFEST), (2, "missing", "db1/PROD/_x.sql")]
    assert rep[0].total_findings == 4
    assert drift.result_code(d) == 2
    clean = drift.drift_check(_snapshot(spark).filter("object_type = 'View'"),
                              _published(spark).filter("path = 'db1/PROD/Views/dbo.v.sql'")
                              .withColumn("content", F.lit("V\r\n".encode())))
    assert drift.result_code(clean) == 0


def _tree(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            out[os.path.relpath(p, root)] = open(p, "rb").read().decode("utf-8")
    return out


def test_publish_resumes_to_the_same_tree(spark, scratch):
    snap, pub = _snapshot(spark), _published(spark)
    expected = {r.path: r.content for r in drift.final_tree(snap, pub).collect()}
    tree = os.path.join(scratch, "v2")
    # A stopped run: only one of the files to write is in the new version yet.
    first = drift.publish_actions(snap, pub).filter("action = 'written'").first().path
    target = os.path.join(tree, first)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as fh:
        fh.write(expected[first].encode())
    # Another one was half written when it stopped.
    half = os.path.join(tree, MANIFEST)
    os.makedirs(os.path.dirname(half), exist_ok=True)
    with open(half + ".part", "wb") as fh:
        fh.write(b"# man")
    drift.publish_snapshot(snap, pub, scratch, "v2", "Succeeded")
    assert _tree(tree) == expected
    again = drift.publish_snapshot(snap, pub, scratch, "v2", "Warning").result
    assert {r.action for r in again.collect()} >= {"unchanged"}
    assert _tree(tree) == expected
    assert sorted(os.listdir(scratch)) == ["v2"]


def test_publish_refuses_a_version_of_another_snapshot(spark, scratch):
    import pytest
    snap, pub = _snapshot(spark), _published(spark)
    drift.publish_snapshot(snap, pub, scratch, "v1", "Succeeded")
    before = _tree(scratch)
    with pytest.raises(Exception, match="comes from another snapshot"):
        drift.publish_snapshot(snap.withColumn("content", F.concat("content", F.lit("-- new\r\n"))),
                               pub, scratch, "v1", "Succeeded")
    assert _tree(scratch) == before


def test_publish_refuses_short_root_and_failed_runs(spark):
    import pytest
    with pytest.raises(ValueError):
        drift.publish_snapshot(_snapshot(spark), _published(spark), "/tm", "v1", "Succeeded")
    with pytest.raises(RuntimeError):
        drift.publish_snapshot(_snapshot(spark), _published(spark), "/tmp/x-root", "v1", "Failed")

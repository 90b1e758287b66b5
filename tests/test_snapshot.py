"""Upkeep of the snapshot table and the comparison of environments, on made-up rows."""

from stratasnap.operators import drift

FILES = "scope string, relative_path string, object_type string, content string"


def test_environments(spark):
    rows = [("PROD/Tables/a.sql", "1\r\n"), ("TEST/Tables/A.sql", "1\n"),
            ("PROD/Tables/b.sql", "1"), ("TEST/Tables/b.sql", "2"), ("PROD/Tables/c.sql", "1"),
            ("TEST/Tables/d.sql", "1"), ("PROD/database.json", "1"), ("DEV/Tables/e.sql", "1")]
    files = spark.createDataFrame([("db", f"db/{p}", "Table", text) for p, text in rows], FILES)
    found = {r.rest: r.status for r in drift.compare_environments(files).collect()}
    assert found == {"Tables/a.sql": "same", "Tables/b.sql": "different",
                     "Tables/c.sql": "left_only", "Tables/d.sql": "right_only"}

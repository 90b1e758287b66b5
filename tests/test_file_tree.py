"""Trees of real files: written, read back whole, and published version by version."""

import os

import pytest
from pyspark.sql import functions as F

from stratasnap.operators import drift, versions
from stratasnap.sources import file_tree

# Made-up files with names and contents that Spark's own file sources pass over or alter.
FILES = {"_Server/PROD/s/manifest.txt": b"# list\r\n# of folders\r\nshop/PROD\r\n_Server/PROD/s\r\n",
         "shop/PROD/Tables/_hidden.sql": b"a\r\n", "shop/PROD/Tables/.dot.sql": b"",
         "shop/PROD/Tables/a b=c%20.sql": "é\r\n".encode(), "top.txt": b"\xff\x00"}


def _on_disk(folder):
    return {os.path.relpath(os.path.join(d, f), folder): open(os.path.join(d, f), "rb").read()
            for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("folders", [200, 2])
def test_every_file_comes_back(spark, scratch, monkeypatch, folders):
    monkeypatch.setattr(file_tree, "FOLDERS", folders)
    root = f"{scratch}/tree"
    files = spark.createDataFrame(list(FILES.items()), "path string, content binary")
    file_tree.write_tree(files.repartition(3), root)
    assert _on_disk(scratch) == {f"tree/{p}": c for p, c in FILES.items()}
    found = file_tree.read_tree(spark, f"file:{root}")
    assert found.dtypes == [("path", "string"), ("modification_time", "timestamp"),
                            ("length", "bigint"), ("content", "binary")]
    assert {r.path: (r.length, bytes(r.content)) for r in found.collect()} == \
        {p: (len(c), c) for p, c in FILES.items()}
    with pytest.raises(Exception, match="leaves its folder"):
        file_tree.write_tree(spark.createDataFrame([("../x", b"")], files.schema), root)
    assert _on_disk(scratch).keys() >= {"tree/top.txt"} and "x" not in _on_disk(scratch)


def _snapshot(spark, changes):
    rows = {p: c.decode() for p, c in FILES.items() if p != "top.txt"} | changes
    return spark.createDataFrame(
        [(p, "Manifest" if p.endswith("manifest.txt") else "Table", c)
         for p, c in rows.items() if c is not None],
        "relative_path string, object_type string, content string")


def test_versions_store_changes_only(spark, scratch):
    root = f"{scratch}/store"
    first = spark.createDataFrame(list(FILES.items()), "path string, content binary")
    versions.store_first_version(first, root)
    hidden, empty = "shop/PROD/Tables/_hidden.sql", "shop/PROD/Tables/.dot.sql"
    index = versions.publish_version(_snapshot(spark, {hidden: "a\nb\n", empty: None}), root)
    assert {(r.path, r.version, r.is_deleted) for r in index.collect()} == {
        (hidden, 2, False), (empty, 2, True)} | {(p, 1, False) for p in FILES if p not in (hidden, empty)}
    assert _on_disk(f"{root}/files/2") == {hidden: b"a\r\nb\r\n"}

    again = versions.publish_version(_snapshot(spark, {hidden: "a\nb\n", empty: None}), root)
    assert again.filter("version = 3 OR is_deleted").count() == 0
    assert not os.path.exists(f"{root}/files/3") or not _on_disk(f"{root}/files/3")
    second = FILES | {hidden: b"a\r\nb\r\n"}
    del second[empty]
    for version, tree in ((1, FILES), (2, second), (3, second)):
        assert {r.path: bytes(r.content) for r in
                versions.read_version(spark, root, version).collect()} == tree


def test_a_version_without_index_does_not_count(spark, scratch):
    root = f"{scratch}/store"
    versions.store_first_version(
        spark.createDataFrame(list(FILES.items()), "path string, content binary"), root)
    left = spark.createDataFrame([("shop/PROD/Tables/half.sql", b"x")], "path string, content binary")
    file_tree.write_tree(left, f"{root}/files/2")
    assert versions.complete_versions(root) == [1]
    with pytest.raises(ValueError, match="not complete"):
        versions.read_version(spark, root, 2)
    found = versions.publish_version(_snapshot(spark, {}), root)
    assert found.filter("version = 2").count() == 0


def test_a_published_tree_has_no_drift(spark, scratch):
    snapshot = _snapshot(spark, {"shop/PROD/Tables/_x.sql": "a\rb\n"})
    nothing = spark.createDataFrame([], file_tree.FILE_SCHEMA)
    tree = drift.final_tree(snapshot, nothing).withColumn("content", F.encode("content", "UTF-8"))
    file_tree.write_tree(tree, f"{scratch}/tree")
    found = drift.verify_tree(snapshot, file_tree.read_tree(spark, f"{scratch}/tree")).collect()
    assert {(r.path, r.status) for r in found} == \
        {(r.relative_path, "unchanged") for r in snapshot.collect()}

"""Publish versions of the exported tree that store only what changed.

A version has an index of the whole tree: each file's path, the version that
stores its bytes and their hash, and the files it removed. Bytes lie in
``<root>/files/<version>/<path>``, indexes in ``<root>/index/<version>/``. A
version counts once its index is complete, and that is written last. Nothing
of an earlier version is ever changed, so all of them stay readable.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import to_crlf
from ..session import checkpoint_dir
from ..sources.file_tree import open_folder, read_files, write_tree
from .drift import diff_snapshot

INDEX_SCHEMA = "path string, version int, is_deleted boolean, content_hash string"


def complete_versions(root: str) -> list[int]:
    """Numbers of the versions that can be read, in order."""
    store, base = open_folder(root)
    found = store.get_file_info(fs.FileSelector(f"{base}/index", recursive=True,
                                                allow_not_found=True))
    return sorted(int(e.path.split("/")[-2]) for e in found if e.base_name == "_SUCCESS")


def read_index(spark: SparkSession, root: str, version: int) -> DataFrame:
    if version not in complete_versions(root):
        raise ValueError(f"version {version} is not complete")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index/{version}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """``path`` and ``content`` (bytes) of every file of a version's tree."""
    kept = read_index(spark, root, version).filter("NOT is_deleted").select(
        "path", F.concat(F.col("version").cast("string"), F.lit("/"), "path").alias("place"))
    return read_files(kept, f"{root}/files").select("path", "content")


def _store(spark: SparkSession, tree: DataFrame, root: str, version: int) -> DataFrame:
    """Write the rows of ``tree`` that have content, then the index of all rows."""
    if version in complete_versions(root):
        raise ValueError(f"version {version} exists already")
    checkpoint_dir(spark)
    tree = tree.checkpoint()
    write_tree(tree.filter("content IS NOT NULL"), f"{root}/files/{version}")
    tree.drop("content").write.mode("overwrite").parquet(f"{root}/index/{version}")
    return read_index(spark, root, version)


def store_first_version(published: DataFrame, root: str) -> DataFrame:
    """Take over a tree as it stands (``path``, ``content``) as version 1; returns its index."""
    tree = published.select("path", F.lit(1).alias("version"), F.lit(False).alias("is_deleted"),
                            F.sha2("content", 256).alias("content_hash"), "content")
    return _store(published.sparkSession, tree, root, 1)


def publish_version(snapshot: DataFrame, root: str) -> DataFrame:
    """Publish ``snapshot`` over the latest version as the next one; returns its index.

    Files that are equal but for their line ends stay as they are. Extra
    files of the managed folders are removed, which takes an index row and
    no bytes. A publish that was stopped leaves no version and can be run
    again.
    """
    spark = snapshot.sparkSession
    last = max(complete_versions(root))
    before = read_index(spark, root, last).filter("NOT is_deleted").select(
        F.col("path").alias("old_path"), F.lower("path").alias("_k"),
        F.col("version").alias("old_version"), F.col("content_hash").alias("old_hash"))
    texts = snapshot.select(F.lower("relative_path").alias("_k"),
                            F.encode(to_crlf("content"), "UTF-8").alias("text"))
    written = F.col("status").isin("changed", "missing")
    extra = F.col("status") == "extra"
    tree = diff_snapshot(snapshot, read_version(spark, root, last)) \
        .withColumn("_k", F.lower("path")).join(before, "_k", "left").join(texts, "_k", "left") \
        .select(F.when(written, F.col("path")).otherwise(F.col("old_path")).alias("path"),
                F.when(written | extra, last + 1).otherwise(F.col("old_version")).alias("version"),
                extra.alias("is_deleted"),
                F.when(written, F.sha2("text", 256)).when(~extra, F.col("old_hash"))
                .alias("content_hash"), F.when(written, F.col("text")).alias("content"))
    return _store(spark, tree, root, last + 1)

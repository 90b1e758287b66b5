"""Drift detection, publishing and environment comparison.

The snapshot and the published tree are joined on the lower-cased path.
Both sides are reduced to a SHA-256 of their line-end-normalised text
before the join, so the shuffle carries hashes, not file contents.
Managed-folder membership is an equi-join of each path's folder prefixes
with the folder list, not a theta join.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalise_line_ends, to_crlf
from .events import Logged, SOURCE_WRITER, to_events

MANAGED_EXTENSIONS = (".sql", ".jsonl", ".json", ".txt")
REPORT_LIMIT = 200
MANIFEST_NAME = "/manifest.txt"


def managed_extension(path: Column) -> Column:
    lp = F.lower(path)
    cond = F.lit(False)
    for ext in MANAGED_EXTENSIONS:
        cond = cond | lp.endswith(ext)
    return cond


def decode_published(content: Column) -> Column:
    """UTF-8 text of a published file with a leading byte order mark removed.

    Bytes that are no UTF-8, as in foreign files, become replacement characters.
    """
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\\x{FEFF}", "")


def scan_published_tree(published: DataFrame) -> DataFrame:
    """Published files with a managed extension, decoded, BOM removed."""
    return published.filter(managed_extension(F.col("path"))).select(
        "path", decode_published(F.col("content")).alias("content"))


def text_hash(text: Column) -> Column:
    return F.sha2(F.encode(normalise_line_ends(text), "UTF-8"), 256)


def manifest_folders(text: Column) -> Column:
    """Array of lower-cased managed folders listed in a manifest's text."""
    lines = F.split(normalise_line_ends(text), "\n", -1)
    trimmed = F.transform(lines, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    usable = F.filter(trimmed, lambda s: (s != "") & ~s.startswith("#")
                      & ~s.rlike(r"^[A-Za-z]:") & ~s.startswith("/") & ~s.startswith("\\"))
    segs = F.transform(usable, lambda s: F.filter(F.split(s, "/", -1), lambda x: x != ""))
    ok = F.filter(segs, lambda a: (F.size(a) >= 2) & ~F.array_contains(a, ".."))
    return F.transform(ok, lambda a: F.lower(F.array_join(a, "/")))


def hashed_published(published: DataFrame) -> DataFrame:
    """``(path, published_hash, text)`` of raw published files (content as bytes)."""
    text = decode_published(F.col("content"))
    return published.select("path", text_hash(text).alias("published_hash"), text.alias("text"))


def managed_folders_of(snapshot: DataFrame, pub: DataFrame) -> DataFrame:
    """Folders from the snapshot's manifest and the published one (``pub``: path, text)."""
    new = snapshot.filter(F.col("object_type") == "Manifest").select(
        F.lower("relative_path").alias("_p"), F.col("content").alias("_new"))
    old = pub.select(F.lower("path").alias("_p"), F.col("text").alias("_old")).filter(
        F.col("_p").endswith(MANIFEST_NAME))
    j = new.join(old, "_p", "left")
    both = F.concat(manifest_folders(F.col("_new")),
                    F.coalesce(manifest_folders(F.col("_old")), F.array().cast("array<string>")))
    return j.select(F.explode(both).alias("folder")).distinct()


def managed_folders(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """Union of the new (snapshot) and old (published) manifests' folders, lower case.

    Without a manifest row in the snapshot nothing is managed.
    """
    return managed_folders_of(snapshot, hashed_published(published))


def _folder_prefixes(path: Column) -> Column:
    """Every lower-cased prefix of ``path`` that ends just before a '/'."""
    lp = F.lower(path)
    parts = F.split(lp, "/", -1)
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                       lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def _in_managed(rows: DataFrame, folders: DataFrame, path_col: str) -> DataFrame:
    """``rows`` plus ``managed_folder``: the longest managed prefix of the path, or NULL.

    ``path_col`` must be unique in ``rows``; it is the join key back.
    """
    pref = rows.select(F.col(path_col).alias("_path"),
                       F.explode(_folder_prefixes(F.col(path_col))).alias("folder")) \
        .join(folders, "folder").groupBy("_path").agg(
        F.max_by("folder", F.length("folder")).alias("managed_folder"))
    return rows.join(pref, rows[path_col] == pref["_path"], "left").drop("_path")


def diff_hashed(snapshot: DataFrame, pub: DataFrame) -> DataFrame:
    """As ``diff_snapshot``, from published rows already reduced to (path, hash, text)."""
    folders = managed_folders_of(snapshot, pub)
    snap = snapshot.select(F.col("relative_path").alias("snap_path"),
                           F.lower("relative_path").alias("_k"),
                           text_hash(F.col("content")).alias("snapshot_hash"))
    side = pub.select(F.col("path").alias("pub_path"), F.lower("path").alias("_k"),
                      "published_hash")
    j = snap.join(side, "_k", "full_outer")
    only_pub = _in_managed(j.filter(F.col("snap_path").isNull()), folders, "pub_path")
    extra = F.col("managed_folder").isNotNull() & managed_extension(F.col("pub_path"))
    pub_rows = only_pub.select(
        F.col("pub_path").alias("path"),
        F.when(extra, "extra").otherwise("ignored").alias("status"),
        F.lit(None).cast("string").alias("snapshot_hash"), "published_hash")
    snap_rows = j.filter(F.col("snap_path").isNotNull()).select(
        F.col("snap_path").alias("path"),
        F.when(F.col("pub_path").isNull(), "missing")
        .when(F.col("snapshot_hash") == F.col("published_hash"), "unchanged")
        .otherwise("changed").alias("status"),
        "snapshot_hash", "published_hash")
    return snap_rows.unionByName(pub_rows)


def diff_snapshot(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """Every snapshot path and published file: unchanged, changed, missing, extra, ignored."""
    return diff_hashed(snapshot, hashed_published(published))


def drift_check_hashed(snapshot: DataFrame, pub: DataFrame) -> DataFrame:
    return diff_hashed(snapshot, pub).filter(F.col("status") != "ignored").select("path", "status")


def drift_check(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """``(path, status)`` for every snapshot path and every extra published file."""
    return diff_snapshot(snapshot, published).filter(F.col("status") != "ignored") \
        .select("path", "status")


def verify_tree(snapshot: DataFrame, tree: DataFrame) -> DataFrame:
    """``path``, ``length``, ``content_hash`` and drift status of every file of a tree read back."""
    status = drift_check(snapshot, tree).select(F.lower("path").alias("_k"), "status")
    return tree.select("path", "length", F.sha2("content", 256).alias("content_hash"),
                       F.lower("path").alias("_k")).join(status, "_k", "left").drop("_k")


def drift_report(drift: DataFrame, limit: int = REPORT_LIMIT) -> Logged:
    """The first ``limit`` findings in report order with the total count.

    Order: changed and missing by (lower path, path), then extra. Only the
    top ``limit`` rows are sorted globally (a take-ordered plan); the total
    is a separate count joined back as a single row.
    """
    findings = drift.filter(F.col("status") != "unchanged").withColumns({
        "_g": F.when(F.col("status") == "extra", 1).otherwise(0),
        "_l": F.lower("path")})
    top = findings.orderBy("_g", "_l", "path").limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy("_g", "_l", "path")).cast("int"))
    total = findings.agg(F.count(F.lit(1)).alias("total_findings")).withColumn("_one", F.lit(1))
    out = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "rank", "status", "path", F.col("total_findings").cast("bigint"))
    events = to_events(out, "WARN", None,
                       F.concat(F.upper("status"), F.lit(": "), F.col("path")), SOURCE_WRITER) \
        .unionByName(to_events(
            total.filter("total_findings > 0"), "ERROR", None,
            F.concat(F.lit("Drift: "), F.col("total_findings").cast("string"),
                     F.lit(" findings.")), SOURCE_WRITER))
    return Logged(out, events)


def result_code(drift: DataFrame) -> int:
    """0 when the tree equals the snapshot, 2 on any finding (1 is left for errors)."""
    return 2 if drift.filter(F.col("status") != "unchanged").limit(1).count() else 0


def drift_summary_by_folder(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    folders = managed_folders(snapshot, published)
    rows = _in_managed(drift_check(snapshot, published), folders, "path")
    return rows.groupBy(F.col("managed_folder").alias("folder")).agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s)
          for s in ("unchanged", "changed", "missing", "extra")])


def publish_actions(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """What a publish does: ``written``, ``unchanged`` or ``deleted`` per path."""
    diff = diff_snapshot(snapshot, published)
    has_rows = snapshot.limit(1).count() > 0
    acts = diff.filter(F.col("status") != "ignored").select(
        "path",
        F.when(F.col("status") == "unchanged", "unchanged")
        .when(F.col("status").isin("changed", "missing"), "written")
        .otherwise("deleted").alias("action"))
    if not has_rows:
        acts = acts.filter(F.col("action") != "deleted")
    return acts


def final_tree(snapshot: DataFrame, published: DataFrame) -> DataFrame:
    """The tree a complete publish leaves: ``(path, content)`` per file."""
    diff = diff_snapshot(snapshot, published)
    has_rows = snapshot.limit(1).count() > 0
    pub = published.select(F.col("path").alias("_pp"), F.lower("path").alias("_k"),
                           F.decode("content", "UTF-8").alias("_pc"))
    snap = snapshot.select(F.lower("relative_path").alias("_k"),
                           to_crlf("content").alias("_sc"))
    d = diff.withColumn("_k", F.lower("path")).join(pub, "_k", "left").join(snap, "_k", "left")
    keep_pub = F.col("status").isin("unchanged", "ignored") | \
        ((F.col("status") == "extra") & F.lit(not has_rows))
    written = F.col("status").isin("changed", "missing")
    return d.filter(keep_pub | written).select(
        F.when(written, F.col("path")).otherwise(F.col("_pp")).alias("path"),
        F.when(written, F.col("_sc")).otherwise(F.col("_pc")).alias("content"))


def _safe_target(root: str, rel: str) -> str:
    target = os.path.realpath(os.path.join(root, rel))
    base = os.path.realpath(root)
    if os.path.commonpath([base, target]) != base:
        raise ValueError(f"path {rel!r} leaves the export root")
    return target


def _write_partition(tree: str):
    """Write each missing file beside its place, then rename it; files in place must be equal."""
    def run(rows):
        for r in rows:
            target, text = _safe_target(tree, r["path"]), r["content"].encode("utf-8")
            if os.path.exists(target):
                with open(target, "rb") as fh:
                    if fh.read() != text:
                        raise FileExistsError(f"{target} comes from another snapshot; "
                                              "publish a new version")
                continue
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target + ".part", "wb") as fh:
                fh.write(text)
            os.replace(target + ".part", target)
    return run


def publish_snapshot(snapshot: DataFrame, published: DataFrame, export_root: str,
                     version: str, latest_status: str | None) -> Logged:
    """Write the next version of the published tree to ``<export_root>/<version>/``.

    The new version holds every file the tree should have after this
    publish: unchanged files with their published bytes, new and changed
    files with the snapshot's text (CRLF line ends, UTF-8 without BOM), and
    no extra files of the managed folders; files outside them are carried
    over. Nothing that exists is removed or overwritten: each file is
    written under a temporary name and renamed into place. A run that was
    stopped is resumed by publishing the same version again, which writes
    only the files still missing, and fails if the version was begun from
    another snapshot. The manifest is written last.
    Publishing proceeds only when the latest run is Succeeded or Warning.
    """
    if export_root is None or len(export_root) < 4:
        raise ValueError("export root must be at least 4 characters long")
    if latest_status not in ("Succeeded", "Warning"):
        raise RuntimeError(f"latest run status {latest_status!r} does not allow publishing")
    tree = os.path.join(export_root, version)
    os.makedirs(tree, exist_ok=True)
    acts = publish_actions(snapshot, published)
    files = final_tree(snapshot, published)
    manifests = snapshot.filter(F.col("object_type") == "Manifest").select(
        F.lower("relative_path").alias("_m"))
    keyed = files.withColumn("_m", F.lower("path"))
    keyed.join(manifests, "_m", "left_anti").select("path", "content") \
        .foreachPartition(_write_partition(tree))
    keyed.join(manifests, "_m", "left_semi").select("path", "content") \
        .foreachPartition(_write_partition(tree))
    counts = acts.groupBy().agg(*[F.count_if(F.col("action") == a).alias(a)
                                  for a in ("written", "unchanged", "deleted")])
    events = to_events(counts, "INFO", None, F.concat(
        F.lit("Published version " + version + ": "), F.col("written").cast("string"),
        F.lit(" written, "), F.col("unchanged").cast("string"), F.lit(" unchanged, "),
        F.col("deleted").cast("string"), F.lit(" left out.")), SOURCE_WRITER)
    return Logged(acts, events)


def compare_environments(snapshot: DataFrame, left: str = "PROD", right: str = "TEST"
                         ) -> DataFrame:
    """File-by-file comparison of two environments of each folder, without database.json."""
    parts = F.split(F.col("relative_path"), "/", 3)
    rows = snapshot.select(
        parts.getItem(0).alias("folder"), parts.getItem(1).alias("env"),
        parts.getItem(2).alias("rest"), text_hash(F.col("content")).alias("h"),
    ).filter(F.col("rest").isNotNull() & (F.col("rest") != "database.json"))
    key = [F.lower("folder").alias("_f"), F.lower("rest").alias("_r")]

    def side(env: str, p: str) -> DataFrame:
        return rows.filter(F.col("env") == env).select(
            *key, F.col("folder").alias(f"{p}_folder"), F.col("rest").alias(f"{p}_rest"),
            F.col("h").alias(f"{p}_h"))

    j = side(left, "l").join(side(right, "r"), ["_f", "_r"], "full_outer")
    status = F.when(F.col("l_h").isNull(), "right_only").when(F.col("r_h").isNull(), "left_only") \
        .when(F.col("l_h") == F.col("r_h"), "same").otherwise("different")
    return j.select(F.coalesce("l_folder", "r_folder").alias("folder"),
                    F.coalesce("l_rest", "r_rest").alias("rest"), status.alias("status"))

"""Configuration: export targets, keyed upserts and active counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_file_name
from .events import Logged, to_events

DEFAULT_ENV = "PROD"


def _blank_to_null(c):
    return F.when(c.isNull() | (c == ""), F.lit(None)).otherwise(c)


def _env_expr(default_env: str):
    return F.coalesce(_blank_to_null(F.col("environment")), F.lit(default_env))


def _base_path_expr(default_env: str):
    folder = F.coalesce(_blank_to_null(F.col("folder_name")), F.col("database_name"))
    env = _env_expr(default_env)
    return F.concat(clean_file_name(folder), F.lit("/"), clean_file_name(env), F.lit("/"))


def base_paths(databases: DataFrame, default_env: str = DEFAULT_ENV) -> DataFrame:
    """``<folder>/<environment>/`` of every listed database, active or not."""
    return databases.select("database_name", _env_expr(default_env).alias("environment"),
                            _base_path_expr(default_env).alias("base_path"))


def resolve_targets(databases: DataFrame, default_env: str = DEFAULT_ENV) -> Logged:
    """Active databases with environment, sanitised base path and availability.

    Folder is the alias or the name, environment the override or the
    default (an empty value counts as unset). Missing and offline
    databases are reported as WARN events.
    """
    state = F.col("state_desc")
    targets = databases.filter(F.col("is_active")).select(
        "database_name",
        _env_expr(default_env).alias("environment"),
        _base_path_expr(default_env).alias("base_path"),
        F.when(state == "ONLINE", "online").when(state.isNull(), "missing")
        .otherwise("offline").alias("availability"),
    )
    warn = targets.filter(F.col("availability") != "online")
    events = to_events(
        warn, "WARN", F.col("database_name"),
        F.concat(F.lit("Database "), F.col("database_name"), F.lit(" is "),
                 F.col("availability"), F.lit("; its previous snapshot is kept.")),
    )
    return Logged(targets, events)


def online_targets(databases: DataFrame, default_env: str = DEFAULT_ENV) -> DataFrame:
    return resolve_targets(databases, default_env).result.filter(
        F.col("availability") == "online")


def count_active_config(**tables: DataFrame) -> DataFrame:
    """Number of active rows in each named allow-list."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count_if(F.col("is_active")).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint"))
        out = one if out is None else out.unionByName(one)
    return out


def _lower_key(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return df.select("*", *[F.lower(F.col(k)).alias(f"{prefix}{k}") for k in keys])


def merge_active_flags(target: DataFrame, source: DataFrame, run_time: dt.datetime,
                       user: str) -> DataFrame:
    """Upsert the database allow-list: flip flags that differ, insert new keys.

    Keys match ignoring case. Matched rows with an equal flag keep all
    their values; unmatched target rows stay; nothing is deleted.
    """
    t = _lower_key(target, ["database_name"], "_k_")
    s = _lower_key(source.select("database_name", F.col("is_active").alias("_src_active")),
                   ["database_name"], "_k_").withColumnRenamed("database_name", "_src_name")
    j = t.join(s, "_k_database_name", "full_outer")
    matched = F.col("database_name").isNotNull()
    is_new = ~matched
    changed = matched & F.col("_src_name").isNotNull() & \
        (F.col("is_active") != F.col("_src_active"))
    ts = F.lit(run_time).cast("timestamp_ntz")
    out_cols = []
    for name, typ in target.dtypes:
        c = F.col(name)
        if name == "database_name":
            e = F.when(is_new, F.col("_src_name")).otherwise(c)
        elif name == "is_active":
            e = F.when(is_new | changed, F.col("_src_active")).otherwise(c)
        elif name == "modified_at":
            e = F.when(is_new | changed, ts).otherwise(c)
        elif name == "modified_by":
            e = F.when(is_new | changed, F.lit(user)).otherwise(c)
        else:
            e = F.when(is_new, F.lit(None)).otherwise(c)
        out_cols.append(e.cast(typ).alias(name))
    return j.select(*out_cols)


SPEC_KEY = ["database_name", "schema_name", "table_name"]
SPEC_LISTS = ["order_by_columns", "exclude_columns", "mask_columns"]


def merge_column_lists(target: DataFrame, source: DataFrame, run_time: dt.datetime,
                       user: str) -> DataFrame:
    """Upsert table export specs: matched specs take the source's three lists.

    Source rows with a NULL key part are skipped. New keys are inserted as
    active. Keys match ignoring case; nothing is deleted.
    """
    src = source.dropna(subset=SPEC_KEY)
    t = _lower_key(target, SPEC_KEY, "_k_")
    s = src.select(
        *[F.col(k).alias(f"_s_{k}") for k in SPEC_KEY],
        *[F.col(c).alias(f"_s_{c}") for c in SPEC_LISTS],
        *[F.lower(F.col(k)).alias(f"_k_{k}") for k in SPEC_KEY],
    )
    j = t.join(s, [f"_k_{k}" for k in SPEC_KEY], "full_outer")
    matched_target = F.col("database_name").isNotNull()
    has_source = F.col("_s_database_name").isNotNull()
    is_new = ~matched_target
    touched = has_source
    ts = F.lit(run_time).cast("timestamp_ntz")
    out_cols = []
    for name, typ in target.dtypes:
        c = F.col(name)
        if name in SPEC_KEY:
            e = F.when(is_new, F.col(f"_s_{name}")).otherwise(c)
        elif name in SPEC_LISTS:
            e = F.when(touched, F.col(f"_s_{name}")).otherwise(c)
        elif name == "is_active":
            e = F.when(is_new, F.lit(True)).otherwise(c)
        elif name == "modified_at":
            e = F.when(touched, ts).otherwise(c)
        elif name == "modified_by":
            e = F.when(touched, F.lit(user)).otherwise(c)
        else:
            e = F.when(is_new, F.lit(None)).otherwise(c)
        out_cols.append(e.cast(typ).alias(name))
    return j.select(*out_cols)


def _new_rows(target: DataFrame, source: DataFrame, key: str, run_time: dt.datetime, user: str
              ) -> DataFrame:
    """Source rows whose key the target lacks, ignoring case, with the target's columns."""
    known = target.select(F.lower(key).alias("_known"))
    new = source.filter(F.col(key).isNotNull()).join(
        known, F.lower(source[key]) == F.col("_known"), "left_anti")
    new = new.dropDuplicates([key]).withColumns({
        "modified_at": F.lit(run_time), "modified_by": F.lit(user)})
    return new.select(*[(F.col(name) if name in new.columns else F.lit(None)).cast(kind)
                        .alias(name) for name, kind in target.dtypes])


def insert_missing(target: DataFrame, source: DataFrame, key: str, run_time: dt.datetime,
                   user: str) -> DataFrame:
    """Upsert that never touches existing rows: only keys the target lacks are added."""
    return target.unionByName(_new_rows(target, source, key, run_time, user))


def refresh_descriptions(target: DataFrame, source: DataFrame, key: str, run_time: dt.datetime,
                         user: str) -> DataFrame:
    """Upsert that keeps what operators set: matched rows only take the source's description."""
    texts = source.select(F.lower(key).alias("_key"), F.col("description").alias("_description"),
                          F.lit(True).alias("_matched"))
    merged = target.join(texts, F.lower(target[key]) == F.col("_key"), "left").withColumn(
        "description", F.when(F.col("_matched"), F.col("_description"))
        .otherwise(F.col("description"))).select(*target.columns)
    return merged.unionByName(_new_rows(target, source, key, run_time, user))


def write_version(df: DataFrame, table_root: str, version: int) -> str:
    """Write a merged table as a new version directory; earlier versions stay."""
    path = f"{table_root.rstrip('/')}/v{version:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path

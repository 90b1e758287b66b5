"""Keyed upserts never delete and are idempotent."""

import datetime as dt

from stratasnap.operators import config

T = dt.datetime(2027, 1, 1)
DB_SCHEMA = ("database_name string, is_active boolean, folder_name string, "
             "modified_at timestamp_ntz, modified_by string")


def test_flag_merge(spark):
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame([("A", True, "f", old, "u"), ("b", False, None, old, "u"),
                                    ("keep", True, None, old, "u")], DB_SCHEMA)
    source = spark.createDataFrame([("a", False), ("B", False), ("new", True)],
                                   "database_name string, is_active boolean")
    once = config.merge_active_flags(target, source, T, "merge_job")
    got = {r.database_name: (r.is_active, r.folder_name, r.modified_at, r.modified_by)
           for r in once.collect()}
    assert got == {"A": (False, "f", T, "merge_job"), "b": (False, None, old, "u"),
                   "keep": (True, None, old, "u"), "new": (True, None, T, "merge_job")}
    twice = config.merge_active_flags(once, source, T, "merge_job")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_spec_merge_skips_null_keys(spark):
    schema = ("database_name string, schema_name string, table_name string, is_active boolean, "
              "order_by_columns string, exclude_columns string, mask_columns string, "
              "description string, modified_at timestamp_ntz, modified_by string")
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame([("d", "s", "T", False, "x", "y", "z", "keep", old, "u"),
                                    ("d", "s", "u", True, None, None, None, None, old, "u")],
                                   schema)
    src_schema = ("database_name string, schema_name string, table_name string, "
                  "order_by_columns string, exclude_columns string, mask_columns string")
    source = spark.createDataFrame([("D", "S", "t", "Id", None, None),
                                    ("d", "s", None, None, None, "x"),
                                    ("d", "s", "new", "Code", None, None)], src_schema)
    got = {r.table_name: r for r in config.merge_column_lists(target, source, T, "m").collect()}
    assert set(got) == {"T", "u", "new"}
    assert (got["T"].order_by_columns, got["T"].exclude_columns, got["T"].is_active,
            got["T"].description, got["T"].modified_by) == ("Id", None, False, "keep", "m")
    assert got["u"].modified_at == old
    assert got["new"].is_active is True and got["new"].order_by_columns == "Code"

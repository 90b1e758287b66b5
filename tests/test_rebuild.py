"""A small database in rebuild order, and rows read back from data scripts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratasnap.operators import data, harvest, rebuild, restore
from stratasnap.operators.data import ExportColumn, ExportLayout

# A made-up database: two tables that reference each other, a temporal table whose history table
# sorts after it, two names that share one file path, a view, a trigger and a synonym.
OBJECT = {"database_name": "Shop", "schema_id": 5, "schema_name": "a", "schema_owner": "dbo",
          "parent_object_id": 0, "is_ms_shipped": False, "temporal_type": 0,
          "uses_ansi_nulls": True, "uses_quoted_identifier": True}
OBJECTS = [
    {"object_id": 1, "object_name": "B:x", "object_type": "U"},
    {"object_id": 2, "object_name": "B?x", "object_type": "U"},
    {"object_id": 3, "object_name": "Now", "object_type": "U", "temporal_type": 2,
     "history_object_id": 4},
    {"object_id": 4, "object_name": "Past", "object_type": "U", "temporal_type": 1},
    {"object_id": 5, "object_name": "All", "object_type": "V", "definition": "CREATE VIEW v"},
    {"object_id": 6, "object_name": "Fire", "object_type": "TR", "parent_object_id": 1,
     "definition": "CREATE TRIGGER t"},
    {"object_id": 7, "object_name": "Old", "object_type": "SN", "synonym_target": "[x]"},
]
COLUMN = {"database_name": "Shop", "column_id": 1, "column_name": "Id", "type_name": "int",
          "is_user_defined_type": False, "system_type_name": "int", "max_length": 4,
          "precision": 10, "scale": 0, "is_nullable": False, "is_identity": False,
          "is_computed": False, "is_sparse": False, "is_rowguidcol": False,
          "generated_always_type": 0, "is_hidden": False}
KEY = {"database_name": "Shop", "constraint_type": "F", "is_system_named": False,
       "is_disabled": False, "is_not_trusted": False, "ref_schema_name": "a",
       "delete_action": "NO_ACTION", "update_action": "NO_ACTION", "parent_columns": ["Id"],
       "ref_columns": ["Id"]}
KEYS = [{"constraint_id": 8, "parent_object_id": 1, "constraint_name": "to_2",
         "ref_table_name": "B?x"},
        {"constraint_id": 9, "parent_object_id": 2, "constraint_name": "to_1",
         "ref_table_name": "B:x"}]


@pytest.fixture(scope="module")
def shop(spark, sf001):
    def table(name, base, rows):
        schema = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        return spark.createDataFrame([base | row for row in rows], schema)

    return [table("catalog_objects", OBJECT, OBJECTS),
            table("catalog_columns", COLUMN, [{"object_id": i} for i in range(1, 5)]),
            table("catalog_indexes", {}, []), table("catalog_constraints", KEY, KEYS)]


@pytest.fixture(scope="module")
def online(spark):
    return spark.createDataFrame([("Shop", "Shop/PROD/"), ("other", "other/PROD/")],
                                 "database_name string, base_path string")


def _order(shop, online, spark):
    scripts = spark.createDataFrame(
        [("shop", "a", "Now", 2, "two"), ("shop", "a", "Now", 1, "one")],
        "database_name string, schema_name string, table_name string, part_no int, body string")
    return rebuild.rebuild_order(harvest.harvest_catalog(*shop), shop[0], online, scripts)


def test_order_of_a_whole_database(shop, online, spark):
    found = _order(shop, online, spark)
    rows = sorted(found.result.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    settings = ("SET ANSI_NULLS ON", "SET QUOTED_IDENTIFIER ON")
    assert [(r.phase, r.object_name, r.stmt.split("\r\n")[0]) for r in rows
            if r.stmt not in settings] == [
        (1, "a", "CREATE SCHEMA [a] AUTHORIZATION [dbo]"),
        (4, "Past", "CREATE TABLE [a].[Past]"),
        (5, "B:x", "CREATE TABLE [a].[B:x]"), (5, "B?x", "CREATE TABLE [a].[B?x]"),
        (5, "Now", "CREATE TABLE [a].[Now]"),
        (6, "B:x", "ALTER TABLE [a].[B:x] WITH CHECK ADD CONSTRAINT [to_2] FOREIGN KEY ([Id])"),
        (6, "B?x", "ALTER TABLE [a].[B?x] WITH CHECK ADD CONSTRAINT [to_1] FOREIGN KEY ([Id])"),
        (7, "All", "CREATE VIEW v"), (10, "Fire", "CREATE TRIGGER t"),
        (11, "Old", "CREATE SYNONYM [a].[Old] FOR [x]"), (12, "Now", "one"), (12, "Now", "two")]
    assert {r.database_name for r in rows} == {"Shop"} and found.events.count() == 0


def test_scripts_on_disk_follow_the_order(shop, online, spark, scratch):
    found = _order(shop, online, spark).result.persist()
    rebuild.write_rebuild_scripts(found, f"{scratch}/scripts")
    texts = [r.value for r in sorted(
        spark.read.text(f"{scratch}/scripts/database_name=Shop", wholetext=True)
        .withColumn("file", F.input_file_name()).collect(), key=lambda r: r.file)]
    rows = sorted(found.collect(), key=lambda r: r.position)
    assert "".join(texts) == "".join(
        r.stmt + ("\r\nGO\r\n" if r.phase < 12 else "") + "\r\n" for r in rows)


def test_half_a_database_is_reported_and_left_out(shop, online, spark):
    broken = [shop[0].withColumn("synonym_target", F.lit(None).cast("string")), *shop[1:]]
    nameless = [*shop[:3], shop[3].withColumn("constraint_name", F.lit(None).cast("string"))]
    for tables in (broken, nameless):
        found = _order(tables, online, spark)
        assert found.result.count() == 0
        assert [(e.log_level, e.database_name) for e in found.events.collect()] == [("ERROR", "Shop")]


# Made-up cells that look like parts of a script.
CELLS = [None, "", "NULL", "it's, '' N'x' + NCHAR(10)", "a\r\nGO\r\n\rb\n", "),(", " é𝔘 ", "'", "\n"]


def test_rows_come_back_from_their_scripts(spark):
    rows = [(i, text, Decimal("-0.0500"), [1e300, -0.0, 0.1, None][i % 4], dt.date(2024, 2, 29),
             dt.datetime(2024, 1, 2, 3, 4, 5, 60), bytearray(b"\x00'" * (i % 3)), i % 2 == 0)
            for i, text in enumerate(CELLS)]
    table = spark.createDataFrame(rows, "id bigint, `a],b` string, amount decimal(19,4), ratio double, "
                                        "day date, at timestamp_ntz, payload binary, flag boolean")
    kinds = ["bigint", "nvarchar", "money", "float", "date", "datetime2", "varbinary", "bit"]
    layout = ExportLayout("s]", "t (x)", [ExportColumn(f.name, k) for f, k in
                                         zip(table.schema, kinds, strict=True)])
    lines = data.encode_literals(table, layout, keep=["id"]).select(
        (F.col("id") + 1).alias("row_no"), data.insert_line(layout).alias("line"))
    scripts = data.assemble_data_script(lines, layout, len(rows), 4)
    found = restore.restore_rows(scripts, table.schema)
    assert sorted(map(repr, found.result.collect())) == sorted(map(repr, table.collect()))
    assert found.events.count() == 0


def test_unreadable_lines_are_reported(spark):
    lines = ["-- note", "INSERT INTO [t] ([a], [b]) VALUES (1, N'x');", "INSERT INTO [t] ([a]) VALUES (1",
             "INSERT INTO [t] ([a], [b]) VALUES (1);", "UPDATE [t]",
             "INSERT INTO [t] ([a], [b]) VALUES ('x', NULL);", "GO", ""]
    scripts = spark.createDataFrame([(1, "\r\n".join(lines))], "part_no int, content string")
    found = restore.restore_rows(scripts, spark.createDataFrame([], "a int, b string, c int").schema)
    assert sorted(map(tuple, found.result.collect()), key=str) == [(1, "x", None), (None, None, None)]
    assert sorted(e.message.split(":")[0] for e in found.events.collect()) == [
        "Can't read part 1, line 3", "Can't read part 1, line 4", "Can't read part 1, line 5",
        "Cells don't fit their type in part 1, line 6"]
